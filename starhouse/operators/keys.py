"""Dense surrogate keys and a skew-proof next-row step.

``row_number()`` over a window without ``partitionBy`` runs in a single task,
which does not survive a large dimension.  ``dense_surrogate_key`` gives the
same 1..N numbering in parallel:

1. range-partition the rows on the full sort key (Spark samples the key, so a
   hot leading value is still split by the trailing columns) and sort within
   each partition;
2. tag each row with its partition id and its position inside the partition
   (``monotonically_increasing_id`` keeps the partition's sorted order);
3. checkpoint, because range bounds come from a sample and two evaluations
   could disagree;
4. count rows per partition -- one number per partition, bounded by the
   partition count -- and add each partition's running offset.

``next_in_group`` uses the same range partitioning to take the next row of a
group when one group is too large for a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starhouse.session import ensure_checkpoint_dir

_PID = "_sk_part"
_POS = "_sk_pos"


def dense_surrogate_key(
    df: DataFrame,
    order_by: list[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..N in ``order_by`` order, with no gaps, as column ``name``.

    ``order_by`` holds sort expressions (e.g. ``F.col('id').asc_nulls_first()``).
    Fully equal rows may swap numbers.  The result is read back from a reliable
    checkpoint, so later actions see the same numbering.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Rows per partition: one small number per partition, so the running
    # offsets travel to the executors as a literal array, not as a join.
    sizes = dict(staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    # Position inside the partition: the id's low 33 bits count rows in order.
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          F.col(_PID) + 1)
    return staged.select(
        (offset + local + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )


#: Groups up to this many rows are windowed in one task; a larger (hot) group
#: is split across tasks.  A session can change it with ``starhouse.window.maxGroupRows``.
WINDOW_GROUP_ROW_LIMIT = 1_000_000
WINDOW_GROUP_ROW_LIMIT_CONF = "starhouse.window.maxGroupRows"


def largest_group_at_most(df: DataFrame, group: str, limit: int) -> bool:
    """True when no value of ``group`` has more than ``limit`` rows (one combined aggregate)."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > limit).limit(1).count() == 0


def next_in_group(
    df: DataFrame,
    group: str,
    order_by: list[Column],
    value: str,
    name: str,
    num_partitions: int | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the same ``group`` in ``order_by`` order.

    The result of ``lead(value).over(Window.partitionBy(group).orderBy(*order_by))``
    (NULL groups form one group; the last row of a group gets NULL).  When
    every group is within ``max_group_rows`` (default: the session setting)
    that window is used as is.  Otherwise a hot group would sit in one task,
    so the rows are range-partitioned on (group, order), the next row is taken
    inside each balanced partition, and the last row of a partition looks at
    the first row of the next non-empty partition (one small row per partition).
    """
    spark = df.sparkSession
    if max_group_rows is None:
        configured = spark.conf.get(WINDOW_GROUP_ROW_LIMIT_CONF, None)
        max_group_rows = int(configured) if configured else WINDOW_GROUP_ROW_LIMIT
    if largest_group_at_most(df, group, max_group_rows):
        return df.withColumn(name, F.lead(value).over(Window.partitionBy(group).orderBy(*order_by)))
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(group).asc_nulls_first(), *order_by]
    staged = (
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # First row of every partition: one row per partition.
    firsts = {
        r[_PID]: (r["f"][group], r["f"][value])
        for r in staged.groupBy(_PID).agg(F.min(F.struct(_POS, group, value)).alias("f")).collect()
    }
    following: dict[int, tuple] = {}
    upcoming = None
    for pid in range(max(firsts, default=-1), -1, -1):
        following[pid] = upcoming
        if pid in firsts:
            upcoming = firsts[pid]
    within = Window.partitionBy(_PID).orderBy(_POS)
    with_lead = staged.select(
        "*",
        F.lead(group).over(within).alias("_ng"),
        F.lead(value).over(within).alias("_nv"),
        F.lead(F.lit(True)).over(within).alias("_has_next"),
    )
    schema = StructType([
        StructField(_PID, IntegerType(), False),
        StructField("_bg", df.schema[group].dataType, True),
        StructField("_bv", df.schema[value].dataType, True),
    ])
    bounds = spark.createDataFrame([(p, nxt[0], nxt[1]) for p, nxt in following.items() if nxt is not None], schema)
    joined = with_lead.join(F.broadcast(bounds.withColumn("_has_bound", F.lit(True))), _PID, "left")
    same_next = F.when(
        F.col("_has_next").isNotNull(), F.when(F.col("_ng").eqNullSafe(F.col(group)), F.col("_nv"))
    ).otherwise(F.when(F.col("_has_bound").isNotNull() & F.col("_bg").eqNullSafe(F.col(group)), F.col("_bv")))
    return joined.select(*[F.col(c) for c in df.columns], same_next.alias(name))
