"""Daily sales totals kept current while landed sales files stream in.

A restated order replaces its earlier lines, and a late file can hold an older delivery of an
order that must not win.  The stream therefore logs what every delivery of an order adds to each
day.  A micro-batch looks up the orders that it holds in that log, works out which delivery of
each is in effect before and after, and moves the totals of the days concerned by the difference.

Log, totals and the number of the batch change together, in one state of a catalog, so a
replayed batch counts once and readers see totals that belong together.  All steps are Spark's own
joins and aggregates, whose keys are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from starhouse.operators.deliveries import latest_deliveries_only
from starhouse.operators.sales_feed import clean_feed_rows
from starhouse.session import saved
from starhouse.sources.catalog import DELIVERY_COLUMNS, MOST_FOLDERS, LayeredCatalog, Names, State, Stored, feed_root
from starhouse.sources.feed import classify_lines, typed_rows
from starhouse.streaming.ingest import feed_landing_path, landed_lines

MEASURES = ("sales", "sales_n", "sales_lines")
DAILY_SCHEMA = StructType([StructField("order_date", DateType()), *(StructField(name, LongType()) for name in (*MEASURES, "orders"))])

#: What one delivery of an order adds to one day.  Lines without a date keep the delivery known, on no day.
LOG_SCHEMA = StructType([StructField("sls_ord_num", StringType()), *DELIVERY_COLUMNS, *DAILY_SCHEMA[:-1]])

LOG, DAILY, BATCH = ("silver", "_order_days"), ("gold", "daily_sales"), ("gold", "_daily_batch")


def contributions(lines: DataFrame) -> DataFrame:
    """What each delivery of each order adds to each day, from clean lines."""
    return lines.groupBy("sls_ord_num", "landed_at", "file_name", F.col("sls_order_dt").alias("order_date")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"), F.count("sls_sales").alias("sales_n"), F.count("*").alias("sales_lines")
    )


def by_day(rows: DataFrame, sign: int) -> DataFrame:
    """Daily totals of contributions, each order counted once a day, times ``sign``."""
    orders = rows.where("order_date IS NOT NULL").groupBy("order_date", "sls_ord_num").agg(*(F.sum(name).alias(name) for name in MEASURES))
    return orders.groupBy("order_date").agg(
        *((sign * F.sum(name)).alias(name) for name in MEASURES), (sign * F.count("sls_ord_num")).alias("orders")
    )


def folded(catalog: LayeredCatalog, state: State, lines: DataFrame, batch_id: int) -> dict[Names, Stored]:
    """New versions of log and totals with one micro-batch; empty if it was applied before."""
    applied = state.objects.get(BATCH)
    if applied is not None and applied.rows >= batch_id:
        return {}
    run_id = f"batch-{batch_id}"
    fresh = saved(contributions(lines), "order-days")
    log = state.rows_of(*LOG, LOG_SCHEMA)
    known = saved(log.join(fresh.select("sls_ord_num").distinct(), "sls_ord_num", "left_semi").select(*LOG_SCHEMA.names), "known-order-days")
    in_effect = lambda rows: latest_deliveries_only(rows, F.col("sls_ord_num"))
    changes = by_day(in_effect(known), -1).union(by_day(in_effect(known.union(fresh)), 1))
    totals = state.rows_of(*DAILY, DAILY_SCHEMA).union(changes).groupBy("order_date").agg(
        *(F.sum(name).alias(name) for name in DAILY_SCHEMA.names[1:])
    )
    written = catalog.write(totals.where("sales_lines > 0").coalesce(1), *DAILY, run_id)
    keyed = fresh.where("sls_ord_num IS NOT NULL")
    stored = state.objects.get(LOG)
    if stored is not None and len(stored.paths) >= MOST_FOLDERS:  # deliveries that were replaced are dropped for good
        longer = catalog.write(in_effect(log.union(keyed)), *LOG, run_id)
    else:
        longer = catalog.append(state, keyed, *LOG, run_id)
    return {DAILY: written, LOG: longer, BATCH: Stored("table", batch_id)}


class DailySalesTable:
    """The daily totals in a catalog of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.catalog = LayeredCatalog(spark, root)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Count the clean lines of one micro-batch, once per batch id."""
        self.catalog.update(lambda state: folded(self.catalog, state, lines, batch_id), f"batch-{batch_id}")

    def result(self) -> DataFrame:
        """One row per order date: total sales, sales lines and distinct orders."""
        return self.catalog.state().rows_of(*DAILY, DAILY_SCHEMA).select(
            "order_date",
            F.when(F.col("sales_n") > 0, F.col("sales")).alias("total_sales"),
            "sales_lines",
            "orders",
        )


def start_daily_sales(spark: SparkSession, landing_path: str, root: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, processing_time: str = "1 minute"):
    """Start the daily-totals stream over a landing folder; progress lives under ``root``."""
    table = DailySalesTable(spark, f"{root}/daily_sales")
    lines = clean_feed_rows(typed_rows(classify_lines(landed_lines(spark, landing_path, max_files_per_trigger))))
    writer = lines.writeStream.foreachBatch(table.apply).option("checkpointLocation", f"{root}/_checkpoints/daily")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(), table


def run_daily_sales(spark: SparkSession, landing_path: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far and return the daily totals."""
    query, table = start_daily_sales(spark, landing_path, root, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return table.result()


def streaming_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales totals of the landed sales lines of a source folder, kept current by a stream.

    Totals and progress stay in the catalog's folder, so calling it again processes only new files.
    """
    return run_daily_sales(spark, feed_landing_path(source_dir), feed_root(spark, source_dir, "daily_sales"))
