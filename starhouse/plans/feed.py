"""Landed sales feed jobs: batch ingest, merge into clean sales, lifetime and lateness."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starhouse.operators import sales_feed as sf
from starhouse.operators import silver as sv
from starhouse.operators.deliveries import latest_deliveries_only
from starhouse.operators.totals import gathering_tasks
from starhouse.plans.loads import new_run_id, reset_feeds
from starhouse.plans.model import Warehouse
from starhouse.session import saved
from starhouse.sources.catalog import DELIVERY_COLUMNS, MOST_FOLDERS, LayeredCatalog, Names, State, Stored, feed_root, read_if_written
from starhouse.sources.feed import FEED_KEYS, classify_lines, per_file_counts, quarantined_lines, typed_rows
from starhouse.sources.raw import read_sales_feed
from starhouse.sources.schemas import CRM_SALES_FEED, RAW_TABLES


class TooManyInvalidLines(RuntimeError):
    """Raised when a feed has more malformed lines than allowed."""


INGESTED_SCHEMA = StructType([*RAW_TABLES["crm_sales_details"], *(CRM_SALES_FEED[name] for name in FEED_KEYS)])

#: What identifies a landed sales file.
SALES_FILE_KEYS = ["file_name", "landed_at"]
FILE_COUNTS_SCHEMA = "file_name string, landed_at timestamp_ntz, valid_lines bigint, invalid_lines bigint, batch_id string"


def ingest_batch(spark: SparkSession, feed: DataFrame, root: str, keys: list[str], counts_schema: str,
                 classify: Callable[[DataFrame], DataFrame], tables: dict[str, Callable[[DataFrame], DataFrame]],
                 max_errors: int | None = None) -> None:
    """Parse the files of a feed that were not ingested before, setting malformed lines aside.

    Every batch writes folders of its own below ``<root>``: the typed rows of each of ``tables``, the invalid
    lines (``quarantine``) and, last, the valid and invalid lines per file (``file_counts``).  A batch
    without counts was stopped and is not read.
    """
    batch = f"batch_id={uuid.uuid4().hex}"
    known = read_if_written(spark, f"{root}/file_counts", counts_schema).select(*keys).distinct()
    staged = saved(classify(feed.join(known, keys, "left_anti").select(*feed.columns)), "landed-lines")
    counts = saved(per_file_counts(staged, keys), "file-counts")
    files, bad = counts.agg(F.count("*"), F.coalesce(F.sum("invalid_lines"), F.lit(0))).first()
    if files:
        quarantined_lines(staged, keys).write.parquet(f"{root}/quarantine/{batch}")
        if max_errors is not None and bad > max_errors:
            raise TooManyInvalidLines(f"{bad} invalid lines, more than {max_errors}; see {root}/quarantine")
        for name, typed in tables.items():
            typed(staged).write.parquet(f"{root}/{name}/{batch}")
        counts.write.parquet(f"{root}/file_counts/{batch}")


def first_batches(spark: SparkSession, root: str, keys: list[str], counts_schema: str) -> DataFrame:
    """Each ingested file with the batch that counts for it, should two jobs have read it at the same time."""
    counts = read_if_written(spark, f"{root}/file_counts", counts_schema)
    return counts.groupBy(*keys).agg(F.min("batch_id").alias("batch_id"))


def ingested(spark: SparkSession, root: str, name: str, schema: StructType, batches: DataFrame) -> DataFrame:
    """Rows of the batches that were ingested completely."""
    rows = read_if_written(spark, f"{root}/{name}", StructType([*schema, StructField("batch_id", StringType())]))
    return rows.join(batches, ["file_name", "landed_at", "batch_id"], "left_semi").select(*schema.names)


def ingest_feed(spark: SparkSession, feed: DataFrame, output_root: str, max_errors: int | None = None) -> DataFrame:
    """Parse landed lines into typed raw sales rows, setting malformed lines aside (see ``ingest_batch``).

    Files ingested before are skipped, so a repeated call changes nothing.  Raises ``TooManyInvalidLines``,
    after the quarantine is written, when new invalid lines exceed ``max_errors`` (unset: no
    limit).  Returns all rows ingested so far.
    """
    root = output_root.rstrip("/")
    ingest_batch(spark, feed, root, SALES_FILE_KEYS, FILE_COUNTS_SCHEMA, classify_lines, {"crm_sales_details": typed_rows}, max_errors)
    batches = first_batches(spark, root, SALES_FILE_KEYS, FILE_COUNTS_SCHEMA)
    return ingested(spark, root, "crm_sales_details", INGESTED_SCHEMA, batches)


def ingest_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the valid landed lines of a source folder as typed raw sales rows; a second call adds nothing."""
    return ingest_feed(spark, read_sales_feed(spark, source_dir), feed_root(spark, source_dir, "batches"))


def merged_sales(w: Warehouse, load_ts: _dt.datetime) -> DataFrame:
    """Clean sales of the extract with the whole landed feed merged in."""
    parsed = typed_rows(classify_lines(w.sales_feed()))
    return sf.merge_sales(w.silver_sales, sf.clean_feed_rows(parsed, load_ts), load_ts)


def sales_feed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load clean sales and merge the landed feed of the same folder into them.

    The latest delivery of an order replaces its earlier lines.
    """
    w, run_id = Warehouse(spark, source_dir), new_run_id()
    catalog = LayeredCatalog.of_source(spark, source_dir, "sales_feed")
    loaded = catalog.write(lambda: w.silver_sales, "silver", "crm_sales_details", run_id)
    catalog.commit(reset_feeds(catalog.state()) | {SALES: loaded}, run_id)
    return apply_sales_feed(spark, catalog, w.sales_feed(), w.load_ts, run_id)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer lifetime over the extract and landed feed combined."""
    w = Warehouse(spark, source_dir)
    tasks = gathering_tasks(w.raw("crm_sales_details").count() + w.sales_feed().count())
    return sf.customer_lifetime(merged_sales(w, w.load_ts), w.raw("crm_cust_info"), tasks)


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month, how the landed feed changes sales that were reported from the extract."""
    w = Warehouse(spark, source_dir)
    return sf.restatements(w.silver_sales, sf.clean_feed_rows(typed_rows(classify_lines(w.sales_feed())), w.load_ts))


def late_sales_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: lines that landed more than a week after their order date."""
    parsed = typed_rows(classify_lines(Warehouse(spark, source_dir).sales_feed()))
    return sf.late_arrivals(parsed, 7)


QUARANTINE_SCHEMA = StructType([CRM_SALES_FEED[name] for name in ("file_name", "landed_at", "line_no", "line")]).add("reason", "string")
SALES_FILES_SCHEMA = StructType([CRM_SALES_FEED[name] for name in SALES_FILE_KEYS])
SALES, SALES_FILES, SALES_QUARANTINE = (("silver", name) for name in ("crm_sales_details", "_sales_files", "_sales_quarantine"))

#: Sales lines that a bucket should hold when the first feed is merged.
BUCKET_LINES = 250_000


def bucket_of(order: Column, number: int) -> Column:
    """Which of ``number`` buckets an order's lines are stored in; lines without an order have one of their own."""
    hashed = F.pmod(F.xxhash64(order), F.lit(number)).cast("string")
    return F.concat(F.when(order.isNotNull(), hashed).otherwise("none"), F.lit(f"-{number}"))


def merged_sales_versions(catalog: LayeredCatalog, state: State, feed: DataFrame, load_ts: _dt.datetime, run_id: str) -> dict[Names, Stored]:
    """New versions of the clean sales with the feed merged in, and of the lists of merged files and invalid lines.

    The table is stored in buckets by order number, written when the first feed arrives.  Later feeds
    write anew only the buckets that hold an order delivered again; the lines of new orders are added
    in folders of their own, until a bucket has too many.  Files merged before are skipped; without new ones the result is empty.
    """
    spark = catalog.spark
    files = state.rows_of(*SALES_FILES, SALES_FILES_SCHEMA)
    classified = saved(classify_lines(feed.join(files, SALES_FILE_KEYS, "left_anti").select(*feed.columns)), "landed-lines")
    new_files = classified.select(*SALES_FILE_KEYS).distinct()
    if new_files.isEmpty():
        return {}
    fresh = saved(sf.clean_feed_rows(typed_rows(classified), load_ts), "fresh-sales")
    stored = state.objects[SALES]
    read = lambda paths: spark.read.schema(StructType([*stored.schema, *DELIVERY_COLUMNS])).parquet(*paths)
    bucket = {path: path.rsplit("/bucket=", 1)[-1] for path in stored.paths if "/bucket=" in path}
    if bucket:
        number = int(next(iter(bucket.values())).rsplit("-", 1)[-1])
        own = fresh.where("sls_ord_num IS NOT NULL").select("sls_ord_num", bucket_of(F.col("sls_ord_num"), number).alias("bucket")).distinct()
        reached = {row.bucket for row in own.select("bucket").distinct().collect()}
        nearby = [path for path in stored.paths if bucket[path] in reached]
        again = read(nearby).join(own, "sls_ord_num", "left_semi") if nearby else None
        restated = {row.bucket for row in again.select(bucket_of(F.col("sls_ord_num"), number).alias("bucket")).distinct().collect()} if nearby else set()
        crowded = {name for name, folders in Counter(bucket.values()).items() if folders >= MOST_FOLDERS}
        replaced = [path for path in stored.paths if bucket[path] in restated | crowded]
    else:
        number, replaced = max(8, min(4096, stored.rows // BUCKET_LINES)), list(stored.paths)
    before = read(replaced) if replaced else None
    lines = fresh.select(*sf.SILVER_SALES_COLUMNS, *SALES_FILE_KEYS)
    merged = latest_deliveries_only(lines if before is None else before.select(*lines.columns).union(lines), F.col("sls_ord_num"))
    # Adaptive execution gives each task about as much to write, also where one bucket holds most lines.
    in_buckets = lambda df: df.withColumn("bucket", bucket_of(F.col("sls_ord_num"), number)).hint("rebalance", "bucket")
    written = catalog.write(merged, *SALES, run_id, in_buckets)
    kept = tuple(path for path in stored.paths if path not in replaced)
    rows = stored.rows + written.rows - (0 if before is None else before.count())
    return {
        SALES: Stored("table", rows, kept + written.paths, written.columns),
        SALES_FILES: catalog.append(state, new_files.select(*SALES_FILES_SCHEMA.names), *SALES_FILES, run_id),
        SALES_QUARANTINE: catalog.append(state, quarantined_lines(classified).select(*QUARANTINE_SCHEMA.names), *SALES_QUARANTINE, run_id),
    }


def apply_sales_feed(spark: SparkSession, catalog: LayeredCatalog, feed: DataFrame,
                     load_ts: _dt.datetime = sv.DEFAULT_LOAD_TS, run_id: str | None = None) -> DataFrame:
    """Merge a landed feed into ``silver.crm_sales_details`` of a catalog.

    Lines, merged files and invalid lines take effect in one step or, after a failure, not at all.  Applying
    a file again changes nothing; after a reload of the clean table the feed applies anew.
    """
    run_id = run_id or new_run_id()
    return catalog.update(lambda state: merged_sales_versions(catalog, state, feed, load_ts, run_id), run_id).table(*SALES)


def quarantined_feed_lines(spark: SparkSession, catalog: LayeredCatalog) -> DataFrame:
    """Invalid lines of the files merged into the catalog's clean sales."""
    return catalog.state().rows_of(*SALES_QUARANTINE, QUARANTINE_SCHEMA)
