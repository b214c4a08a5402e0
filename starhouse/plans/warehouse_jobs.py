"""The warehouse load jobs as runnable queries over a folder of extracts.

Each folder has a warehouse of its own under the session's warehouse directory.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import silver as sv
from starhouse.plans import loads
from starhouse.sources.catalog import LayeredCatalog
from starhouse.sources.catalog import column_inventory as columns_of
from starhouse.sources.catalog import table_inventory as tables_of


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the six raw tables; one result row per table."""
    return loads.load_bronze(spark, source_dir, LayeredCatalog.of_source(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw load followed by the clean load; one result row per clean table."""
    catalog = LayeredCatalog.of_source(spark, source_dir)
    run_id = loads.new_run_id()
    loads.load_bronze(spark, source_dir, catalog, run_id)
    return loads.load_silver(spark, catalog, sv.DEFAULT_AS_OF, sv.DEFAULT_LOAD_TS, run_id)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and clean loads, then the gold publish; one result row per gold object."""
    catalog = LayeredCatalog.of_source(spark, source_dir)
    run_id = loads.new_run_id()
    loads.load_bronze(spark, source_dir, catalog, run_id)
    loads.load_silver(spark, catalog, sv.DEFAULT_AS_OF, sv.DEFAULT_LOAD_TS, run_id)
    return loads.publish_gold(spark, catalog, sv.DEFAULT_AS_OF, run_id)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end refresh; 17 result rows."""
    return loads.warehouse_refresh(spark, source_dir, LayeredCatalog.of_source(spark, source_dir))


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then list its tables and views with row counts."""
    return tables_of(loads.refresh(spark, source_dir, LayeredCatalog.of_source(spark, source_dir)))


def column_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw and clean layers, then describe the columns of silver.crm_sales_details."""
    load_silver(spark, source_dir)
    return columns_of(LayeredCatalog.of_source(spark, source_dir).state(), "silver.crm_sales_details")


def load_log(catalog: LayeredCatalog) -> DataFrame:
    """What every load wrote, how long it took and what failed."""
    return catalog.audit().select(
        "run_id", "layer", F.col("table_name").alias("name"), "row_count", "status", "seconds", "error"
    )


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load log of two refreshes, ``a`` and ``b``, that fill an empty warehouse at the same time."""
    catalog = LayeredCatalog.of_source(spark, source_dir, f"audit/{loads.new_run_id()}")
    with ThreadPoolExecutor(2) as jobs:
        for done in [jobs.submit(loads.refresh, spark, source_dir, catalog, run_id=run_id) for run_id in ("a", "b")]:
            done.result()
    return load_log(catalog)
