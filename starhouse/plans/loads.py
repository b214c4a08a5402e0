"""Warehouse load jobs: raw load, clean load, gold publish and the end-to-end refresh.

Each job writes new versions of its tables through ``LayeredCatalog`` and then makes readers see
all of them in one step.  A job stops at the first failing table and raises; readers then
keep the previous versions.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import silver as sv
from starhouse.operators import star
from starhouse.plans.gold_views import REPORT_CUSTOMER_VIEW_SQL, REPORT_PRODUCTS_VIEW_SQL
from starhouse.sources.catalog import LayeredCatalog, Names, State, Stored
from starhouse.sources.raw import ingest_csv, read_extract
from starhouse.sources.schemas import RAW_TABLES

RESULT_SCHEMA = "layer string, table_name string, row_count bigint, status string"
GOLD_RESULT_SCHEMA = "layer string, object_name string, object_type string, row_count bigint"
GOLD_TABLES = ("dim_customers", "dim_product", "fact_sales")
GOLD_VIEWS = {"report_customer": REPORT_CUSTOMER_VIEW_SQL, "report_products": REPORT_PRODUCTS_VIEW_SQL}


def new_run_id() -> str:
    return f"{_dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _written(catalog: LayeredCatalog, layer: str, tables: dict, run_id: str, skip_done: bool) -> dict[str, Stored]:
    """Write new versions of a layer's tables, by name.

    With ``skip_done``, versions that this run already wrote are taken as they are.
    """
    done = catalog.completed(run_id) if skip_done else {}
    return {name: done.get((layer, name)) or catalog.write(build, layer, name, run_id) for name, build in tables.items()}


def _of_layer(layer: str, tables: dict[str, Stored]) -> dict[Names, Stored]:
    return {(layer, name): stored for name, stored in tables.items()}


def write_raw(spark: SparkSession, source_dir: str | dict[str, str], catalog: LayeredCatalog, run_id: str,
              source_format: str = "parquet", skip_done: bool = False, names: Collection[str] = RAW_TABLES) -> dict[str, Stored]:
    """New versions of raw tables from the extracts, row for row."""
    def build(name: str) -> DataFrame:
        if source_format == "csv":
            path = source_dir[name] if isinstance(source_dir, dict) else f"{source_dir.rstrip('/')}/{name}.csv"
            return ingest_csv(spark, path, RAW_TABLES[name])
        return read_extract(spark, source_dir, name)

    return _written(catalog, "bronze", {name: partial(build, name) for name in names}, run_id, skip_done)


def load_bronze(spark: SparkSession, source_dir: str | dict[str, str], catalog: LayeredCatalog,
                run_id: str | None = None, source_format: str = "parquet", skip_done: bool = False) -> DataFrame:
    """Full refresh of the six raw tables from the extracts, row for row.

    ``source_format`` is ``'parquet'`` (one ``<name>.parquet`` per extract)
    or ``'csv'`` (one ``<name>.csv`` with a header); for CSV, ``source_dir`` may
    also give each table's own path.  With ``skip_done``, tables this run already
    wrote are kept (used when resuming a run).
    """
    run_id = run_id or new_run_id()
    written = write_raw(spark, source_dir, catalog, run_id, source_format, skip_done)
    catalog.commit(_of_layer("bronze", written), run_id)
    return spark.createDataFrame([("bronze", name, stored.rows, "ok") for name, stored in written.items()], RESULT_SCHEMA)


def write_clean(spark: SparkSession, raw: dict[str, Stored], catalog: LayeredCatalog, as_of: _dt.date, load_ts: _dt.datetime,
                run_id: str, skip_done: bool = False) -> dict[str, Stored]:
    """New versions of the clean tables that belong to these versions of raw tables."""
    tables = {name: spark.read.schema(stored.schema).parquet(*stored.paths) for name, stored in raw.items()}
    clean = {
        "crm_cust_info": lambda df: sv.silver_customers(df, load_ts),
        "crm_prd_info": lambda df: sv.silver_products(df, load_ts),
        "crm_sales_details": lambda df: sv.silver_sales(df, load_ts),
        "erp_cust_az12": lambda df: sv.silver_demographics(df, as_of, load_ts),
        "erp_loc_a101": lambda df: sv.silver_locations(df, load_ts),
        "erp_px_cat_g1v2": lambda df: sv.silver_categories(df, load_ts),
    }
    return _written(catalog, "silver", {name: partial(clean[name], df) for name, df in tables.items()}, run_id, skip_done)


def reset_feeds(state: State) -> dict[Names, None]:
    """Forget which landed files the clean tables hold, for when those are loaded anew."""
    return {names: None for names in state.objects if names[0] == "silver" and names[1].startswith("_")}


def load_silver(spark: SparkSession, catalog: LayeredCatalog, as_of: _dt.date = sv.DEFAULT_AS_OF,
                load_ts: _dt.datetime = sv.DEFAULT_LOAD_TS, run_id: str | None = None) -> DataFrame:
    """Refresh the six clean tables from the raw layer, all stamped with ``load_ts``, in one step."""
    run_id = run_id or new_run_id()
    state = catalog.state()
    written = write_clean(spark, {name: state.objects["bronze", name] for name in RAW_TABLES}, catalog, as_of, load_ts, run_id)
    catalog.commit(reset_feeds(state) | _of_layer("silver", written), run_id)
    return spark.createDataFrame([("silver", name, stored.rows, "ok") for name, stored in written.items()], RESULT_SCHEMA)


def write_gold(spark: SparkSession, catalog: LayeredCatalog, silver: dict[str, Stored], as_of: _dt.date, run_id: str,
               skip_done: bool = False) -> dict[str, Stored]:
    """New versions of the star tables and the two report views over these versions of the clean tables.

    The fact reads the new dimensions, so its keys match theirs, and the views name the new folders.
    """
    clean = {name: spark.read.schema(stored.schema).parquet(*stored.paths) for name, stored in silver.items()}
    dimensions = {
        "dim_customers": lambda: star.dim_customers(
            clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"]),
        "dim_product": lambda: star.dim_product(clean["crm_prd_info"], clean["erp_px_cat_g1v2"]),
    }
    written = _written(catalog, "gold", dimensions, run_id, skip_done)

    def fact() -> DataFrame:
        customers, products = (spark.read.parquet(*written[name].paths) for name in ("dim_customers", "dim_product"))
        return star.fact_sales(clean["crm_sales_details"], products, customers, written["dim_product"].rows)

    written |= _written(catalog, "gold", {"fact_sales": fact}, run_id, skip_done)
    folders = {name: f"parquet.`{stored.paths[0]}`" for name, stored in written.items()}
    for name, sql in GOLD_VIEWS.items():
        started, query = time.monotonic(), sql.format(as_of=as_of.isoformat(), **folders)
        written[name] = Stored("view", spark.sql(query).count(), query=query)
        catalog.record(run_id, "gold", name, "view", None, written[name].rows, round(time.monotonic() - started, 3), "ok")
    return written


def publish_gold(spark: SparkSession, catalog: LayeredCatalog, as_of: _dt.date = sv.DEFAULT_AS_OF,
                 run_id: str | None = None) -> DataFrame:
    """Materialise the star from the clean tables and publish it with the two report views.

    All five objects change in one step, so readers find the fact, the dimensions and the reports
    of one run.  A failure leaves the previous gold objects in place.
    """
    run_id = run_id or new_run_id()
    state = catalog.state()
    written = write_gold(spark, catalog, {name: state.objects["silver", name] for name in RAW_TABLES}, as_of, run_id)
    catalog.commit(_of_layer("gold", written), run_id)
    return spark.createDataFrame([("gold", name, stored.kind, stored.rows) for name, stored in written.items()], GOLD_RESULT_SCHEMA)


def refresh(spark: SparkSession, source_dir: str | dict[str, str], catalog: LayeredCatalog,
            as_of: _dt.date = sv.DEFAULT_AS_OF, load_ts: _dt.datetime = sv.DEFAULT_LOAD_TS,
            run_id: str | None = None, source_format: str = "parquet") -> State:
    """Load everything, make readers see it in one step, and return what this run loaded.

    Starting again with the run id of a stopped or failed run keeps the versions that run
    already wrote and writes only the rest.
    """
    run_id = run_id or new_run_id()
    raw = write_raw(spark, source_dir, catalog, run_id, source_format, skip_done=True)
    silver = write_clean(spark, raw, catalog, as_of, load_ts, run_id, skip_done=True)
    gold = write_gold(spark, catalog, silver, as_of, run_id, skip_done=True)
    loaded = _of_layer("bronze", raw) | _of_layer("silver", silver) | _of_layer("gold", gold)
    state = catalog.commit(reset_feeds(catalog.state()) | loaded, run_id)
    return State(spark, state.number, run_id, state.made_at, loaded)


def warehouse_refresh(spark: SparkSession, source_dir: str | dict[str, str], catalog: LayeredCatalog,
                      as_of: _dt.date = sv.DEFAULT_AS_OF, load_ts: _dt.datetime = sv.DEFAULT_LOAD_TS,
                      run_id: str | None = None, source_format: str = "parquet") -> DataFrame:
    """Raw load, clean load and gold publish in order, as one change; restartable under the same ``run_id``."""
    state = refresh(spark, source_dir, catalog, as_of, load_ts, run_id, source_format)
    rows = [(layer, name, stored.rows) for (layer, name), stored in state.objects.items()]
    return spark.createDataFrame(rows, "layer string, name string, row_count bigint")
