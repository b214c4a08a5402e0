"""Warehouse load jobs: full refresh, reruns, failures, restarts, publishing and inventory."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starhouse.operators import reports as rp
from starhouse.plans import loads
from starhouse.plans.model import Warehouse
from starhouse.sources.catalog import LayeredCatalog, UnknownState, column_inventory, table_inventory
from starhouse.sources.schemas import RAW_TABLES

AS_OF = dt.date(2025, 1, 1)
LOAD_TS = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def catalog(spark):
    return LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-catalog-"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bronze_is_row_for_row_and_rerunnable(spark, source, catalog):
    first = {r.table_name: r.row_count for r in loads.load_bronze(spark, source, catalog).collect()}
    for name in RAW_TABLES:
        raw = Warehouse(spark, source).raw(name)
        assert first[name] == raw.count()
        assert _rows(catalog.table("bronze", name)) == _rows(raw)
    second = {r.table_name: r.row_count for r in loads.load_bronze(spark, source, catalog).collect()}
    assert first == second
    assert catalog.table("bronze", "crm_sales_details").count() == first["crm_sales_details"]


def test_failed_load_keeps_previous_version_and_is_audited(spark, source, catalog):
    loads.load_bronze(spark, source, catalog).collect()
    before = catalog.table("bronze", "crm_prd_info").count()
    broken = tempfile.mkdtemp(prefix="starhouse-broken-")
    for name in RAW_TABLES:
        if name != "crm_prd_info":  # the product extract is missing in this delivery
            shutil.copy(os.path.join(source, f"{name}.parquet"), broken)
    with pytest.raises(Exception):
        loads.load_bronze(spark, broken, catalog, run_id="broken-run").collect()
    assert catalog.table("bronze", "crm_prd_info").count() == before
    audit = catalog.audit().where(F.col("run_id") == "broken-run")
    statuses = {(r.table_name, r.status) for r in audit.collect()}
    assert ("crm_cust_info", "ok") in statuses and ("crm_prd_info", "failed") in statuses
    # it stopped at the first failing table
    assert not any(t == "crm_sales_details" for t, _ in statuses)


def test_silver_stamps_one_load_time_and_dedupes_customers(spark, source, catalog):
    loads.load_bronze(spark, source, catalog).collect()
    result = {r.table_name: r.row_count for r in loads.load_silver(spark, catalog, AS_OF, LOAD_TS).collect()}
    raw = Warehouse(spark, source)
    assert result["crm_cust_info"] == raw.raw("crm_cust_info").where("cst_id is not null").select("cst_id").distinct().count()
    for name in RAW_TABLES:
        if name != "crm_cust_info":
            assert result[name] == raw.raw(name).count()
        stamps = catalog.table("silver", name).select("dwh_create_date").distinct().collect()
        assert [r[0] for r in stamps] == [LOAD_TS]


def test_gold_publish_and_views_match_reports(spark, source, catalog):
    loads.load_bronze(spark, source, catalog).collect()
    loads.load_silver(spark, catalog, AS_OF, LOAD_TS).collect()
    out = {r.object_name: (r.object_type, r.row_count) for r in loads.publish_gold(spark, catalog, AS_OF).collect()}
    assert set(out) == {"dim_customers", "dim_product", "fact_sales", "report_customer", "report_products"}
    f, c, p = (catalog.table("gold", n) for n in ("fact_sales", "dim_customers", "dim_product"))
    assert _rows(spark.table("gold.report_customer")) == _rows(rp.report_customer(f, c, AS_OF))
    assert _rows(spark.table("gold.report_products")) == _rows(rp.report_products(f, p, AS_OF))
    w = Warehouse(spark, source)
    assert out["fact_sales"] == ("table", w.fact_sales.count())


def test_refresh_restarts_only_unfinished_steps(spark, source, catalog):
    run = "restart-run"
    loads.load_bronze(spark, source, catalog, run).collect()  # a run that stopped after the raw load
    first = _rows(loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS, run_id=run))
    bronze_writes = catalog.audit().where((F.col("run_id") == run) & (F.col("layer") == "bronze")).count()
    assert bronze_writes == len(RAW_TABLES)  # not written again
    again = _rows(loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS, run_id=run))
    assert first == again and len(first) == 17
    clean = _rows(loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS))
    assert clean == first


def test_inventories(spark, source, catalog):
    loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS).collect()
    inv = table_inventory(catalog.state()).collect()
    assert len(inv) == 17
    assert {r.table_name for r in inv if r.table_type == "view"} == {"report_customer", "report_products"}
    cols = column_inventory(catalog.state(), "silver.crm_sales_details").orderBy("position").collect()
    assert [r.column_name for r in cols][-1] == "dwh_create_date" and len(cols) == 10
    assert [r.data_type for r in cols][3] == "date"
    assert column_inventory(catalog.state(), "silver.no_such_table").count() == 0


def test_csv_extracts_keep_padding_and_read_empty_fields_as_null(spark, source):
    folder = tempfile.mkdtemp(prefix="starhouse-csv-")
    header = {
        "crm_cust_info": "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "crm_prd_info": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "crm_sales_details": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,"
                             "sls_quantity,sls_price",
        "erp_cust_az12": "cid,bdate,gen",
        "erp_loc_a101": "cid,cntry",
        "erp_px_cat_g1v2": "id,cat,subcat,maintenance",
    }
    # made-up extract lines for the test: padding, empty fields, CRLF line ends
    body = {
        "crm_cust_info": ["1, CU1 ,Ann,Lee, M,,2020-01-01", "2,CU2,,Kim,S,F,"],
        "crm_prd_info": ["10,CO-RF-P1,Frame ,5,R ,2020-01-01 00:00:00,"],
        "crm_sales_details": ["SO1,P1,1,20200101,20200102,20200110,10,1,10", "SO2, P1 ,,0,,,,,"],
        "erp_cust_az12": ["NASCU1,1980-05-05,Male"],
        "erp_loc_a101": ["CU-1, usa"],
        "erp_px_cat_g1v2": ["CO_RF,Components,Frames,Yes"],
    }
    for name in header:
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as fh:
            fh.write("\r\n".join([header[name]] + body[name]) + "\r\n")
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-csvcat-"))
    counts = {r.table_name: r.row_count for r in loads.load_bronze(spark, folder, catalog, source_format="csv").collect()}
    assert counts["crm_cust_info"] == 2 and counts["crm_sales_details"] == 2
    cust = {r.cst_id: r for r in catalog.table("bronze", "crm_cust_info").collect()}
    assert cust[1].cst_key == " CU1 " and cust[1].cst_marital_status == " M" and cust[1].cst_gndr is None
    assert cust[2].cst_firstname is None and cust[2].cst_create_date is None
    sales = {r.sls_ord_num: r for r in catalog.table("bronze", "crm_sales_details").collect()}
    assert sales["SO2"].sls_prd_key == " P1 " and sales["SO2"].sls_cust_id is None and sales["SO2"].sls_order_dt == 0


def test_attach_restores_current_versions(spark, source):
    root = tempfile.mkdtemp(prefix="starhouse-attach-")
    catalog = LayeredCatalog(spark, root)
    loads.load_bronze(spark, source, catalog).collect()
    before = catalog.table("bronze", "erp_loc_a101").count()
    spark.sql("DROP TABLE bronze.erp_loc_a101")  # metadata only: the data folder stays
    LayeredCatalog(spark, root).attach()
    assert spark.table("bronze.erp_loc_a101").count() == before


def test_inventory_after_a_feed_lists_the_same_objects(spark, source):
    from starhouse.plans.feed import apply_sales_feed

    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-inv-"))
    loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS).collect()
    apply_sales_feed(spark, catalog, spark.read.parquet(os.path.join(source, "crm_sales_feed.parquet"))).collect()
    names = {(r.layer, r.table_name) for r in table_inventory(catalog.state()).collect()}
    assert len(names) == 17 and not any(n.startswith("_") for _, n in names)


def test_a_failed_refresh_leaves_all_tables_as_they_were(spark, source, monkeypatch):
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-switch-"))
    loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS).collect()
    before = catalog.state()
    write = catalog.write
    for failing in ("erp_px_cat_g1v2", "fact_sales"):

        def fail_once(df, layer, name, run_id):
            if name == failing and layer != "bronze":
                raise RuntimeError("made-up failure")
            return write(df, layer, name, run_id)

        monkeypatch.setattr(catalog, "write", fail_once)
        with pytest.raises(RuntimeError):
            loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS)
        monkeypatch.setattr(catalog, "write", write)
        assert (catalog.state().number, catalog.state().objects) == (before.number, before.objects)


def test_readers_see_one_state_while_tables_are_published(spark, monkeypatch):
    """Two tables always hold the same made-up number; readers come between all steps of publishing."""
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-states-"))
    seen = []

    def look(*_):
        state = catalog.state()
        if state.number:
            seen.append([state.table("gold", name).first().n for name in ("left", "right")])

    point, write = catalog.point, catalog.write
    monkeypatch.setattr(catalog, "point", lambda *names: (look(), point(*names)))
    for number in range(3):
        table = spark.createDataFrame([(number,)], "n int")
        versions = {}
        for name in ("left", "right"):
            versions["gold", name] = write(table, "gold", name, f"run{number}")
            look()
        catalog.commit(versions, f"run{number}")
    assert len(seen) > 8 and all(left == right for left, right in seen)


def test_jobs_that_run_at_once_keep_each_others_log_rows_and_tables(spark):
    root = tempfile.mkdtemp(prefix="starhouse-threads-")

    def job(number):
        catalog = LayeredCatalog(spark, root)
        for k in range(15):
            catalog.record(f"job{number}", "bronze", f"t{k}", "table", None, k, 0.0, "ok")
        catalog.publish(spark.createDataFrame([(number,)], "n int"), "bronze", f"of_job{number}", f"job{number}")

    with ThreadPoolExecutor(3) as jobs:
        list(jobs.map(job, range(3)))
    catalog = LayeredCatalog(spark, root)
    log = Counter((row.run_id, row.table_name) for row in catalog.audit().collect())
    expected = [(f"job{n}", f"t{k}") for n in range(3) for k in range(15)] + [(f"job{n}", f"of_job{n}") for n in range(3)]
    assert log == Counter(expected)
    assert [catalog.table("bronze", f"of_job{n}").first().n for n in range(3)] == [0, 1, 2]


def test_updates_start_again_when_another_job_was_faster(spark):
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-update-"))
    number = lambda n: spark.createDataFrame([(n,)], "n int")
    catalog.publish(number(1), "silver", "t", "first")
    other = iter([lambda: catalog.publish(number(10), "silver", "t", "other"), lambda: None])

    def add_one(state):
        n = state.table("silver", "t").first().n
        next(other)()
        return {("silver", "t"): catalog.write(number(n + 1), "silver", "t", "update")}

    assert catalog.update(add_one, "update").table("silver", "t").first().n == 11


def test_rolling_back(spark, source):
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-rollback-"))
    table = lambda n: spark.createDataFrame([(n,)], "n int")
    catalog.publish(table(1), "silver", "t", "one")
    first = catalog.state()
    catalog.publish(table(2), "silver", "t", "two")
    catalog.publish(table(3), "silver", "new", "two")
    assert catalog.roll_back(first.number, "back").table("silver", "t").first().n == 1
    assert ("silver", "new") not in catalog.state() and not spark.catalog.tableExists("silver.new")
    assert spark.table("silver.t").first().n == 1
    now = catalog.state().number
    assert catalog.roll_back(now, "again").number == now
    with pytest.raises(UnknownState):
        catalog.roll_back(99, "nowhere")
    assert [(row.state, row.run_id) for row in catalog.history().collect()] == [(1, "one"), (2, "two"), (3, "two"), (4, "back")]


def test_long_errors_are_audited_whole(spark):
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-error-"))
    text = "made-up error " * 500

    def fail():
        raise ValueError(text)

    with pytest.raises(ValueError):
        catalog.write(fail, "bronze", "t", "run")
    assert catalog.audit().first().error == f"ValueError: {text}"


def test_checks_see_damage_in_loaded_tables(spark, source):
    from starhouse.plans.quality import dq_duplicate_keys

    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-damage-"))
    loads.warehouse_refresh(spark, source, catalog, AS_OF, LOAD_TS).collect()
    count = lambda: dq_duplicate_keys(spark, catalog).where("layer = 'silver' and table_name = 'crm_cust_info'").count()
    healthy = count()
    customers = spark.read.parquet(catalog.location("silver", "crm_cust_info"))
    catalog.publish(customers.unionByName(customers.limit(1)), "silver", "crm_cust_info", "damage")
    assert count() == healthy + 1
