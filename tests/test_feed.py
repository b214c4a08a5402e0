"""Landed sales feed: parsing, quarantine, merging deliveries, idempotent re-application."""

import datetime as dt
import tempfile

import pytest
from starhouse.plans import feed as feed_plans
from starhouse.plans import loads
from starhouse.sources.catalog import LayeredCatalog
from starhouse.sources.schemas import CRM_SALES_FEED

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
T1 = dt.datetime(2025, 1, 2, 2, 0)
T2 = dt.datetime(2025, 1, 3, 2, 0)


def _feed(spark, files):
    """Rows of landed files; the order numbers and amounts are made up for the test."""
    rows = []
    for name, landed, lines in files:
        for i, text in enumerate([HEADER] + lines, start=1):
            rows.append((name, landed, i, text))
    return spark.createDataFrame(rows, CRM_SALES_FEED)


def test_ingest_raises_above_max_errors(spark):
    df = _feed(spark, [("f1.csv", T1, ["junk", "SO1,P1,1,1,1,1,1,1,1"])])
    root = tempfile.mkdtemp(prefix="starhouse-ingest-")
    assert feed_plans.ingest_feed(spark, df, root, max_errors=1).count() == 1
    root = tempfile.mkdtemp(prefix="starhouse-ingest-")
    with pytest.raises(feed_plans.TooManyInvalidLines):
        feed_plans.ingest_feed(spark, df, output_root=root, max_errors=0)
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_ingesting_twice_adds_only_new_files(spark):
    root = tempfile.mkdtemp(prefix="starhouse-ingest-")
    first = _feed(spark, [("f1.csv", T1, ["junk", "SO1,P1,1,1,1,1,1,1,1", "SO1,P1,1,1,1,1,1,1,1"])])
    both = first.unionByName(_feed(spark, [("f2.csv", T2, ["SO2,P1,1,1,1,1,1,1,1\r\r", "SO3,P1,1,1,1,1,1,1,1\r"])]))
    for feed, orders in ((first, ["SO1", "SO1"]), (first, ["SO1", "SO1"]), (both, ["SO1", "SO1", "SO3"]), (both, ["SO1", "SO1", "SO3"])):
        assert sorted(r.sls_ord_num for r in feed_plans.ingest_feed(spark, feed, root).collect()) == orders
    assert spark.read.parquet(f"{root}/quarantine").count() == 2
    counts = spark.read.parquet(f"{root}/file_counts").orderBy("file_name").collect()
    assert [(r.file_name, r.valid_lines, r.invalid_lines) for r in counts] == [("f1.csv", 2, 1), ("f2.csv", 1, 1)]


def test_an_older_delivery_applied_later_does_not_win(spark, data_dir):
    catalog = LayeredCatalog(spark, tempfile.mkdtemp(prefix="starhouse-late-"))
    source = f"{data_dir}/sf0.001"
    loads.load_bronze(spark, source, catalog).collect()
    loads.load_silver(spark, catalog).collect()
    # made-up order number that is not in the extract
    newer = _feed(spark, [("new.csv", T2, ["SOX1,NEW,1,20240101,,,9,1,9"])])
    older = _feed(spark, [("old.csv", T1, ["SOX1,OLD,1,20240101,,,1,1,1", "SOX1,OLD2,1,20240101,,,2,1,2"])])
    feed_plans.apply_sales_feed(spark, catalog, newer).collect()
    table = feed_plans.apply_sales_feed(spark, catalog, older)
    lines = [r.sls_prd_key for r in table.where("sls_ord_num = 'SOX1'").collect()]
    assert lines == ["NEW"]
