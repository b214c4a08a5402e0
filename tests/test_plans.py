"""Plan shape: no Python in batch plans, pushed-down scans, no single-task window over raw rows."""

import os

import pytest

from starhouse.operators import star
from starhouse.plans import exploration, quality, reports, star_queries


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    star_queries.fact_sales, reports.report_customer, reports.report_products, exploration.kpi_summary,
    exploration.product_yearly_performance, exploration.price_outliers, exploration.cumulative_sales,
    quality.dq_orphan_fact_rows,
]


@pytest.mark.parametrize("fn", BATCH, ids=[f.__name__ for f in BATCH])
def test_batch_plans_stay_in_the_jvm(spark, source, fn):
    plan = _plan(fn(spark, source))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_fact_scan_reads_only_needed_columns(spark, source):
    plan = _plan(exploration.sales_by_year(spark, source))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "crm_sales_details" in line]
    assert scans, plan
    read_schema = scans[0].split("ReadSchema:")[1]
    assert "sls_order_dt" in read_schema and "sls_ord_num" not in read_schema and "sls_ship_dt" not in read_schema


def test_reports_aggregate_before_joining_dimensions(spark, source):
    plan = reports.report_customer(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    # the top join pairs aggregated fact rows with the dimension
    top_join = plan.find("Join LeftOuter")
    assert top_join != -1 and plan.find("Aggregate", top_join) != -1


def _sales_tables(spark):
    sales = spark.createDataFrame(
        [("O1", "a-1 ", 1, 5), ("O2", "A-1", None, 6), ("O3", None, 2, 7), ("O4", "B-2", 2, 8)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_sales bigint",
    ).selectExpr("*", "DATE'2024-05-01' AS sls_order_dt", "DATE'2024-05-02' AS sls_ship_dt", "DATE'2024-05-09' AS sls_due_dt",
                 "1L AS sls_quantity", "sls_sales AS sls_price")
    customers = spark.createDataFrame([(1, 11), (2, 12), (2, 13), (None, 14)], "customer_id bigint, customer_key bigint")
    return sales, customers


def test_sales_lines_are_not_sorted_to_find_their_keys(spark):
    sales, customers = _sales_tables(spark)
    products = spark.createDataFrame([("A-1", 21), (None, 22)], "product_number string, product_key bigint")
    fact = star.fact_sales(sales, products, customers)
    assert "Sort" not in _plan(fact)
    rows = {(r.order_number, r.product_key, r.customer_key) for r in fact.collect()}
    assert rows == {("O1", 21, 11), ("O2", 21, None), ("O3", None, 12), ("O3", None, 13), ("O4", None, 12), ("O4", None, 13)}
