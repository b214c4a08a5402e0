"""Totals with distinct counts equal Spark's own, and tasks hold only the lines that they were dealt."""

import pytest
from pyspark.sql import functions as F

from starhouse.operators import star
from starhouse.operators.totals import gathering_tasks, totals_by


def _lines(spark):
    rows = [(None if i % 11 == 0 else i % 5, None if i % 7 == 0 else f"o{i % 40}", None if i % 3 == 0 else i % 13, None if i % 5 == 1 else i) for i in range(600)]
    return spark.createDataFrame(rows + [(9, None, None, None)], "k bigint, o string, c bigint, v bigint")


@pytest.mark.parametrize("tasks", [None, 1, 7])
def test_totals_equal_plain_distinct_counts(spark, tasks):
    lines = _lines(spark)
    totals = {"s": (F.sum, F.col("v")), "least": (F.min, F.col("v")), "most": (F.max, F.col("v"))}
    got = totals_by(lines, ["k"], {"o": "orders", "c": "customers"}, totals, tasks)
    want = lines.groupBy("k").agg(F.count_distinct("o"), F.count_distinct("c"), F.sum("v"), F.min("v"), F.max("v"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    one = totals_by(lines, ["k"], {"o": "orders"}, {}, tasks)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, lines.groupBy("k").agg(F.count_distinct("o")).collect()), key=str)


def test_more_sales_are_gathered_by_more_tasks_not_larger_ones(spark):
    assert gathering_tasks(0) == 1
    assert gathering_tasks(60_000_000) == 10 * gathering_tasks(6_000_000)
    plan = totals_by(_lines(spark), ["k"], {"o": "orders", "c": "customers"}, {"s": (F.sum, F.col("v"))}, 23)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and ", 23)" in plan
    # Lines are not gathered before they are dealt out, nor dealt out again by value.
    assert "Aggregate" not in plan.split(", 23)")[1] and plan.count("Exchange hashpartitioning") == 2


def test_lookups_of_customers_are_neither_sorted_nor_held_whole(spark):
    customers = spark.createDataFrame([(1, "A1"), (2, "B2")], "cst_id bigint, cst_key string").selectExpr(
        "*", "'x' AS cst_firstname", "'y' AS cst_lastname", "'Single' AS cst_marital_status", "'N/A' AS cst_gndr", "DATE'2024-01-01' AS cst_create_date")
    births = spark.createDataFrame([("a1", "Male")], "cid string, gen string").selectExpr("cid", "DATE'1990-01-01' AS bdate", "gen")
    places = spark.createDataFrame([("B2 ", "France")], "cid string, cntry string")
    rows = star.customer_rows(customers, births, places)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Broadcast" not in plan
    assert {(r.customer_id, r.gender, r.country) for r in rows.collect()} == {(1, "Male", None), (2, "N/A", "France")}


def test_sales_are_moved_for_customers_but_not_for_a_few_products(spark):
    sales = spark.createDataFrame([("o1", "P1 ", 1), ("o2", "p2", 1), ("o3", None, 7)], "sls_ord_num string, sls_prd_key string, sls_cust_id long").selectExpr(
        "*", *(f"DATE'2024-01-01' AS {name}" for name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")), *(f"1L AS {name}" for name in ("sls_sales", "sls_quantity", "sls_price")))
    products = spark.createDataFrame([("P1", 1), ("P2", 2), ("P2", 3), (None, 4)], "product_number string, product_key long")
    customers = spark.createDataFrame([(1, 10), (2, 20)], "customer_id long, customer_key long")
    few, many = (star.fact_sales(sales, products, customers, number) for number in (4, 10**9))
    exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (few, many)]
    assert exchanges == [2, 4]
    for df in (few, many):
        assert sorted((r.order_number, r.product_key, r.customer_key) for r in df.collect()) == [("o1", 1, 10), ("o2", 2, 10), ("o2", 3, 10), ("o3", None, None)]
