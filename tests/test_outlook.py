"""Estimates of what is to come, held against what came."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.operators import outlook
from starhouse.plans.model import Warehouse

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.01")


def test_forecast_beats_repeating_the_year_before(warehouse):
    fact, products = warehouse.fact_sales.cache(), warehouse.dim_product
    rows = outlook.sales_forecast(fact, products, AS_OF).collect()
    sold = fact.where("order_date IS NOT NULL").join(products.select("product_key", "category"), "product_key", "left").groupBy(
        "category", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("units"))
    units = {(row.category, row.month): row.units or 0 for row in sold.collect()}
    categories = {category for category, month in units if month < AS_OF}
    assert len(rows) == 24 * len(categories) == len({(row.category, row.month) for row in rows})
    past = [row for row in rows if row.month < AS_OF]
    assert all(row.expected_units >= 0 and (row.actual_units is None) == (row.month >= AS_OF) for row in rows)
    assert all(row.actual_units == units.get((row.category, row.month), 0) for row in past)
    error = sum(abs(row.expected_units - row.actual_units) for row in past)
    repeated = sum(abs(units.get((row.category, row.month.replace(year=row.month.year - 1)), 0) - row.actual_units) for row in past)
    assert error <= 0.9 * repeated
    # Later sales change nothing about forecasts that began before them.
    earlier = outlook.sales_forecast(fact.where(F.col("order_date") < "2024-01-01"), products, AS_OF).where(F.col("month") < AS_OF)
    known = {(row.category, row.month): row.expected_units for row in past}
    assert all(known[row.category, row.month] == pytest.approx(row.expected_units) for row in earlier.collect())


def test_customers_who_order_again(warehouse):
    sales, customers = warehouse.silver_sales, warehouse.raw("crm_cust_info")
    rows = outlook.repurchase_probability(sales, customers, AS_OF).collect()
    past = [row for row in rows if row.from_date < AS_OF]
    assert len(rows) == len({(row.customer_id, row.from_date) for row in rows}) and len({row.from_date for row in rows}) == 2
    assert all(0 <= row.probability <= 1 and (row.ordered is None) == (row.from_date == AS_OF) for row in rows)
    share = sum(row.ordered for row in past) / len(past)
    assert sum(row.probability for row in past) / len(past) == pytest.approx(share, rel=0.15)
    error = sum((row.probability - row.ordered) ** 2 for row in past)
    assert error <= 0.95 * sum((share - row.ordered) ** 2 for row in past)
    # Lines within a period never change its estimates.
    begins = min(row.from_date for row in rows)
    earlier = outlook.repurchase_probability(sales.where(F.col("sls_order_dt") < F.lit(begins)), customers, AS_OF).where(F.col("from_date") == F.lit(begins))
    assert {row.customer_id: row.probability for row in earlier.collect()} == pytest.approx({row.customer_id: row.probability for row in past})
