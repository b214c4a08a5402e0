"""Customer and product reports and their summaries as runnable plans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import reports as rp
from starhouse.operators.silver import DEFAULT_AS_OF
from starhouse.plans.model import open_warehouse


def report_customer(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with dated sales."""
    w = open_warehouse(spark, source_dir, as_of)
    return rp.report_customer(w.fact_sales, w.dim_customers, w.as_of, tasks=w.gathering_tasks)


def report_products(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per product with dated sales."""
    w = open_warehouse(spark, source_dir, as_of)
    return rp.report_products(w.fact_sales, w.dim_product, w.as_of, w.gathering_tasks)


def segment_by_country(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales per country and segment."""
    w = open_warehouse(spark, source_dir, as_of)
    return rp.segment_by_country(rp.report_customer(w.fact_sales, w.dim_customers, w.as_of, tasks=w.gathering_tasks), w.dim_customers)


def product_segment_by_category(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Products and sales per category and performance segment."""
    w = open_warehouse(spark, source_dir, as_of)
    return rp.product_segment_by_category(rp.report_products(w.fact_sales, w.dim_product, w.as_of, w.gathering_tasks))
