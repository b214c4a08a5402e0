"""Estimates of what is to come as runnable plans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import outlook
from starhouse.operators import silver as sv
from starhouse.plans.model import open_warehouse


def sales_forecast(spark: SparkSession, source_dir: str, as_of: _dt.date = sv.DEFAULT_AS_OF) -> DataFrame:
    """Units that each category will sell in the next twelve months, and how well the past year would have been forecast."""
    w = open_warehouse(spark, source_dir)
    return outlook.sales_forecast(w.fact_sales, w.dim_product, as_of)


def repurchase_probability(spark: SparkSession, source_dir: str, as_of: _dt.date = sv.DEFAULT_AS_OF) -> DataFrame:
    """How likely every customer orders again within 90 days."""
    w = open_warehouse(spark, source_dir)
    return outlook.repurchase_probability(w.silver_sales, w.raw("crm_cust_info"), as_of, w.gathering_tasks)
