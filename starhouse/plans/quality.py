"""Data-quality checks as runnable plans, and the layer check suites."""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.core import ntz_literal
from starhouse.operators import quality as dq
from starhouse.plans.model import Warehouse, open_warehouse

UNTRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_key"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}
DOMAIN_COLUMNS = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys_all(w: Warehouse) -> DataFrame:
    return _union([
        dq.duplicate_keys(w.raw("crm_cust_info"), "cst_id", "bronze", "crm_cust_info"),
        dq.duplicate_keys(w.silver_customers, "cst_id", "silver", "crm_cust_info"),
        dq.duplicate_keys(w.raw("crm_prd_info"), "prd_id", "bronze", "crm_prd_info"),
        dq.duplicate_keys(w.silver_products, "prd_id", "silver", "crm_prd_info"),
    ])


def untrimmed_text_all(w: Warehouse) -> DataFrame:
    parts = []
    for layer in ("bronze", "silver"):
        for table, cols in UNTRIMMED_COLUMNS.items():
            df = w.raw(table) if layer == "bronze" else w.silver(table)
            parts.append(dq.untrimmed_text(df, cols, layer, table))
    return _union(parts)


def date_order_all(w: Warehouse) -> DataFrame:
    return _union([
        dq.product_end_before_start(w.raw("crm_prd_info"), "raw_product_end_before_start"),
        dq.product_end_before_start(w.silver_products, "product_end_before_start"),
        dq.order_after_ship_or_due(w.silver_sales),
    ])


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated customer and product ids in the raw and clean layers."""
    return duplicate_keys_all(open_warehouse(spark, source_dir))


def dq_untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values with leading or trailing spaces in the raw and clean layers."""
    return untrimmed_text_all(open_warehouse(spark, source_dir))


def dq_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of the decoded code columns of the clean layer."""
    w = open_warehouse(spark, source_dir)
    return _union([dq.code_domain(w.silver(t), c, t) for t, c in DOMAIN_COLUMNS])


def dq_invalid_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with NULL or negative cost in the raw and clean layers."""
    w = open_warehouse(spark, source_dir)
    return dq.invalid_cost(w.raw("crm_prd_info"), "bronze").unionByName(dq.invalid_cost(w.silver_products, "silver"))


def dq_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity ending before it starts, and orders dated after shipping or due date."""
    return date_order_all(open_warehouse(spark, source_dir))


def dq_invalid_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw due dates that are not plausible yyyymmdd integers."""
    return dq.invalid_int_dates(open_warehouse(spark, source_dir).raw("crm_sales_details"))


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean (amount, quantity, price) combinations that break the business rule."""
    return dq.sales_consistency(open_warehouse(spark, source_dir).silver_sales)


def dq_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean birth dates before 1924 or after the as-of date."""
    w = open_warehouse(spark, source_dir)
    return dq.birthdate_range(w.silver_demographics, w.as_of)


def dq_surrogate_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys occurring more than once in either dimension."""
    w = open_warehouse(spark, source_dir)
    return dq.surrogate_key_duplicates(w.dim_customers, "customer_key", "dim_customers").unionByName(
        dq.surrogate_key_duplicates(w.dim_product, "product_key", "dim_product"))


def dq_orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without a customer or a product."""
    return dq.orphan_fact_rows(open_warehouse(spark, source_dir).fact_sales)


def silver_checks(w: Warehouse) -> list[tuple[str, DataFrame, str | None]]:
    """The clean-layer suite: (check name, failing rows, column summed or None)."""
    dup = duplicate_keys_all(w).where(F.col("layer") == "silver")
    untrimmed = untrimmed_text_all(w).where(F.col("layer") == "silver")
    dates = date_order_all(w)
    return [
        ("customer_id_not_unique", dup.where(F.col("table_name") == "crm_cust_info"), None),
        ("customer_key_untrimmed", untrimmed.where(F.col("column_name") == "cst_key"), "row_count"),
        ("product_id_not_unique", dup.where(F.col("table_name") == "crm_prd_info"), None),
        ("product_name_untrimmed", untrimmed.where(F.col("column_name") == "prd_nm"), "row_count"),
        ("product_cost_invalid", dq.invalid_cost(w.silver_products, "silver"), None),
        ("product_end_before_start", dates.where(F.col("check_name") == "product_end_before_start"), None),
        ("due_date_invalid", dq.invalid_int_dates(w.raw("crm_sales_details")), None),
        ("order_after_ship_or_due", dates.where(F.col("check_name") == "order_after_ship_or_due"), None),
        ("sales_inconsistent", dq.sales_consistency(w.silver_sales), None),
        ("birthdate_out_of_range", dq.birthdate_range(w.silver_demographics, w.as_of), None),
        ("category_untrimmed", untrimmed.where(F.col("table_name") == "erp_px_cat_g1v2"), "row_count"),
    ]


def gold_checks(w: Warehouse) -> list[tuple[str, DataFrame, str | None]]:
    """The gold suite: surrogate key uniqueness and fact referential integrity."""
    return [
        ("customer_key_unique", dq.surrogate_key_duplicates(w.dim_customers, "customer_key", "dim_customers"), None),
        ("product_key_unique", dq.surrogate_key_duplicates(w.dim_product, "product_key", "dim_product"), None),
        ("fact_referential_integrity", dq.orphan_fact_rows(w.fact_sales), None),
    ]


def run_check_suite(spark: SparkSession, checks: list[tuple[str, DataFrame, str | None]], suite: str,
                    history_root: str | None, loaded_at: _dt.datetime) -> DataFrame:
    """Summarise a suite; with ``history_root``, append the summary to the check history and
    keep each failing check's rows for inspection under ``<history_root>/failures/``."""
    summary = dq.check_summary(checks)
    if history_root:
        root = history_root.rstrip("/")
        stamp, run_id = ntz_literal(loaded_at), uuid.uuid4().hex
        rows = summary.collect()
        spark.createDataFrame(rows, summary.schema).select(
            F.lit(suite).alias("suite"), "check_name", "failures", "passed", stamp.alias("loaded_at"),
        ).coalesce(1).write.parquet(f"{root}/check_history/run_id={run_id}")
        failing = {r.check_name for r in rows if not r.passed}
        for name, df, _ in checks:
            if name in failing:
                df.write.parquet(f"{root}/failures/suite={suite}/check={name}/run_id={run_id}")
        return spark.createDataFrame(rows, summary.schema)
    return summary


def _history_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starhouse/_quality"


def silver_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the clean-layer suite, record it in the check history, and report failures per check."""
    w = open_warehouse(spark, source_dir)
    return run_check_suite(spark, silver_checks(w), "silver", _history_root(spark), w.load_ts)


def gold_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the gold suite, record it in the check history, and report failures per check."""
    w = open_warehouse(spark, source_dir)
    return run_check_suite(spark, gold_checks(w), "gold", _history_root(spark), w.load_ts)
