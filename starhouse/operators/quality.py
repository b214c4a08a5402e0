"""Data-quality checks for the raw, clean and gold layers.

Every violation check returns the offending rows (empty means pass); domain
listings return values to inspect.  Checks are plain filters and grouped
counts, so they run as one scan (plus one small aggregate) of their table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Plausible range of raw ``yyyymmdd`` integers.
INT_DATE_LOW = 19000101
INT_DATE_HIGH = 20500101
#: Earliest plausible birth date.
BIRTHDATE_LOW = _dt.date(1924, 1, 1)


def duplicate_keys(df: DataFrame, key: str, layer: str, table_name: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"), "row_count",
    )


def untrimmed_text(df: DataFrame, columns: list[str], layer: str, table_name: str) -> DataFrame:
    """Values with leading or trailing spaces, per column and value, with row counts.

    All columns are checked in one pass: each row is expanded only into the
    (column, value) pairs that fail.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    exploded = df.select(F.inline(pairs)).where(F.col("value") != F.trim("value"))
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"), "column_name", "value", "row_count",
    )


def code_domain(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Distinct values of one column (NULL a value) with row counts."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count",
    )


def invalid_cost(products: DataFrame, layer: str) -> DataFrame:
    """Product versions with a NULL or negative cost."""
    return products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select(
        F.lit(layer).alias("layer"), "prd_id", "prd_key", "prd_cost",
    )


def product_end_before_start(products: DataFrame, check_name: str) -> DataFrame:
    """Product versions whose end date precedes their start date."""
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        F.lit(check_name).alias("check_name"),
        F.col("prd_id").cast("string").alias("record_id"),
        F.to_date("prd_start_dt").alias("earlier_date"),
        F.to_date("prd_end_dt").alias("later_date"),
    )


def order_after_ship_or_due(sales: DataFrame, check_name: str = "order_after_ship_or_due") -> DataFrame:
    """Orders dated after their ship date or their due date, one row per failed comparison."""
    pairs = F.array(
        F.struct(F.col("sls_ship_dt").alias("later_date")),
        F.struct(F.col("sls_due_dt").alias("later_date")),
    )
    return (
        sales.select("sls_ord_num", "sls_order_dt", F.inline(pairs))
        .where(F.col("sls_order_dt") > F.col("later_date"))
        .select(
            F.lit(check_name).alias("check_name"),
            F.col("sls_ord_num").alias("record_id"),
            F.col("sls_order_dt").alias("earlier_date"),
            "later_date",
        )
    )


def invalid_int_dates(raw_sales: DataFrame, column: str = "sls_due_dt") -> DataFrame:
    """Raw ``yyyymmdd`` integers that are not plausible dates; 0 is shown as NULL."""
    c = F.col(column)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > INT_DATE_HIGH) | (c < INT_DATE_LOW)
    return raw_sales.where(bad).select(F.nullif(c, F.lit(0).cast("bigint")).alias(column))


def sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) breaking amount = quantity x price or not positive."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s != F.try_multiply(q, p)) | F.try_multiply(q, p).isNull()
    )
    return (
        sales.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct()
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def birthdate_range(demographics: DataFrame, as_of: _dt.date, low: _dt.date = BIRTHDATE_LOW) -> DataFrame:
    """Distinct birth dates before ``low`` or after ``as_of``."""
    b = F.col("bdate")
    return demographics.where(b.isNotNull() & ((b < F.lit(low)) | (b > F.lit(as_of)))).select("bdate").distinct()


def surrogate_key_duplicates(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Surrogate keys that occur more than once."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count")).where(
        F.col("duplicate_count") > 1
    ).select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "duplicate_count")


def orphan_fact_rows(f: DataFrame) -> DataFrame:
    """Fact rows without a customer or without a product, each once."""
    return f.where(F.col("customer_key").isNull() | F.col("product_key").isNull())


def check_summary(checks: list[tuple[str, DataFrame, str | None]]) -> DataFrame:
    """One row per check: failures (rows, or the sum of a count column) and passed.

    ``checks`` holds (check name, failing rows, column to sum or None).
    """
    parts = []
    for name, df, summed in checks:
        measure = F.coalesce(F.sum(summed), F.lit(0)) if summed else F.count(F.lit(1))
        parts.append(df.agg(measure.cast("bigint").alias("failures")).select(
            F.lit(name).alias("check_name"), "failures"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)
