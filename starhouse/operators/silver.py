"""Clean-layer (silver) tables, one function per raw table.

Each function takes its raw table and returns the clean table with the load
timestamp in ``dwh_create_date``.  Only customers change the row count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.core import capitalize_first, ntz_literal
from starhouse.operators import cleanse as cl
from starhouse.operators.keys import next_in_group

#: Default as-of date and load timestamp of the registered queries.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)
DEFAULT_LOAD_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)


def _stamp(load_ts: _dt.datetime):
    return ntz_literal(load_ts).alias("dwh_create_date")


def silver_customers(raw: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One current row per customer id, names cased, codes decoded.

    The newest ``cst_create_date`` wins (a NULL date loses to any date); ties
    go to the row smallest in (key, names, codes), NULL first.  The pick is an
    aggregate with partial (map-side) combining, not a window, so a customer id
    repeated millions of times never lands whole in one task.
    """
    tie_break = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    ranked = F.struct(
        F.col("cst_create_date").isNull().alias("_undated"),
        (-F.unix_date("cst_create_date")).alias("_newest"),
        *[F.col(c) for c in tie_break],
        F.col("cst_create_date"),
    )
    newest = (
        raw.where(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.min(ranked).alias("r"))
    )
    return newest.select(
        "cst_id",
        F.col("r.cst_key").alias("cst_key"),
        capitalize_first("r.cst_firstname").alias("cst_firstname"),
        capitalize_first("r.cst_lastname").alias("cst_lastname"),
        cl.decode_trailing("r.cst_marital_status", cl.MARITAL_STATUS_LABELS).alias("cst_marital_status"),
        cl.decode_trailing("r.cst_gndr", cl.GENDER_LABELS).alias("cst_gndr"),
        F.col("r.cst_create_date").alias("cst_create_date"),
        _stamp(load_ts),
    )


def silver_products(raw: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS, ties: tuple[str, ...] = ()) -> DataFrame:
    """Split category and product number, default bad costs, decode lines, derive validity.

    A version's end is the start date of the next version of the same raw key,
    ordered by start then id; the ranges are half-open and the last is open.
    The next version is found by ``next_in_group``, which splits a key with
    very many versions across tasks.  ``ties`` names raw columns that order versions
    with equal start and id.
    """
    order = [F.col(name).asc_nulls_first() for name in ("prd_start_dt", "prd_id", *ties)]
    versions = next_in_group(raw, "prd_key", order, "prd_start_dt", "_next_start")
    return versions.select(
        "prd_id",
        cl.product_category("prd_key").alias("prd_cat"),
        cl.product_number("prd_key").alias("prd_key"),
        F.trim("prd_nm").alias("prd_nm"),
        cl.non_negative_or_zero("prd_cost").alias("prd_cost"),
        cl.decode_trimmed("prd_line", cl.PRODUCT_LINE_LABELS).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.to_date("_next_start").alias("prd_end_dt"),
        _stamp(load_ts),
    )


def silver_sales(raw: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                 carry: list[str] | None = None) -> DataFrame:
    """Parse integer dates, repair amounts and unit prices, trim product numbers.

    A narrow projection: no shuffle, and both repairs read the raw values.
    ``carry`` names extra input columns passed through unchanged at the end.
    """
    return raw.select(
        "sls_ord_num",
        F.trim("sls_prd_key").alias("sls_prd_key"),
        "sls_cust_id",
        cl.int_date("sls_order_dt").alias("sls_order_dt"),
        cl.int_date("sls_ship_dt").alias("sls_ship_dt"),
        cl.int_date("sls_due_dt").alias("sls_due_dt"),
        cl.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        cl.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        _stamp(load_ts),
        *(carry or []),
    )


def silver_demographics(
    raw: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, load_ts: _dt.datetime = DEFAULT_LOAD_TS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Strip the ``NAS`` id prefix, drop future birth dates, normalise gender.

    Here and below, ``carry`` names extra input columns passed through unchanged at the end.
    """
    return raw.select(
        cl.strip_prefix("cid", "NAS").alias("cid"),
        cl.not_after("bdate", as_of).alias("bdate"),
        cl.decode_trimmed("gen", cl.ERP_GENDER_LABELS).alias("gen"),
        _stamp(load_ts),
        *carry,
    )


def silver_locations(raw: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove id separators and map country spellings."""
    return raw.select(
        cl.strip_separators("cid").alias("cid"),
        cl.normalize_country("cntry").alias("cntry"),
        _stamp(load_ts),
        *carry,
    )


def silver_categories(raw: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Trim every column of the category lookup."""
    return raw.select(
        *[F.trim(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")],
        _stamp(load_ts),
        *carry,
    )
