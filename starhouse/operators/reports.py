"""Customer and product reports, and summaries built on them.

Each report aggregates the dated fact once per surrogate key (see ``totals``),
then attaches the dimension's attributes to the aggregated rows.  Orphan sales collapse into one row of NULL attributes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.core import full_name, idiv, months_between_dates, years_between_dates
from starhouse.operators.exploration import spend_segment
from starhouse.operators.totals import totals_by

REPORT_CUSTOMER_COLUMNS = [
    "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment",
    "total_orders", "total_sales", "total_quantity", "total_products", "recency", "customer_history",
    "avg_order_value", "avg_monthly_spend",
]
REPORT_PRODUCTS_COLUMNS = [
    "product_key", "product_name", "category", "sub_category", "cost", "last_sale_date",
    "recency_in_months", "product_segment", "customer_history", "total_orders", "total_customers",
    "total_sales", "total_quantity", "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
]


def age_group(age):
    """Age band; unknown ages fall in the last band, together with ages of 50 and more."""
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("Above 50")
    )


def report_customer(f: DataFrame, c: DataFrame, as_of: _dt.date, corrected: bool = False, tasks: int | None = None) -> DataFrame:
    """One row per customer with dated sales: orders, age band, segment, totals, recency, averages.

    ``avg_monthly_spend`` divides history by sales, as the published report
    defines it; ``corrected=True`` divides sales by history instead.  ``tasks`` is how many
    tasks gather the lines.
    """
    per_customer = totals_by(
        f.where(F.col("order_date").isNotNull()), ["customer_key"],
        {"order_number": "total_orders", "product_key": "total_products"},
        {
            "total_sales": (F.sum, F.col("sales_amount")),
            "total_quantity": (F.sum, F.col("quantity")),
            "_first": (F.min, F.col("order_date")),
            "_last": (F.max, F.col("order_date")),
        },
        tasks,
    )
    attrs = c.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    r = per_customer.join(attrs, "customer_key", "left")
    age = years_between_dates("birthdate", F.lit(as_of))
    history = months_between_dates("_first", "_last")
    sales = F.col("total_sales")
    monthly = idiv(sales, history) if corrected else idiv(history, sales)
    return r.select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        spend_segment(history, sales).alias("customer_segment"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        months_between_dates("_last", F.lit(as_of)).alias("recency"),
        history.alias("customer_history"),
        F.when(sales == 0, F.lit(0).cast("bigint")).otherwise(idiv(sales, "total_orders")).alias("avg_order_value"),
        F.when(history == 0, sales).otherwise(monthly).alias("avg_monthly_spend"),
    )


def product_segment(sales):
    """Performance band by total sales."""
    return F.when(sales > 50000, "High-performer").when(sales >= 10000, "Mid-Range").otherwise("Low-performer")


def report_products(f: DataFrame, p: DataFrame, as_of: _dt.date, tasks: int | None = None) -> DataFrame:
    """One row per product with dated sales: recency, segment, customers, orders, averages.

    ``avg_selling_price`` is the mean of per-line ``sales / quantity``, snapped
    to 8 decimals (absorbing floating-point noise) and rounded half away from
    zero to one decimal.  ``tasks`` is how many tasks gather the lines.
    """
    unit = F.when(
        F.col("sales_amount").isNotNull() & (F.col("quantity") != 0),
        F.col("sales_amount") / F.col("quantity"),
    )
    per_product = totals_by(
        f.where(F.col("order_date").isNotNull()), ["product_key"],
        {"order_number": "total_orders", "customer_key": "total_customers"},
        {
            "last_sale_date": (F.max, F.col("order_date")),
            "_first": (F.min, F.col("order_date")),
            "total_sales": (F.sum, F.col("sales_amount")),
            "total_quantity": (F.sum, F.col("quantity")),
            "_units": (F.sum, unit),
            "_priced": (F.sum, F.when(unit.isNotNull(), 1)),
        },
        tasks,
    ).withColumn("_unit", F.col("_units") / F.col("_priced"))
    attrs = p.select("product_key", "product_name", "category", "sub_category", "cost")
    r = per_product.join(attrs, "product_key", "left")
    history = months_between_dates("_first", "last_sale_date")
    sales = F.col("total_sales")
    return r.select(
        "product_key", "product_name", "category", "sub_category", "cost", "last_sale_date",
        months_between_dates("last_sale_date", F.lit(as_of)).alias("recency_in_months"),
        product_segment(sales).alias("product_segment"),
        history.alias("customer_history"),
        "total_orders", "total_customers", "total_sales", "total_quantity",
        F.round(F.col("_unit").cast("decimal(28,8)"), 1).cast("double").alias("avg_selling_price"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(idiv(sales, "total_orders")).alias("avg_order_revenue"),
        F.when(history == 0, sales).otherwise(idiv(sales, history)).alias("avg_monthly_revenue"),
    )


def segment_by_country(report: DataFrame, c: DataFrame) -> DataFrame:
    """Customers and sales per country and customer segment, from the customer report."""
    countries = c.select("customer_key", "country")
    joined = report.select("customer_key", "customer_segment", "total_sales").join(
        countries, "customer_key", "left"
    )
    return joined.groupBy("country", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_sales").alias("total_sales")
    )


def product_segment_by_category(report: DataFrame) -> DataFrame:
    """Products, sales and average order revenue per category and performance segment."""
    return report.groupBy("category", "product_segment").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_sales").alias("total_sales"),
        idiv(F.sum("total_sales"), F.sum("total_orders")).alias("avg_order_revenue"),
    )
