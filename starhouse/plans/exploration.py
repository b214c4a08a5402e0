"""Exploration queries as runnable plans over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import exploration as ex
from starhouse.plans.model import Warehouse, open_warehouse


def _w(spark: SparkSession, source_dir: str) -> Warehouse:
    return open_warehouse(spark, source_dir)


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct countries of the customer dimension."""
    return ex.distinct_values(_w(spark, source_dir).customer_rows, "country")


def distinct_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct genders of the customer dimension."""
    return ex.distinct_values(_w(spark, source_dir).customer_rows, "gender")


def distinct_marital_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct marital statuses of the customer dimension."""
    return ex.distinct_values(_w(spark, source_dir).customer_rows, "marital_status")


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (category, sub-category, product name) of the product dimension."""
    return ex.distinct_values(_w(spark, source_dir).product_rows, "category", "sub_category", "product_name")


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and the years between them."""
    return ex.order_date_range(_w(spark, source_dir).silver_sales.withColumnRenamed("sls_order_dt", "order_date"))


def fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days to shipment and to due date."""
    return ex.fulfilment_times(_w(spark, source_dir).sales_lines)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per country."""
    return ex.count_by(_w(spark, source_dir).customer_rows, ["country"], "customer_id", "total_customers")


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per gender."""
    return ex.count_by(_w(spark, source_dir).customer_rows, ["gender"], "customer_id", "total_customers")


def customers_by_gender_and_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per gender and marital status."""
    return ex.count_by(_w(spark, source_dir).customer_rows, ["gender", "marital_status"], "customer_id",
                       "total_customers", distinct=True, descending=False)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category."""
    return ex.count_by(_w(spark, source_dir).product_rows, ["category"], "product_id", "total_products")


def products_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category and sub-category."""
    return ex.count_by(_w(spark, source_dir).product_rows, ["category", "sub_category"], "product_id",
                       "total_products", descending=False)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average product cost per category as money text."""
    return ex.avg_cost_by_category(_w(spark, source_dir).product_rows)


def birth_year_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per birth year."""
    return ex.birth_year_distribution(_w(spark, source_dir).customer_rows)


def attribute_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and 'N/A' counts per customer attribute."""
    return ex.attribute_completeness(_w(spark, source_dir).customer_rows)


def avg_customer_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average spend per customer per country as money text."""
    w = _w(spark, source_dir)
    return ex.avg_customer_sales_by_country(w.fact_sales, w.dim_customers)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category as money text."""
    w = _w(spark, source_dir)
    return ex.revenue_by_category(w.fact_sales, w.dim_product)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer."""
    w = _w(spark, source_dir)
    return ex.revenue_by_customer(w.fact_sales, w.dim_customers)


def quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per customer country."""
    w = _w(spark, source_dir)
    return ex.quantity_by_country(w.fact_sales, w.dim_customers)


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and customer-attributed lines per year."""
    return ex.sales_by_year(_w(spark, source_dir).sales_lines)


def sales_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per calendar month over all years."""
    return ex.sales_seasonality(_w(spark, source_dir).sales_lines)


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly average line amount of products whose average changes."""
    w = _w(spark, source_dir)
    return ex.product_price_changes(w.fact_sales, w.dim_product)


def monthly_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with running windows that restart every month (they repeat the month's values)."""
    return ex.monthly_running_totals(_w(spark, source_dir).sales_lines, reset="month")


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a true running total and a three-month moving average price."""
    return ex.cumulative_sales(_w(spark, source_dir).sales_lines, window_months=3)


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly product sales against their average and the previous year."""
    w = _w(spark, source_dir)
    return ex.product_yearly_performance(w.fact_sales, w.dim_product)


def category_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category share of sales."""
    w = _w(spark, source_dir)
    return ex.category_sales_share(w.fact_sales, w.dim_product)


def category_order_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category share of sales lines."""
    w = _w(spark, source_dir)
    return ex.category_order_share(w.fact_sales, w.dim_product)


def country_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country share of customer-attributed sales lines."""
    w = _w(spark, source_dir)
    return ex.country_customer_share(w.fact_sales, w.dim_customers)


def category_yearly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category share of each year's sales."""
    w = _w(spark, source_dir)
    return ex.category_yearly_share(w.fact_sales, w.dim_product)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling product names."""
    w = _w(spark, source_dir)
    return ex.top_products(w.fact_sales, w.dim_product, 5)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five worst-selling product names."""
    w = _w(spark, source_dir)
    return ex.bottom_products(w.fact_sales, w.dim_product, 5)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten customers with the highest sales."""
    w = _w(spark, source_dir)
    return ex.top_customers(w.fact_sales, w.dim_customers, 10)


def least_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three customers with the fewest distinct orders."""
    w = _w(spark, source_dir)
    return ex.least_active_customers(w.fact_sales, w.dim_customers, 3, w.gathering_tasks)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three best-selling product names per category."""
    w = _w(spark, source_dir)
    return ex.top_products_per_category(w.fact_sales, w.dim_product, 3)


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product lines ranked by sales lines."""
    w = _w(spark, source_dir)
    return ex.sales_by_product_line(w.fact_sales, w.dim_product)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven headline measures."""
    w = _w(spark, source_dir)
    return ex.kpi_summary(w.fact_sales, w.dim_customers, w.dim_product)


def oldest_and_youngest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest and youngest customer with their age."""
    w = _w(spark, source_dir)
    return ex.oldest_and_youngest(w.dim_customers, w.as_of)


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per cost band."""
    return ex.product_cost_segments(_w(spark, source_dir).product_rows)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per spending segment."""
    return ex.customer_segments(_w(spark, source_dir).fact_sales)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines priced beyond 1.5 IQR of their category's quartiles."""
    w = _w(spark, source_dir)
    return ex.price_outliers(w.fact_sales, w.dim_product)


def approx_price_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles per category."""
    w = _w(spark, source_dir)
    return ex.approx_price_quartiles(w.fact_sales, w.dim_product)


def approx_distinct_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders, customers and products per year."""
    return ex.approx_distinct_by_year(_w(spark, source_dir).silver_sales)


def catalog_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids known to only one of the product catalogue and the category lookup."""
    w = _w(spark, source_dir)
    return ex.catalog_reconciliation(w.silver_products, w.silver_categories)


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM/ERP gender disagreements."""
    w = _w(spark, source_dir)
    return ex.gender_source_conflicts(w.silver_customers, w.silver_demographics)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly activity of customers grouped by their first order month."""
    w = _w(spark, source_dir)
    return ex.customer_cohort_retention(w.fact_sales, w.gathering_tasks)


def product_version_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly margin per product version, at the cost valid on each order date."""
    from starhouse.operators import star

    w = _w(spark, source_dir)
    return ex.product_version_margin(star.fact_sales_as_of_version(w.silver_sales, w.silver_products, w.dim_customers))


def fulfilment_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines shipped unusually early or late for their product line."""
    w = _w(spark, source_dir)
    return ex.fulfilment_outliers(w.fact_sales, w.dim_product)
