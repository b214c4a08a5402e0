"""Clean-layer tables and star-schema objects as runnable queries over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import star
from starhouse.plans.model import open_warehouse


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers: one current row per id, names cased, codes decoded."""
    return open_warehouse(spark, source_dir).silver_customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product versions: category split, costs defaulted, lines decoded, validity derived."""
    return open_warehouse(spark, source_dir).silver_products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales lines: dates parsed, amounts and unit prices repaired."""
    return open_warehouse(spark, source_dir).silver_sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics: id prefix stripped, future birth dates dropped, gender normalised."""
    return open_warehouse(spark, source_dir).silver_demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP locations: id separators removed, country spellings mapped."""
    return open_warehouse(spark, source_dir).silver_locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean category lookup: every column trimmed."""
    return open_warehouse(spark, source_dir).silver_categories


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return open_warehouse(spark, source_dir).dim_customers


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (current versions) with dense surrogate keys."""
    return open_warehouse(spark, source_dir).dim_product


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed by the dimensions' surrogate keys."""
    return open_warehouse(spark, source_dir).fact_sales


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales linked to the product version valid on the order date, with that version's cost."""
    w = open_warehouse(spark, source_dir)
    return star.fact_sales_as_of_version(w.silver_sales, w.silver_products, w.dim_customers)
