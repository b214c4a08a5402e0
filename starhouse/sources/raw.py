"""Readers for the raw extracts.

Extracts arrive either as Parquet tables (one folder or file per table) or as
comma-separated text with a header.  Both readers take an explicit schema, so
Spark never infers types and every file split is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starhouse.sources.schemas import CRM_SALES_FEED, MASTER_DATA_FEED, RAW_TABLES


def extract_path(source_dir: str, name: str) -> str:
    """Location of one extract inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(extract_path(source_dir, name))


def read_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed sales lines (file name, landing time, line number, text)."""
    return spark.read.schema(CRM_SALES_FEED).parquet(extract_path(source_dir, "crm_sales_feed"))


def read_master_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed change lines of the customer, product and ERP extracts."""
    return spark.read.schema(MASTER_DATA_FEED).parquet(extract_path(source_dir, "master_data_feed"))


def ingest_csv(spark: SparkSession, path: str, schema: StructType, corrupt_column: str | None = None) -> DataFrame:
    """Typed CSV load: skip the header, split on commas with no quoting, bind by position.

    Padding is kept and an empty field is NULL.  When ``corrupt_column`` is
    given, rows that do not fit the schema keep their text in that column
    instead of failing the load.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )
    if corrupt_column:
        schema = StructType(schema.fields + [StructField(corrupt_column, StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)
