"""The warehouse model built from one folder of raw extracts.

``Warehouse`` wires raw -> clean -> star lazily: a table is built the first time
it is asked for, and the dimensions (whose surrogate keys need one checkpoint)
are built once per model.  ``LoadedWarehouse`` offers the same tables as a
catalog holds them, so analyses and checks see what was loaded.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import silver as sv
from starhouse.operators import star
from starhouse.operators.totals import gathering_tasks
from starhouse.sources.catalog import LayeredCatalog
from starhouse.sources.raw import read_extract, read_sales_feed


class Warehouse:
    """Raw, clean and star tables of one load, as DataFrames."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 as_of: _dt.date = sv.DEFAULT_AS_OF, load_ts: _dt.datetime = sv.DEFAULT_LOAD_TS):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.load_ts = load_ts

    # raw layer -----------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name)

    def sales_feed(self) -> DataFrame:
        return read_sales_feed(self.spark, self.source_dir)

    @cached_property
    def gathering_tasks(self) -> int:
        """How many tasks gather the sales lines by key; Parquet files know their number of rows."""
        return gathering_tasks(self.raw("crm_sales_details").count())

    # clean layer ---------------------------------------------------------
    @property
    def silver_customers(self) -> DataFrame:
        return sv.silver_customers(self.raw("crm_cust_info"), self.load_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return sv.silver_products(self.raw("crm_prd_info"), self.load_ts)

    @property
    def silver_sales(self) -> DataFrame:
        return sv.silver_sales(self.raw("crm_sales_details"), self.load_ts)

    @property
    def silver_demographics(self) -> DataFrame:
        return sv.silver_demographics(self.raw("erp_cust_az12"), self.as_of, self.load_ts)

    @property
    def silver_locations(self) -> DataFrame:
        return sv.silver_locations(self.raw("erp_loc_a101"), self.load_ts)

    @property
    def silver_categories(self) -> DataFrame:
        return sv.silver_categories(self.raw("erp_px_cat_g1v2"), self.load_ts)

    def silver(self, name: str) -> DataFrame:
        """Clean table by its raw table name."""
        return {
            "crm_cust_info": lambda: self.silver_customers,
            "crm_prd_info": lambda: self.silver_products,
            "crm_sales_details": lambda: self.silver_sales,
            "erp_cust_az12": lambda: self.silver_demographics,
            "erp_loc_a101": lambda: self.silver_locations,
            "erp_px_cat_g1v2": lambda: self.silver_categories,
        }[name]()

    # star ----------------------------------------------------------------
    @property
    def customer_rows(self) -> DataFrame:
        """The customer dimension's rows without their surrogate keys."""
        return star.customer_rows(self.silver_customers, self.silver_demographics, self.silver_locations)

    @property
    def product_rows(self) -> DataFrame:
        """The product dimension's rows without their surrogate keys."""
        return star.product_rows(self.silver_products, self.silver_categories)

    @property
    def sales_lines(self) -> DataFrame:
        """The sales fact with keys that only tell whether there is a product or customer."""
        return star.sales_lines(self.silver_sales, self.product_rows, self.customer_rows)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.silver_customers, self.silver_demographics, self.silver_locations)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.silver_products, self.silver_categories)

    @property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.silver_sales, self.dim_product, self.dim_customers, self.dim_product.count())


class LoadedWarehouse(Warehouse):
    """The tables that were loaded into a catalog, all in the state that it had when this was made."""

    def __init__(self, catalog: LayeredCatalog, as_of: _dt.date = sv.DEFAULT_AS_OF,
                 load_ts: _dt.datetime = sv.DEFAULT_LOAD_TS):
        super().__init__(catalog.spark, catalog.root, as_of, load_ts)
        self.state = catalog.state()

    def raw(self, name: str) -> DataFrame:
        return self.state.table("bronze", name)

    def silver(self, name: str) -> DataFrame:
        return self.state.table("silver", name)

    @cached_property
    def gathering_tasks(self) -> int:
        return gathering_tasks(self.fact_sales.count())

    silver_customers = property(lambda self: self.silver("crm_cust_info"))
    silver_products = property(lambda self: self.silver("crm_prd_info"))
    silver_sales = property(lambda self: self.silver("crm_sales_details"))
    silver_demographics = property(lambda self: self.silver("erp_cust_az12"))
    silver_locations = property(lambda self: self.silver("erp_loc_a101"))
    silver_categories = property(lambda self: self.silver("erp_px_cat_g1v2"))
    dim_customers = customer_rows = property(lambda self: self.state.table("gold", "dim_customers"))
    dim_product = product_rows = property(lambda self: self.state.table("gold", "dim_product"))
    fact_sales = sales_lines = property(lambda self: self.state.table("gold", "fact_sales"))


def open_warehouse(spark: SparkSession, source: str | LayeredCatalog,
                   as_of: _dt.date = sv.DEFAULT_AS_OF) -> Warehouse:
    """The warehouse of a folder of extracts, or the one loaded into a catalog."""
    if isinstance(source, LayeredCatalog):
        return LoadedWarehouse(source, as_of)
    return Warehouse(spark, source, as_of)
