"""Schemas of the six raw extracts and of the landed sales feed.

Every column is nullable.  Integers are 64-bit from ingestion on, so sums and
products of amounts never overflow 32 bits.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {"bigint": LongType(), "string": StringType(), "date": DateType(), "timestamp_ntz": TimestampNTZType()}


def _schema(*columns: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])


CRM_CUST_INFO = _schema(
    ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
    ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date"),
)
CRM_PRD_INFO = _schema(
    ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "bigint"),
    ("prd_line", "string"), ("prd_start_dt", "timestamp_ntz"), ("prd_end_dt", "timestamp_ntz"),
)
CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
    ("sls_order_dt", "bigint"), ("sls_ship_dt", "bigint"), ("sls_due_dt", "bigint"),
    ("sls_sales", "bigint"), ("sls_quantity", "bigint"), ("sls_price", "bigint"),
)
ERP_CUST_AZ12 = _schema(("cid", "string"), ("bdate", "date"), ("gen", "string"))
ERP_LOC_A101 = _schema(("cid", "string"), ("cntry", "string"))
ERP_PX_CAT_G1V2 = _schema(("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string"))

#: Landed sales files, one row per text line.
CRM_SALES_FEED = _schema(
    ("file_name", "string"), ("landed_at", "timestamp_ntz"), ("line_no", "bigint"), ("line", "string"),
)

#: Landed change files of the other extracts, one row per text line.
MASTER_DATA_FEED = StructType([StructField("source_table", StringType(), True), *CRM_SALES_FEED])

#: The six raw tables in load order, by name.
RAW_TABLES: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

#: Column order of the typed sales rows parsed from the feed.
SALES_COLUMNS = [f.name for f in CRM_SALES_DETAILS.fields]
