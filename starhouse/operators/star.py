"""The star schema: customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys (1..N, see ``keys``).  Natural keys of
the two source systems are matched as text ignoring case and trailing spaces
(leading spaces count), as the source systems compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.core import match_key
from starhouse.operators.keys import dense_surrogate_key
from starhouse.operators.totals import hashed_lookup

DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "gender", "marital_status", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "sub_category", "maintenance", "cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
    "sales_amount", "quantity", "price",
]


def preferred_gender(crm: str = "cst_gndr", erp: str = "gen"):
    """Survivorship: the CRM value unless it is 'N/A', then the ERP value, then 'N/A'."""
    return F.when(F.col(crm) != "N/A", F.col(crm)).otherwise(F.coalesce(F.col(erp), F.lit("N/A")))


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country (before numbering).

    Both lookups are left joins on the customer number; a repeated ERP number
    multiplies rows, a missing one leaves NULLs.  Tasks hash their part of a lookup,
    so none holds a whole lookup or sorts its customers.
    """
    ci = customers.withColumn("_k", match_key("cst_key"))
    ca = demographics.select(match_key("cid").alias("_k"), "bdate", "gen").where(F.col("_k").isNotNull())
    la = locations.select(match_key("cid").alias("_k"), "cntry").where(F.col("_k").isNotNull())
    joined = ci.join(ca.hint("shuffle_hash"), "_k", "left").join(la.hint("shuffle_hash"), "_k", "left")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        preferred_gender().alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id, then country, gender, birth date."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "country", "gender", "birthdate")]
    return dense_surrogate_key(rows, order, "customer_key").select(*DIM_CUSTOMERS_COLUMNS)


def product_versions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """All product versions, current or not, with category attributes."""
    pc = categories.select(
        match_key("id").alias("_k"), F.col("cat").alias("category"), F.col("subcat").alias("sub_category"), "maintenance"
    ).where(F.col("_k").isNotNull())
    return products.drop("dwh_create_date").withColumn("_k", match_key("prd_cat")).join(pc, "_k", "left").drop("_k")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes (before numbering)."""
    pn = products.where(F.col("prd_end_dt").isNull()).withColumn("_k", match_key("prd_cat"))
    pc = categories.select(match_key("id").alias("_k"), "cat", "subcat", "maintenance").where(
        F.col("_k").isNotNull()
    )
    joined = pn.join(pc, "_k", "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by start date, product number, id, sub-category."""
    rows = product_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id", "sub_category")]
    return dense_surrogate_key(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, n_products: int | None = None) -> DataFrame:
    """Sales lines with natural keys swapped for surrogate keys; orphans keep NULL keys.

    Only the two columns each lookup needs are joined.  Tasks hash their part of a
    lookup and pass the sales by it, so no task ever holds its sales lines to sort them; adaptive
    execution splits skewed sales partitions (such as a wholesale customer's).  With ``n_products``, the
    number of products, the sales are moved for the customers only, unless there are very many products.
    """
    p = products.select(match_key("product_number").alias("_pk"), "product_key").where(
        F.col("_pk").isNotNull()
    )
    c = customers.select(F.col("customer_id").alias("_ck"), "customer_key").where(F.col("_ck").isNotNull())
    sd = sales.withColumn("_pk", match_key("sls_prd_key")).withColumn("_ck", F.col("sls_cust_id"))
    p = p.hint("shuffle_hash") if n_products is None else hashed_lookup(p, n_products)
    joined = sd.join(p, "_pk", "left").join(c.hint("shuffle_hash"), "_ck", "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_lines(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """The lines of ``fact_sales`` for analyses that never look at the keys' values.

    The dimensions' rows are matched without being numbered; a key is 1 where
    the sale has a product or customer and NULL where it has none.
    """
    mark = F.lit(1).cast("bigint")
    return fact_sales(sales, product_rows.withColumn("product_key", mark), customer_rows.withColumn("customer_key", mark))


def fact_sales_as_of_version(sales: DataFrame, product_versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales linked to the product version valid on the order date.

    A version matches when its number matches and ``start <= order_date`` and
    (``end`` is NULL or ``order_date < end``).  The plan is an equi-join on the
    product number with the validity range as a join condition, so a product's
    candidates are only its own few versions and a hot product never funnels
    into one window task.  As in ``fact_sales``, no task sorts its sales lines.
    """
    v = product_versions.select(
        match_key("prd_key").alias("_vk"),
        F.col("prd_start_dt").alias("_vs"),
        F.col("prd_end_dt").alias("_ve"),
        F.col("prd_id").alias("product_version_id"),
        F.col("prd_cost").alias("product_cost"),
    ).where(F.col("_vk").isNotNull() & F.col("_vs").isNotNull())
    c = customers.select(F.col("customer_id").alias("_ck"), "customer_key").where(F.col("_ck").isNotNull())
    sd = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        match_key("sls_prd_key").alias("_sk"),
        F.col("sls_cust_id").alias("_ck"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    cond = (
        (sd["_sk"] == v["_vk"])
        & (v["_vs"] <= sd["order_date"])
        & (v["_ve"].isNull() | (sd["order_date"] < v["_ve"]))
    )
    joined = sd.join(v.hint("shuffle_hash"), cond, "left").join(c.hint("shuffle_hash"), "_ck", "left")
    return joined.select(
        "order_number", "customer_key", "order_date", "sales_amount", "quantity", "price",
        "product_version_id", "product_cost",
    )
