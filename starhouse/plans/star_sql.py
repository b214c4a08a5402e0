"""DuckDB SQL stating the clean layer and the star schema over the six raw tables.

``STAR_SCHEMA_SQL`` is a ``WITH`` clause defining ``silver_customers``,
``silver_products``, ``silver_sales``, ``silver_demographics``,
``silver_locations``, ``silver_categories``, ``dim_customers``,
``dim_product`` and ``fact_sales``; a query appends its own final ``SELECT``
(or more common table expressions, starting with a comma).  The tests run
these statements in DuckDB over the same Parquet tables and compare the
results with the Spark plans.  As-of date and load time are 2025-01-01.
"""

#: Select list cleaning raw sales columns by the clean-layer rules (also used for landed feed rows).
SALES_CLEANING_COLUMNS = """sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key, sls_cust_id,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
      THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
      THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
      THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
           OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price > 0 THEN sls_price ELSE sls_sales // NULLIF(sls_quantity, 0) END AS sls_price,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date"""

STAR_SCHEMA_SQL = """
WITH
cust_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
),
silver_customers AS (
  SELECT cst_id, cst_key,
    upper(substr(trim(cst_firstname, ' '), 1, 1)) || lower(substr(trim(cst_firstname, ' '), 2)) AS cst_firstname,
    upper(substr(trim(cst_lastname, ' '), 1, 1)) || lower(substr(trim(cst_lastname, ' '), 2)) AS cst_lastname,
    CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
      AS cst_marital_status,
    CASE upper(rtrim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
    cst_create_date,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM cust_ranked WHERE rn = 1
),
silver_products AS (
  SELECT prd_id,
    replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS prd_cat,
    substr(prd_key, 7, length(rtrim(prd_key, ' '))) AS prd_key,
    trim(prd_nm, ' ') AS prd_nm,
    CASE WHEN prd_cost >= 0 THEN prd_cost ELSE 0 END AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
      WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) AS DATE)
      AS prd_end_dt,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_prd_info
),
silver_sales AS (
  SELECT {sales_cleaning}
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
         WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'N/A' END AS gen,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(trim(cid, ' '), '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
         WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
         WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
         ELSE cntry END AS cntry,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat,
    trim(maintenance, ' ') AS maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_px_cat_g1v2
),
customer_rows AS (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS first_name,
    ci.cst_lastname AS last_name, la.cntry AS country,
    CASE WHEN ci.cst_gndr <> 'N/A' THEN ci.cst_gndr ELSE coalesce(ca.gen, 'N/A') END AS gender,
    ci.cst_marital_status AS marital_status, ca.bdate AS birthdate, ci.cst_create_date AS create_date
  FROM silver_customers ci
  LEFT JOIN silver_demographics ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
  LEFT JOIN silver_locations la ON upper(rtrim(la.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, gender NULLS FIRST,
                                 birthdate NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows
),
product_rows AS (
  SELECT pn.prd_id AS product_id, pn.prd_key AS product_number, pn.prd_nm AS product_name,
    pn.prd_cat AS category_id, pc.cat AS category, pc.subcat AS sub_category, pc.maintenance,
    pn.prd_cost AS cost, pn.prd_line AS product_line, pn.prd_start_dt AS start_date
  FROM silver_products pn
  LEFT JOIN silver_categories pc ON upper(rtrim(pc.id, ' ')) = upper(rtrim(pn.prd_cat, ' '))
  WHERE pn.prd_end_dt IS NULL
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
                                 product_id NULLS FIRST, sub_category NULLS FIRST) AS BIGINT) AS product_key, *
  FROM product_rows
),
fact_sales AS (
  SELECT sd.sls_ord_num AS order_number, p.product_key, c.customer_key, sd.sls_order_dt AS order_date,
    sd.sls_ship_dt AS ship_date, sd.sls_due_dt AS due_date, sd.sls_sales AS sales_amount,
    sd.sls_quantity AS quantity, sd.sls_price AS price
  FROM silver_sales sd
  LEFT JOIN dim_product p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(sd.sls_prd_key, ' '))
  LEFT JOIN dim_customers c ON c.customer_id = sd.sls_cust_id
)
""".replace("{sales_cleaning}", SALES_CLEANING_COLUMNS)

SILVER_CUSTOMERS_SQL = "SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = "SELECT * FROM silver_products"
SILVER_SALES_SQL = "SELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = "SELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = "SELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = "SELECT * FROM silver_categories"
DIM_CUSTOMERS_SQL = "SELECT * FROM dim_customers"
DIM_PRODUCT_SQL = "SELECT * FROM dim_product"
FACT_SALES_SQL = "SELECT * FROM fact_sales"
FACT_SALES_AS_OF_VERSION_SQL = """
SELECT sd.sls_ord_num AS order_number, c.customer_key, sd.sls_order_dt AS order_date,
  sd.sls_sales AS sales_amount, sd.sls_quantity AS quantity, sd.sls_price AS price,
  v.prd_id AS product_version_id, v.prd_cost AS product_cost
FROM silver_sales sd
LEFT JOIN silver_products v
  ON upper(rtrim(v.prd_key, ' ')) = upper(rtrim(sd.sls_prd_key, ' '))
 AND v.prd_start_dt <= sd.sls_order_dt
 AND (v.prd_end_dt IS NULL OR sd.sls_order_dt < v.prd_end_dt)
LEFT JOIN dim_customers c ON c.customer_id = sd.sls_cust_id
"""
