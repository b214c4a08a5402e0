"""DuckDB SQL stating the data-quality checks; each follows ``star_sql.STAR_SCHEMA_SQL``."""

DQ_DUPLICATE_KEYS_SQL = """
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, cst_id AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM crm_cust_info GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'silver', 'crm_cust_info', cst_id, CAST(count(*) AS BIGINT)
FROM silver_customers GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'bronze', 'crm_prd_info', prd_id, CAST(count(*) AS BIGINT)
FROM crm_prd_info GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'silver', 'crm_prd_info', prd_id, CAST(count(*) AS BIGINT)
FROM silver_products GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1
"""

_UNTRIMMED = """
SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
  CAST(count(*) AS BIGINT) AS row_count
FROM {source} WHERE {column} <> trim({column}, ' ') GROUP BY {column}
"""
DQ_UNTRIMMED_TEXT_SQL = "\nUNION ALL\n".join(
    _UNTRIMMED.format(layer=layer, table=table, column=column, source=source)
    for layer, table, column, source in [
        ("bronze", "crm_cust_info", "cst_key", "crm_cust_info"),
        ("bronze", "crm_prd_info", "prd_nm", "crm_prd_info"),
        ("bronze", "erp_px_cat_g1v2", "cat", "erp_px_cat_g1v2"),
        ("bronze", "erp_px_cat_g1v2", "subcat", "erp_px_cat_g1v2"),
        ("bronze", "erp_px_cat_g1v2", "maintenance", "erp_px_cat_g1v2"),
        ("silver", "crm_cust_info", "cst_key", "silver_customers"),
        ("silver", "crm_prd_info", "prd_nm", "silver_products"),
        ("silver", "erp_px_cat_g1v2", "cat", "silver_categories"),
        ("silver", "erp_px_cat_g1v2", "subcat", "silver_categories"),
        ("silver", "erp_px_cat_g1v2", "maintenance", "silver_categories"),
    ]
)

DQ_CODE_DOMAINS_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value,
  CAST(count(*) AS BIGINT) AS row_count FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, CAST(count(*) AS BIGINT) FROM silver_products GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, CAST(count(*) AS BIGINT) FROM silver_demographics GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, CAST(count(*) AS BIGINT) FROM silver_locations GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, CAST(count(*) AS BIGINT)
  FROM silver_categories GROUP BY 3
"""

DQ_INVALID_COST_SQL = """
SELECT 'bronze' AS layer, prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
UNION ALL
SELECT 'silver', prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0
"""

DQ_DATE_ORDER_SQL = """
SELECT 'raw_product_end_before_start' AS check_name, CAST(prd_id AS VARCHAR) AS record_id,
  CAST(prd_start_dt AS DATE) AS earlier_date, CAST(prd_end_dt AS DATE) AS later_date
FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'product_end_before_start', CAST(prd_id AS VARCHAR), prd_start_dt, prd_end_dt
FROM silver_products WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'order_after_ship_or_due', sls_ord_num, sls_order_dt, sls_ship_dt
FROM silver_sales WHERE sls_order_dt > sls_ship_dt
UNION ALL
SELECT 'order_after_ship_or_due', sls_ord_num, sls_order_dt, sls_due_dt
FROM silver_sales WHERE sls_order_dt > sls_due_dt
"""

DQ_INVALID_INT_DATES_SQL = """
SELECT NULLIF(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

DQ_SALES_CONSISTENCY_SQL = """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""

DQ_BIRTHDATE_RANGE_SQL = """
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
"""

DQ_SURROGATE_KEY_DUPLICATES_SQL = """
SELECT 'dim_customers' AS table_name, customer_key AS key_value, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', product_key, CAST(count(*) AS BIGINT) FROM dim_product GROUP BY product_key HAVING count(*) > 1
"""

DQ_ORPHAN_FACT_ROWS_SQL = "SELECT * FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL"

_SILVER_CHECK_COUNTS = """
, dup AS (""" + DQ_DUPLICATE_KEYS_SQL + """), untrimmed AS (""" + DQ_UNTRIMMED_TEXT_SQL + """),
dates AS (""" + DQ_DATE_ORDER_SQL + """), checks AS (
  SELECT 'customer_id_not_unique' AS check_name,
    (SELECT count(*) FROM dup WHERE layer = 'silver' AND table_name = 'crm_cust_info') AS failures
  UNION ALL SELECT 'customer_key_untrimmed', (SELECT coalesce(sum(row_count), 0) FROM untrimmed
    WHERE layer = 'silver' AND column_name = 'cst_key')
  UNION ALL SELECT 'product_id_not_unique',
    (SELECT count(*) FROM dup WHERE layer = 'silver' AND table_name = 'crm_prd_info')
  UNION ALL SELECT 'product_name_untrimmed', (SELECT coalesce(sum(row_count), 0) FROM untrimmed
    WHERE layer = 'silver' AND column_name = 'prd_nm')
  UNION ALL SELECT 'product_cost_invalid', (SELECT count(*) FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0)
  UNION ALL SELECT 'product_end_before_start',
    (SELECT count(*) FROM dates WHERE check_name = 'product_end_before_start')
  UNION ALL SELECT 'due_date_invalid', (SELECT count(*) FROM (""" + DQ_INVALID_INT_DATES_SQL + """))
  UNION ALL SELECT 'order_after_ship_or_due',
    (SELECT count(*) FROM dates WHERE check_name = 'order_after_ship_or_due')
  UNION ALL SELECT 'sales_inconsistent', (SELECT count(*) FROM (""" + DQ_SALES_CONSISTENCY_SQL + """))
  UNION ALL SELECT 'birthdate_out_of_range', (SELECT count(*) FROM (""" + DQ_BIRTHDATE_RANGE_SQL + """))
  UNION ALL SELECT 'category_untrimmed', (SELECT coalesce(sum(row_count), 0) FROM untrimmed
    WHERE layer = 'silver' AND table_name = 'erp_px_cat_g1v2')
)
"""
SILVER_QUALITY_CHECKS_SQL = _SILVER_CHECK_COUNTS + """
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""

GOLD_QUALITY_CHECKS_SQL = """
, checks AS (
  SELECT 'customer_key_unique' AS check_name,
    (SELECT count(*) FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'product_key_unique',
    (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_referential_integrity',
    (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL)
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""
