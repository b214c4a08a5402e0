"""DuckDB SQL stating the landed-feed queries; each follows ``star_sql.STAR_SCHEMA_SQL``."""

from starhouse.plans.star_sql import SALES_CLEANING_COLUMNS

_INT_OK = "(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL))"

#: Common table expressions: ``feed_rows`` (typed valid landed lines) and ``feed_clean`` (cleaned, with delivery).
FEED_CTES = """
, feed_text AS (
  SELECT file_name, landed_at, line_no,
    CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM crm_sales_feed
), feed_split AS (
  SELECT *, string_split(text, ',') AS f FROM feed_text WHERE line_no <> 1 AND text <> ''
), feed_rows AS (
  SELECT NULLIF(f[1], '') AS sls_ord_num, NULLIF(f[2], '') AS sls_prd_key,
    CAST(NULLIF(f[3], '') AS BIGINT) AS sls_cust_id, CAST(NULLIF(f[4], '') AS BIGINT) AS sls_order_dt,
    CAST(NULLIF(f[5], '') AS BIGINT) AS sls_ship_dt, CAST(NULLIF(f[6], '') AS BIGINT) AS sls_due_dt,
    CAST(NULLIF(f[7], '') AS BIGINT) AS sls_sales, CAST(NULLIF(f[8], '') AS BIGINT) AS sls_quantity,
    CAST(NULLIF(f[9], '') AS BIGINT) AS sls_price, file_name, line_no, landed_at
  FROM feed_split
  WHERE len(f) = 9 AND """ + " AND ".join(_INT_OK.format(i=i) for i in range(3, 10)) + """
), feed_clean AS (
  SELECT """ + SALES_CLEANING_COLUMNS + """, file_name, landed_at FROM feed_rows
), latest_landed AS (
  SELECT sls_ord_num, max(landed_at) AS la FROM feed_clean WHERE sls_ord_num IS NOT NULL GROUP BY 1
), latest_delivery AS (
  SELECT f.sls_ord_num, l.la, max(f.file_name) AS fn
  FROM feed_clean f JOIN latest_landed l ON f.sls_ord_num = l.sls_ord_num AND f.landed_at = l.la GROUP BY 1, 2
), delivered AS (
  SELECT f.* FROM feed_clean f
  JOIN latest_delivery d ON f.sls_ord_num = d.sls_ord_num AND f.landed_at = d.la AND f.file_name = d.fn
  UNION ALL
  SELECT * FROM feed_clean WHERE sls_ord_num IS NULL
), merged_sales AS (
  SELECT * FROM silver_sales
  WHERE sls_ord_num IS NULL
     OR sls_ord_num NOT IN (SELECT sls_ord_num FROM feed_clean WHERE sls_ord_num IS NOT NULL)
  UNION ALL
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
    sls_price, dwh_create_date
  FROM delivered
)
"""

INGEST_SALES_FEED_SQL = FEED_CTES + "SELECT * FROM feed_rows"
SALES_FEED_UPSERT_SQL = FEED_CTES + "SELECT * FROM merged_sales"
CUSTOMER_LIFETIME_SUMMARY_SQL = FEED_CTES + """
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
  CAST(count(DISTINCT year(sls_order_dt) * 12 + month(sls_order_dt)) AS BIGINT) AS active_months,
  CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS orders, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL) AS known_customer
FROM merged_sales
WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
"""
LATE_SALES_ARRIVALS_SQL = FEED_CTES + """
, dated AS (
  SELECT file_name, landed_at, sls_ord_num,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
      THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
  FROM feed_rows
), late AS (
  SELECT *, date_diff('day', order_date, CAST(landed_at AS DATE)) AS delay FROM dated
  WHERE order_date IS NOT NULL AND date_diff('day', order_date, CAST(landed_at AS DATE)) > 7
)
SELECT file_name, landed_at, CAST(count(*) AS BIGINT) AS late_lines,
  CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS late_orders, CAST(max(delay) AS INTEGER) AS max_delay_days,
  min(order_date) AS earliest_order_date
FROM late GROUP BY file_name, landed_at
"""
SALES_RESTATEMENTS_SQL = FEED_CTES + """
, fed AS (
  SELECT DISTINCT sls_ord_num AS o FROM feed_clean WHERE sls_ord_num IS NOT NULL
), both_lines AS (
  SELECT sls_ord_num AS o, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sls_sales AS s, TRUE AS before FROM silver_sales
  UNION ALL SELECT sls_ord_num, CAST(date_trunc('month', sls_order_dt) AS DATE), sls_sales, FALSE FROM delivered
), marked AS (
  SELECT *, o IS NOT NULL AND o IN (SELECT o FROM fed) AND o IN (SELECT sls_ord_num FROM silver_sales WHERE sls_ord_num IS NOT NULL) AS again
  FROM both_lines
), after_total AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sum(sls_sales) AS s FROM merged_sales GROUP BY ALL
)
SELECT k.m AS order_month, CAST(coalesce(sum(k.s) FILTER (before), 0) AS BIGINT) AS sales_before,
  CAST(coalesce(sum(k.s) FILTER (NOT before AND NOT again), 0) AS BIGINT) AS new_sales,
  CAST(coalesce(sum(k.s) FILTER (NOT before AND again), 0) - coalesce(sum(k.s) FILTER (before AND again), 0) AS BIGINT) AS restated_change,
  CAST(coalesce((SELECT any_value(t.s) FROM after_total t WHERE t.m IS NOT DISTINCT FROM k.m), 0) AS BIGINT) AS sales_after,
  CAST(count(DISTINCT o) FILTER (NOT before AND NOT again) AS BIGINT) AS new_orders,
  CAST(count(DISTINCT o) FILTER (again) AS BIGINT) AS restated_orders
FROM marked k GROUP BY k.m
"""
