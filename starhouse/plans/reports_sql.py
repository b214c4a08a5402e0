"""DuckDB SQL stating the reports and their summaries; each follows ``star_sql.STAR_SCHEMA_SQL``."""

_REPORT_CUSTOMER_CTES = """
, rc_base AS (
  SELECT f.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS customer_name,
    CAST(2025 - year(c.birthdate) AS INTEGER) AS age,
    count(DISTINCT f.order_number) AS total_orders, sum(f.sales_amount) AS total_sales,
    sum(f.quantity) AS total_quantity, count(DISTINCT f.product_key) AS total_products,
    min(f.order_date) AS first_order, max(f.order_date) AS last_order
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY f.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate
), rc_hist AS (
  SELECT *, CAST(12 * (year(last_order) - year(first_order)) + month(last_order) - month(first_order) AS INTEGER)
    AS history
  FROM rc_base
), report_customer AS (
  SELECT customer_key, customer_number, customer_name, age,
    CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
         WHEN age BETWEEN 40 AND 49 THEN '40-49' ELSE 'Above 50' END AS age_group,
    CASE WHEN history >= 12 AND total_sales > 5000 THEN 'VIP' WHEN history >= 12 AND total_sales <= 5000 THEN 'Regular'
         ELSE 'New' END AS customer_segment,
    CAST(total_orders AS BIGINT) AS total_orders, CAST(total_sales AS BIGINT) AS total_sales,
    CAST(total_quantity AS BIGINT) AS total_quantity, CAST(total_products AS BIGINT) AS total_products,
    CAST(12 * (2025 - year(last_order)) + 1 - month(last_order) AS INTEGER) AS recency,
    history AS customer_history,
    CAST(CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // NULLIF(total_orders, 0) END AS BIGINT)
      AS avg_order_value,
    CAST(CASE WHEN history = 0 THEN total_sales ELSE history // NULLIF(total_sales, 0) END AS BIGINT)
      AS avg_monthly_spend
  FROM rc_hist
)
"""

_REPORT_PRODUCTS_CTES = """
, rp_base AS (
  SELECT f.product_key, p.product_name, p.category, p.sub_category, p.cost,
    max(f.order_date) AS last_sale_date, min(f.order_date) AS first_order,
    count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
    sum(f.sales_amount) AS total_sales, sum(f.quantity) AS total_quantity,
    avg(CASE WHEN f.sales_amount IS NOT NULL AND f.quantity <> 0
             THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END) AS unit_avg
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY f.product_key, p.product_name, p.category, p.sub_category, p.cost
), rp_hist AS (
  SELECT *, CAST(12 * (year(last_sale_date) - year(first_order)) + month(last_sale_date) - month(first_order)
                 AS INTEGER) AS history
  FROM rp_base
), report_products AS (
  SELECT product_key, product_name, category, sub_category, cost, last_sale_date,
    CAST(12 * (2025 - year(last_sale_date)) + 1 - month(last_sale_date) AS INTEGER) AS recency_in_months,
    CASE WHEN total_sales > 50000 THEN 'High-performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
         ELSE 'Low-performer' END AS product_segment,
    history AS customer_history,
    CAST(total_orders AS BIGINT) AS total_orders, CAST(total_customers AS BIGINT) AS total_customers,
    CAST(total_sales AS BIGINT) AS total_sales, CAST(total_quantity AS BIGINT) AS total_quantity,
    CAST(round(CAST(unit_avg AS DECIMAL(28, 8)), 1) AS DOUBLE) AS avg_selling_price,
    CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // NULLIF(total_orders, 0) END AS BIGINT)
      AS avg_order_revenue,
    CAST(CASE WHEN history = 0 THEN total_sales ELSE total_sales // NULLIF(history, 0) END AS BIGINT)
      AS avg_monthly_revenue
  FROM rp_hist
)
"""

REPORT_CUSTOMER_SQL = _REPORT_CUSTOMER_CTES + "SELECT * FROM report_customer"
REPORT_PRODUCTS_SQL = _REPORT_PRODUCTS_CTES + "SELECT * FROM report_products"
SEGMENT_BY_COUNTRY_SQL = _REPORT_CUSTOMER_CTES + """
SELECT c.country, r.customer_segment, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(r.total_sales) AS BIGINT) AS total_sales
FROM report_customer r LEFT JOIN dim_customers c ON r.customer_key = c.customer_key
GROUP BY c.country, r.customer_segment
"""
PRODUCT_SEGMENT_BY_CATEGORY_SQL = _REPORT_PRODUCTS_CTES + """
SELECT category, product_segment, CAST(count(*) AS BIGINT) AS products, CAST(sum(total_sales) AS BIGINT) AS total_sales,
  CAST(sum(total_sales) // NULLIF(sum(total_orders), 0) AS BIGINT) AS avg_order_revenue
FROM report_products GROUP BY category, product_segment
"""
