"""DuckDB SQL stating the exploration queries; each follows ``star_sql.STAR_SCHEMA_SQL``.

Integer division truncating toward zero is ``//`` with a NULL-guarded divisor;
percent texts are computed in hundredths with integer arithmetic.
"""

DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"
DISTINCT_GENDERS_SQL = "SELECT DISTINCT gender FROM dim_customers"
DISTINCT_MARITAL_STATUSES_SQL = "SELECT DISTINCT marital_status FROM dim_customers"
PRODUCT_HIERARCHY_SQL = "SELECT DISTINCT category, sub_category, product_name FROM dim_product"

ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_years
FROM fact_sales
"""

FULFILMENT_TIMES_SQL = """
SELECT CAST(sum(date_diff('day', order_date, ship_date)) // NULLIF(count(date_diff('day', order_date, ship_date)), 0)
            AS BIGINT) AS avg_shipping_time_days,
  CAST(sum(date_diff('day', order_date, due_date)) // NULLIF(count(date_diff('day', order_date, due_date)), 0)
       AS BIGINT) AS avg_delivery_time_days
FROM fact_sales
"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, CAST(count(customer_id) AS BIGINT) AS total_customers FROM dim_customers GROUP BY country
"""
CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, CAST(count(customer_id) AS BIGINT) AS total_customers FROM dim_customers GROUP BY gender
"""
CUSTOMERS_BY_GENDER_AND_STATUS_SQL = """
SELECT gender, marital_status, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers
FROM dim_customers GROUP BY gender, marital_status
"""
PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, CAST(count(product_id) AS BIGINT) AS total_products FROM dim_product GROUP BY category
"""
PRODUCTS_BY_SUBCATEGORY_SQL = """
SELECT category, sub_category, CAST(count(product_id) AS BIGINT) AS total_products
FROM dim_product GROUP BY category, sub_category
"""
AVG_COST_BY_CATEGORY_SQL = """
SELECT category, '$ ' || CAST(CAST(sum(cost) // NULLIF(count(cost), 0) AS BIGINT) AS VARCHAR) AS avg_cost
FROM dim_product GROUP BY category
"""
BIRTH_YEAR_DISTRIBUTION_SQL = """
SELECT CAST(year(birthdate) AS INTEGER) AS birth_year, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM dim_customers GROUP BY 1
"""
ATTRIBUTE_COMPLETENESS_SQL = """
SELECT column_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_count AS BIGINT) AS null_count,
  CAST(na_count AS BIGINT) AS na_count
FROM (
  SELECT 'customer_number' AS column_name, count(*) AS total_rows, count(*) - count(customer_number) AS null_count,
    count(*) FILTER (WHERE customer_number = 'N/A') AS na_count FROM dim_customers
  UNION ALL SELECT 'first_name', count(*), count(*) - count(first_name), count(*) FILTER (WHERE first_name = 'N/A')
    FROM dim_customers
  UNION ALL SELECT 'last_name', count(*), count(*) - count(last_name), count(*) FILTER (WHERE last_name = 'N/A')
    FROM dim_customers
  UNION ALL SELECT 'country', count(*), count(*) - count(country), count(*) FILTER (WHERE country = 'N/A')
    FROM dim_customers
  UNION ALL SELECT 'gender', count(*), count(*) - count(gender), count(*) FILTER (WHERE gender = 'N/A')
    FROM dim_customers
  UNION ALL SELECT 'marital_status', count(*), count(*) - count(marital_status),
    count(*) FILTER (WHERE marital_status = 'N/A') FROM dim_customers
  UNION ALL SELECT 'birthdate', count(*), count(*) - count(birthdate), 0 FROM dim_customers
  UNION ALL SELECT 'create_date', count(*), count(*) - count(create_date), 0 FROM dim_customers
)
"""

AVG_CUSTOMER_SALES_BY_COUNTRY_SQL = """
, per_customer AS (
  SELECT c.country, f.customer_key, sum(f.sales_amount) AS s
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.country, f.customer_key
)
SELECT country, '$ ' || CAST(CAST(sum(s) // NULLIF(count(s), 0) AS BIGINT) AS VARCHAR) AS avg_sales
FROM per_customer GROUP BY country
"""
REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, '$ ' || CAST(CAST(sum(f.sales_amount) AS BIGINT) AS VARCHAR) AS total_revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category
"""
REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
  CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name
"""
QUANTITY_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.country
"""
SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(count(customer_key) AS BIGINT) AS total_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
SALES_SEASONALITY_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS month_id, strftime(min(order_date), '%b') AS order_month,
  CAST(count(customer_key) AS BIGINT) AS total_customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
PRODUCT_PRICE_CHANGES_SQL = """
, yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
    CAST(sum(f.sales_amount) // NULLIF(count(f.sales_amount), 0) AS BIGINT) AS avg_price
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT order_year, product_name, avg_price FROM yearly
WHERE product_name IN (SELECT product_name FROM yearly GROUP BY product_name HAVING min(avg_price) <> max(avg_price))
"""
MONTHLY_RUNNING_TOTALS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(sales_amount) AS BIGINT) AS running_total,
  CAST(sum(price) // NULLIF(count(price), 0) AS BIGINT) AS moving_average
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
CUMULATIVE_SALES_SQL = """
, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales_amount) AS total_sales,
    sum(price) // NULLIF(count(price), 0) AS avg_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
), indexed AS (
  SELECT *, year(order_month) * 12 + month(order_month) AS mi FROM monthly
)
SELECT order_month, CAST(total_sales AS BIGINT) AS total_sales, CAST(avg_price AS BIGINT) AS avg_price,
  CAST(sum(total_sales) OVER (ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
  CAST(sum(avg_price) OVER (ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
       // NULLIF(count(avg_price) OVER (ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW), 0) AS BIGINT)
    AS moving_avg_price
FROM indexed
"""
PRODUCT_YEARLY_PERFORMANCE_SQL = """
, yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, sum(f.sales_amount) AS current_sales
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT order_year, product_name, current_sales,
    sum(current_sales) OVER (PARTITION BY product_name)
      // NULLIF(count(current_sales) OVER (PARTITION BY product_name), 0) AS avg_sales,
    lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM yearly
)
SELECT order_year, product_name, CAST(current_sales AS BIGINT) AS current_sales, CAST(avg_sales AS BIGINT) AS avg_sales,
  CASE WHEN current_sales - avg_sales < 0 THEN 'Below avg' WHEN current_sales - avg_sales > 0 THEN 'Above avg'
       ELSE 'Avg' END AS avg_flag,
  CAST(py_sales AS BIGINT) AS py_sales,
  CASE WHEN current_sales - py_sales < 0 THEN 'Decrease' WHEN current_sales - py_sales > 0 THEN 'Increase'
       ELSE 'No Change' END AS py_change
FROM w
"""

# Percent text of x out of t: hundredths rounded half away from zero, two decimals, separators, '%'.
_PCT = """CASE WHEN {x} IS NOT NULL AND {t} IS NOT NULL AND {t} <> 0 THEN
  format('{{:,.2f}}', CAST(sign({x}) * sign({t}) * ((abs(CAST({x} AS HUGEINT)) * 20000 + abs({t})) // (2 * abs({t})))
                           AS DECIMAL(38, 0)) / 100) || '%' END"""

CATEGORY_SALES_SHARE_SQL = """
, g AS (
  SELECT p.category, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category
), t AS (SELECT *, sum(total_sales) OVER () AS overall_sales FROM g)
SELECT category, CAST(total_sales AS BIGINT) AS total_sales, CAST(overall_sales AS BIGINT) AS overall_sales,
  """ + _PCT.format(x="total_sales", t="overall_sales") + """ AS percent_sales
FROM t
"""
CATEGORY_ORDER_SHARE_SQL = """
, g AS (
  SELECT p.category, count(f.order_number) AS total_orders
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category
), t AS (SELECT *, sum(total_orders) OVER () AS overall_sales FROM g)
SELECT category, CAST(total_orders AS BIGINT) AS total_orders, CAST(overall_sales AS BIGINT) AS overall_sales,
  """ + _PCT.format(x="total_orders", t="overall_sales") + """ AS percent_sales
FROM t
"""
COUNTRY_CUSTOMER_SHARE_SQL = """
, g AS (
  SELECT c.country, count(f.customer_key) AS total_customers
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.country
), t AS (SELECT *, sum(total_customers) OVER () AS overall_customers FROM g)
SELECT country, CAST(total_customers AS BIGINT) AS total_customers,
  CAST(overall_customers AS BIGINT) AS overall_customers,
  """ + _PCT.format(x="total_customers", t="overall_customers") + """ AS customer_percentage
FROM t
"""
CATEGORY_YEARLY_SHARE_SQL = """
, g AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, sum(total_sales) OVER (PARTITION BY order_year) AS year_sales FROM g)
SELECT order_year, category, CAST(total_sales AS BIGINT) AS total_sales, CAST(year_sales AS BIGINT) AS year_sales,
  CASE WHEN total_sales IS NOT NULL AND year_sales IS NOT NULL AND year_sales <> 0 THEN
    CAST(CAST(sign(total_sales) * sign(year_sales)
              * ((abs(CAST(total_sales AS HUGEINT)) * 20000 + abs(year_sales)) // (2 * abs(year_sales)))
         AS DECIMAL(38, 0)) / 100 AS DECIMAL(12, 2)) END AS share_pct
FROM t
"""

_NAME_TOTALS = """
, totals AS (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.product_name
)
"""
TOP_PRODUCTS_SQL = _NAME_TOTALS + """
SELECT product_name, total_sales FROM totals
ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5
"""
BOTTOM_PRODUCTS_SQL = _NAME_TOTALS + """
SELECT product_name, total_sales FROM totals
ORDER BY total_sales ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
"""
TOP_CUSTOMERS_SQL = """
SELECT * FROM (""" + REVENUE_BY_CUSTOMER_SQL + """)
ORDER BY total_sales DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 10
"""
LEAST_ACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
  CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_orders ASC, c.customer_id ASC NULLS FIRST LIMIT 3
"""
TOP_PRODUCTS_PER_CATEGORY_SQL = """
, totals AS (
  SELECT p.category, p.product_name, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category, p.product_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS FIRST) AS r
  FROM totals
)
SELECT category, CAST(r AS INTEGER) AS rank, product_name, CAST(total_sales AS BIGINT) AS total_sales
FROM ranked WHERE r <= 3
"""
SALES_BY_PRODUCT_LINE_SQL = """
, g AS (
  SELECT p.product_line, count(*) AS sales_count, sum(f.sales_amount) AS total_sales
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.product_line
)
SELECT product_line, CAST(sales_count AS BIGINT) AS sales_count, CAST(total_sales AS BIGINT) AS total_sales,
  CAST(row_number() OVER (ORDER BY sales_count DESC, product_line ASC NULLS FIRST) AS INTEGER) AS line_rank
FROM g
"""
KPI_SUMMARY_SQL = """
SELECT 'Total_Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total_Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average_Price', CAST(sum(price) // NULLIF(count(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total_no_of_Orders', CAST(count(order_number) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total_no_of_Products', CAST(count(DISTINCT product_key) AS BIGINT) FROM dim_product
UNION ALL SELECT 'Total_no_of_Customers', CAST(count(DISTINCT customer_id) AS BIGINT) FROM dim_customers
UNION ALL SELECT 'Customers_Placed_orders', CAST(count(DISTINCT customer_key) AS BIGINT) FROM fact_sales
"""
OLDEST_AND_YOUNGEST_SQL = """
SELECT * FROM (
  SELECT 'OLDEST_CUSTOMERS' AS ranking, first_name || ' ' || last_name AS customer_name,
    CAST(2025 - year(birthdate) AS INTEGER) AS age
  FROM dim_customers WHERE birthdate IS NOT NULL ORDER BY birthdate ASC, customer_key ASC LIMIT 1
)
UNION ALL
SELECT * FROM (
  SELECT 'YOUNGEST_CUSTOMERS', first_name || ' ' || last_name, CAST(2025 - year(birthdate) AS INTEGER)
  FROM dim_customers WHERE birthdate IS NOT NULL ORDER BY birthdate DESC, customer_key ASC LIMIT 1
)
"""
PRODUCT_COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
  CAST(count(product_key) AS BIGINT) AS product_count
FROM dim_product GROUP BY 1
"""
CUSTOMER_SEGMENTS_SQL = """
, per_customer AS (
  SELECT f.customer_key, c.first_name, c.last_name, sum(f.sales_amount) AS spend,
    12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date))
      AS history
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY f.customer_key, c.first_name, c.last_name
)
SELECT CASE WHEN history >= 12 AND spend > 5000 THEN 'VIP' WHEN history >= 12 AND spend <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_range,
  CAST(count(customer_key) AS BIGINT) AS total_customer
FROM per_customer GROUP BY 1
"""
PRICE_OUTLIERS_SQL = """
, lines AS (
  SELECT f.order_number, f.product_key, p.category, f.price
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
), bounds AS (
  SELECT category, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM lines WHERE price IS NOT NULL GROUP BY category
)
SELECT l.order_number, l.product_key, l.category, l.price, CAST(b.q1 AS DOUBLE) AS q1, CAST(b.q3 AS DOUBLE) AS q3
FROM lines l JOIN bounds b ON l.category IS NOT DISTINCT FROM b.category
WHERE l.price < b.q1 - 1.5 * (b.q3 - b.q1) OR l.price > b.q3 + 1.5 * (b.q3 - b.q1)
"""
CATALOG_RECONCILIATION_SQL = """
, prod AS (
  SELECT upper(rtrim(prd_cat, ' ')) AS category_id, count(*) AS n FROM silver_products
  WHERE prd_cat IS NOT NULL GROUP BY 1
), cats AS (
  SELECT upper(rtrim(id, ' ')) AS category_id, count(*) AS n FROM silver_categories
  WHERE id IS NOT NULL GROUP BY 1
)
SELECT coalesce(prod.category_id, cats.category_id) AS category_id,
  CASE WHEN cats.category_id IS NULL THEN 'products' ELSE 'categories' END AS found_in,
  CAST(coalesce(prod.n, cats.n) AS BIGINT) AS row_count
FROM prod FULL OUTER JOIN cats ON prod.category_id = cats.category_id
WHERE prod.category_id IS NULL OR cats.category_id IS NULL
"""
GENDER_SOURCE_CONFLICTS_SQL = """
SELECT ci.cst_gndr AS crm_gender, ca.gen AS erp_gender, CAST(count(DISTINCT ci.cst_id) AS BIGINT) AS customers
FROM silver_customers ci JOIN silver_demographics ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
WHERE ci.cst_gndr <> 'N/A' AND ca.gen <> 'N/A' AND ci.cst_gndr <> ca.gen
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = """
, dated AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
firsts AS (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
           FROM dated GROUP BY customer_key),
grouped AS (
  SELECT fi.cohort_month,
    CAST(12 * (year(d.order_date) - year(fi.cohort_month)) + month(d.order_date) - month(fi.cohort_month) AS INTEGER)
      AS months_since_first,
    count(DISTINCT d.customer_key) AS active_customers, count(DISTINCT d.order_number) AS orders,
    sum(d.sales_amount) AS total_sales
  FROM dated d JOIN firsts fi ON d.customer_key = fi.customer_key
  GROUP BY 1, 2
)
SELECT cohort_month, months_since_first, CAST(active_customers AS BIGINT) AS active_customers,
  CAST(orders AS BIGINT) AS orders, CAST(total_sales AS BIGINT) AS total_sales,
  CAST(max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS BIGINT)
    AS cohort_customers
FROM grouped
"""

PRODUCT_VERSION_MARGIN_SQL = """
, versioned AS (
  SELECT sd.sls_order_dt AS order_date, sd.sls_sales AS sales_amount, sd.sls_quantity AS quantity,
    v.prd_id AS product_version_id, v.prd_cost AS product_cost
  FROM silver_sales sd
  JOIN silver_products v
    ON upper(rtrim(v.prd_key, ' ')) = upper(rtrim(sd.sls_prd_key, ' '))
   AND v.prd_start_dt <= sd.sls_order_dt AND (v.prd_end_dt IS NULL OR sd.sls_order_dt < v.prd_end_dt)
  LEFT JOIN dim_customers c ON c.customer_id = sd.sls_cust_id
)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_version_id,
  CAST(sum(sales_amount) FILTER (known) AS BIGINT) AS total_sales,
  CAST(sum(quantity * product_cost) FILTER (known) AS BIGINT) AS total_cost,
  count(*) FILTER (NOT known) AS incomplete_lines,
  CAST(sum(sales_amount - quantity * product_cost) FILTER (known) AS BIGINT) AS margin
FROM (SELECT *, sales_amount IS NOT NULL AND quantity IS NOT NULL AS known FROM versioned) WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

FULFILMENT_OUTLIERS_SQL = """
, lines AS (
  SELECT f.order_number, f.product_key, p.product_line, CAST(date_diff('day', f.order_date, f.ship_date) AS INTEGER)
    AS ship_days
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL AND f.ship_date IS NOT NULL
), bounds AS (
  SELECT product_line, quantile_cont(ship_days, 0.25) AS q1, quantile_cont(ship_days, 0.75) AS q3
  FROM lines GROUP BY product_line
)
SELECT l.order_number, l.product_key, l.product_line, l.ship_days, CAST(b.q1 AS DOUBLE) AS q1,
  CAST(b.q3 AS DOUBLE) AS q3
FROM lines l JOIN bounds b ON l.product_line IS NOT DISTINCT FROM b.product_line
WHERE l.ship_days < b.q1 - 1.5 * (b.q3 - b.q1) OR l.ship_days > b.q3 + 1.5 * (b.q3 - b.q1)
"""
