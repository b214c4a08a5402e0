"""SQL definitions of the two gold report views, published over the gold star tables.

They compute the same rows as ``operators.reports.report_customer`` and
``report_products`` (the tests compare them), written as SQL so that the
catalog can store them as views that SQL users query by name.  Each view names the
folders of the run that published it, so it never mixes tables of two runs.
"""

REPORT_CUSTOMER_VIEW_SQL = """
WITH per_customer AS (
  SELECT customer_key,
         count(DISTINCT order_number) AS total_orders,
         sum(sales_amount) AS total_sales,
         sum(quantity) AS total_quantity,
         count(DISTINCT product_key) AS total_products,
         min(order_date) AS first_order,
         max(order_date) AS last_order
  FROM {fact_sales}
  WHERE order_date IS NOT NULL
  GROUP BY customer_key
), joined AS (
  SELECT p.*, c.customer_number, c.first_name, c.last_name,
         CAST(year(DATE'{as_of}') - year(c.birthdate) AS INT) AS age,
         CAST(12 * (year(p.last_order) - year(p.first_order)) + month(p.last_order) - month(p.first_order) AS INT)
           AS history
  FROM per_customer p LEFT JOIN {dim_customers} c ON p.customer_key = c.customer_key
)
SELECT customer_key,
       customer_number,
       first_name || ' ' || last_name AS customer_name,
       age,
       CASE WHEN age < 20 THEN 'Under 20'
            WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE 'Above 50' END AS age_group,
       CASE WHEN history >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN history >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       total_orders, total_sales, total_quantity, total_products,
       CAST(12 * (year(DATE'{as_of}') - year(last_order)) + month(DATE'{as_of}') - month(last_order) AS INT)
         AS recency,
       history AS customer_history,
       CASE WHEN total_sales = 0 THEN CAST(0 AS BIGINT)
            WHEN total_orders <> 0 THEN total_sales div total_orders END AS avg_order_value,
       CASE WHEN history = 0 THEN total_sales
            WHEN total_sales <> 0 THEN history div total_sales END AS avg_monthly_spend
FROM joined
"""

REPORT_PRODUCTS_VIEW_SQL = """
WITH per_product AS (
  SELECT product_key,
         max(order_date) AS last_sale_date,
         min(order_date) AS first_order,
         count(DISTINCT order_number) AS total_orders,
         count(DISTINCT customer_key) AS total_customers,
         sum(sales_amount) AS total_sales,
         sum(quantity) AS total_quantity,
         avg(CASE WHEN sales_amount IS NOT NULL AND quantity <> 0 THEN sales_amount / quantity END) AS unit_avg
  FROM {fact_sales}
  WHERE order_date IS NOT NULL
  GROUP BY product_key
), joined AS (
  SELECT f.*, p.product_name, p.category, p.sub_category, p.cost,
         CAST(12 * (year(f.last_sale_date) - year(f.first_order)) + month(f.last_sale_date) - month(f.first_order)
              AS INT) AS history
  FROM per_product f LEFT JOIN {dim_product} p ON f.product_key = p.product_key
)
SELECT product_key, product_name, category, sub_category, cost, last_sale_date,
       CAST(12 * (year(DATE'{as_of}') - year(last_sale_date)) + month(DATE'{as_of}') - month(last_sale_date) AS INT)
         AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-performer'
            WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-performer' END AS product_segment,
       history AS customer_history,
       total_orders, total_customers, total_sales, total_quantity,
       CAST(round(CAST(unit_avg AS DECIMAL(28, 8)), 1) AS DOUBLE) AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN CAST(0 AS BIGINT) ELSE total_sales div total_orders END AS avg_order_revenue,
       CASE WHEN history = 0 THEN total_sales
            WHEN history <> 0 THEN total_sales div history END AS avg_monthly_revenue
FROM joined
"""
