"""DuckDB SQL stating the final results of the streaming jobs; each follows ``star_sql.STAR_SCHEMA_SQL``.

After all landed files are processed, the continuous ingest equals the batch
ingest, and the daily totals equal a batch aggregate over each order's
latest delivery.
"""

from starhouse.plans.feed_sql import FEED_CTES, INGEST_SALES_FEED_SQL

STREAMING_SALES_INGEST_SQL = INGEST_SALES_FEED_SQL
STREAMING_DAILY_SALES_SQL = FEED_CTES + """
SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(count(*) AS BIGINT) AS sales_lines, CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS orders
FROM delivered WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
"""
