"""DuckDB SQL stating analyses of orders; each follows ``star_sql.STAR_SCHEMA_SQL``."""

_PAIRS = """
, basket AS (
  SELECT DISTINCT sls_ord_num AS o, upper(sls_prd_key) AS p FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), sizes AS (
  SELECT p, count(*) AS n FROM basket GROUP BY p
), pairs AS (
  SELECT a.p AS a, b.p AS b, count(*) AS n FROM basket a JOIN basket b ON a.o = b.o AND a.p <> b.p GROUP BY ALL
)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _PAIRS + """
SELECT a AS product_a, b AS product_b, CAST(pairs.n AS BIGINT) AS orders_together, CAST(x.n AS BIGINT) AS orders_a,
  CAST(y.n AS BIGINT) AS orders_b, pairs.n * CAST((SELECT count(DISTINCT o) FROM basket) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sizes x ON x.p = a JOIN sizes y ON y.p = b WHERE a < b
"""

NEXT_PRODUCT_OFFERS_SQL = _PAIRS + """
, lines AS (
  SELECT sls_cust_id AS c, sls_ord_num AS o, sls_order_dt AS d, upper(sls_prd_key) AS p FROM silver_sales
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
), latest AS (
  SELECT c, max((d, o)) AS m FROM lines WHERE d IS NOT NULL GROUP BY c
), now AS (
  SELECT DISTINCT lines.c, lines.p FROM lines JOIN latest ON lines.c = latest.c AND lines.o = latest.m[2]
), scored AS (
  SELECT now.c, pairs.b AS p, max(CAST(pairs.n AS DOUBLE) * pairs.n / (CAST(x.n AS DOUBLE) * y.n)) AS score
  FROM now JOIN pairs ON pairs.a = now.p JOIN sizes x ON x.p = pairs.a JOIN sizes y ON y.p = pairs.b
  WHERE upper(rtrim(pairs.b, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY c ORDER BY score DESC, p) AS r
  FROM scored WHERE NOT EXISTS (SELECT 1 FROM lines WHERE lines.c = scored.c AND lines.p = scored.p)
)
SELECT c AS customer_id, CAST(r AS INTEGER) AS rank, p AS product, score FROM ranked WHERE r <= 5
"""
