"""DuckDB SQL stating the queries over landed change files; each follows ``star_sql.STAR_SCHEMA_SQL``.

The star schema's own statements are stated again over the extracts with the delivered rows merged in.
"""

from starhouse.plans.star_sql import STAR_SCHEMA_SQL
from starhouse.sources.master_feed import MASTER_TABLES

_FITS = {
    "string": "TRUE",
    "bigint": "(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL))",
    "date": "(f[{i}] = '' OR (regexp_full_match(f[{i}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[{i}] >= '0001'"
            " AND TRY_CAST(f[{i}] AS DATE) IS NOT NULL))",
}
_FITS["timestamp_ntz"] = _FITS["date"]
_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "date": "DATE", "timestamp_ntz": "TIMESTAMP"}


def _kinds(table: str) -> list[tuple[int, str, str]]:
    return [(at, column.name, column.dataType.simpleString()) for at, column in enumerate(MASTER_TABLES[table], start=1)]


def _valid(table: str) -> str:
    fits = " AND ".join(_FITS[kind].format(i=at) for at, _, kind in _kinds(table))
    return f"(source_table = '{table}' AND len(f) = {len(MASTER_TABLES[table])} AND {fits})"


def _with_changes(table: str) -> str:
    """The extract's rows and its valid delivered ones, with their delivery."""
    fields = ", ".join(f"CAST(NULLIF(f[{at}], '') AS {_TYPES[kind]}) AS {name}" for at, name, kind in _kinds(table))
    names = ", ".join(name for _, name, _ in _kinds(table))
    return f"""all_{table} AS (
  SELECT {names}, NULL AS landed_at, NULL AS file_name FROM {table}
  UNION ALL
  SELECT {fields}, landed_at, file_name FROM change_lines WHERE valid AND source_table = '{table}'
)"""


def _latest(table: str, key: str) -> str:
    """The extract merged with the latest delivery of every key."""
    names = ", ".join(name for _, name, _ in _kinds(table))
    return f"""merged_{table} AS (
  SELECT {names} FROM (
    SELECT *, {key} AS k, rank() OVER (PARTITION BY {key} ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST) AS r
    FROM all_{table})
  WHERE k IS NULL OR r = 1
)"""


CHANGE_LINES = """change_text AS (
  SELECT * EXCLUDE line, string_split(CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, ',') AS f
  FROM master_data_feed WHERE source_table IN (""" + ", ".join(f"'{table}'" for table in MASTER_TABLES) + """)
), change_lines AS (
  SELECT *, (""" + " OR ".join(map(_valid, MASTER_TABLES)) + """) AS valid
  FROM change_text WHERE line_no <> 1 AND f <> ['']
)"""

_PERSON = "upper(rtrim({cid}, ' '))"
MERGED = ",\n".join([
    CHANGE_LINES,
    *map(_with_changes, MASTER_TABLES),
    _latest("crm_cust_info", "CASE WHEN cst_id IS NOT NULL THEN (cst_id, cst_create_date) END"),
    _latest("erp_cust_az12", _PERSON.format(cid="CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END")),
    _latest("erp_loc_a101", _PERSON.format(cid="replace(trim(cid, ' '), '-', '')")),
    _latest("crm_prd_info", "prd_id"),
    _latest("erp_px_cat_g1v2", "upper(trim(id, ' '))"),
])


def _over_merged(select: str) -> str:
    """A statement about the star schema, over the merged tables."""
    star = STAR_SCHEMA_SQL.strip().removeprefix("WITH")
    for table in MASTER_TABLES:
        star = star.replace(f"FROM {table}", f"FROM merged_{table}")
    ties = "prd_id NULLS FIRST, prd_cost NULLS FIRST, prd_nm NULLS FIRST, prd_line NULLS FIRST"
    star = star.replace("prd_start_dt ASC NULLS FIRST, prd_id)", f"prd_start_dt ASC NULLS FIRST, {ties})")
    return f"SELECT * FROM (WITH {MERGED}, {star} {select})"


INGEST_MASTER_FILES_SQL = f""", {CHANGE_LINES}
SELECT source_table, file_name, landed_at, CAST(count(*) FILTER (valid) AS BIGINT) AS valid_lines,
  CAST(count(*) FILTER (NOT valid) AS BIGINT) AS invalid_lines
FROM (SELECT source_table, file_name, landed_at, valid FROM change_lines
      UNION ALL SELECT DISTINCT source_table, file_name, landed_at, NULL FROM change_text)
GROUP BY ALL"""

CUSTOMER_CHANGES_UPSERT_SQL = _over_merged("SELECT * FROM dim_customers")

PRODUCT_CHANGES_UPSERT_SQL = _over_merged("""
SELECT p.* EXCLUDE dwh_create_date, c.cat AS category, c.subcat AS sub_category, c.maintenance
FROM silver_products p LEFT JOIN silver_categories c ON upper(rtrim(c.id, ' ')) = upper(rtrim(p.prd_cat, ' '))""")

CUSTOMER_HISTORY_SQL = f"""
SELECT * FROM (WITH {MERGED}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST,
    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
  FROM merged_crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
), clean AS (
  SELECT cst_id, cst_create_date AS day, (cst_key,
    upper(substr(trim(cst_firstname, ' '), 1, 1)) || lower(substr(trim(cst_firstname, ' '), 2)),
    upper(substr(trim(cst_lastname, ' '), 1, 1)) || lower(substr(trim(cst_lastname, ' '), 2)),
    CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END,
    CASE upper(rtrim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END) AS v
  FROM ranked WHERE rn = 1
), starts AS (
  SELECT * FROM (SELECT *, lag(v) OVER w AS before, lag(day) OVER w IS NULL AS opens FROM clean WINDOW w AS (PARTITION BY cst_id ORDER BY day))
  WHERE opens OR v IS DISTINCT FROM before
)
SELECT cst_id AS customer_id, v[1] AS customer_number, v[2] AS first_name, v[3] AS last_name, v[4] AS marital_status, v[5] AS gender,
  day AS valid_from, lead(day) OVER (PARTITION BY cst_id ORDER BY day) AS valid_to,
  lead(day) OVER (PARTITION BY cst_id ORDER BY day) IS NULL AS is_current
FROM starts)"""
