"""Reference SQL (DuckDB dialect) for the jobs in :mod:`streamtally.plans.visits`."""

from streamtally.plans.clicks_sql import _split

KEYED_CTE = f"""
keyed AS (
  SELECT arrived_at, value, f[1] AS day, f[2] AS key,
         CASE WHEN f[2] IS NULL THEN 'no_second_field' END AS error
  FROM (SELECT arrived_at, value, {_split('value', "','")} AS f FROM visit_lines)
),
flagged AS (
  SELECT k.*, k.key IN (SELECT name FROM blocklist) AS blocked
  FROM keyed k WHERE k.error IS NULL
)
"""

BLOCKLIST_KEYS = """
SELECT DISTINCT name, true AS blocked FROM blocklist
"""

KEY_VISITS_BY_NAME = "WITH " + KEYED_CTE + """
SELECT arrived_at, value, key, error FROM keyed
"""

BLOCKLIST_FLAG = "WITH " + KEYED_CTE + """
SELECT arrived_at, value, key, blocked FROM flagged
"""

BLOCKED_VISIT_COUNTS = "WITH " + KEYED_CTE + """
SELECT day, key AS name, CAST(count(*) AS BIGINT) AS visits FROM flagged WHERE blocked GROUP BY 1, 2
"""

# The stream job's final output: well-formed lines whose name is not listed.
BLOCKLIST_FILTER_STREAM = "WITH " + KEYED_CTE + """
SELECT arrived_at, value FROM flagged WHERE NOT blocked
"""

# Each batch of visit lines keyed by name (day and key fields, error flag).
BATCH_TRANSFORM = "WITH " + KEYED_CTE + """
SELECT arrived_at, value, day, key, error FROM keyed
"""
