"""Reference SQL (DuckDB dialect) for :mod:`streamtally.plans.cells`."""

CELL_UPSERT_CURRENT = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cell_writes GROUP BY row_key, family, qualifier
"""

COUNTER_CELL_IMPORT = """
WITH cells AS (
  SELECT row_key, arg_max(value, version) AS value FROM cell_writes
  WHERE family = 'info' AND qualifier = 'click_count' GROUP BY row_key
),
counts AS (
  SELECT CASE WHEN regexp_full_match(row_key, '[0-9]{8}_-?[0-9]+') THEN 'course'
              WHEN regexp_full_match(row_key, '[0-9]{8}_.+_-?[0-9]+', 's') THEN 'search' END AS counter,
    row_key, TRY_CAST(value AS BIGINT) AS n
  FROM cells WHERE regexp_full_match(value, '[0-9]+')
),
stored AS (
  SELECT 'course' AS counter, row_key, click_count FROM course_counts
  UNION ALL SELECT 'search', row_key, click_count FROM referral_counts
)
SELECT counter, row_key, CAST(coalesce(c.n, s.click_count) AS BIGINT) AS click_count
FROM stored s FULL JOIN (SELECT * FROM counts WHERE counter IS NOT NULL AND n IS NOT NULL) c USING (counter, row_key)
"""
