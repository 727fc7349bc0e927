"""Reference SQL (DuckDB dialect) for :mod:`streamtally.plans.counters`."""

from streamtally.plans.clicks_sql import PARSED_RECORDS_CTE

_DAILY = "WITH " + PARSED_RECORDS_CTE + """,
course AS (
  SELECT day || '_' || CAST(course_id AS VARCHAR) AS row_key, count(*) AS clicks
  FROM clicks GROUP BY 1
),
search AS (
  SELECT day || '_' || host || '_' || CAST(course_id AS VARCHAR) AS row_key, count(*) AS clicks
  FROM clicks WHERE host <> '' GROUP BY 1
)
"""

LOOKUP_COURSE_CLICKS = _DAILY + """
SELECT k.row_key, CAST(coalesce(s.click_count, 0) AS BIGINT) AS click_count
FROM course k LEFT JOIN course_counts s USING (row_key)
"""

LOOKUP_SEARCH_CLICKS = _DAILY + """
SELECT k.row_key, CAST(coalesce(s.click_count, 0) AS BIGINT) AS click_count
FROM search k LEFT JOIN referral_counts s USING (row_key)
"""

COURSE_COUNTER_MERGE = _DAILY + """
SELECT row_key, CAST(sum(n) AS BIGINT) AS click_count FROM (
  SELECT row_key, click_count AS n FROM course_counts
  UNION ALL SELECT row_key, clicks FROM course
) GROUP BY row_key
"""

SEARCH_COUNTER_MERGE = _DAILY + """
SELECT row_key, CAST(sum(n) AS BIGINT) AS click_count FROM (
  SELECT row_key, click_count AS n FROM referral_counts
  UNION ALL SELECT row_key, clicks FROM search
) GROUP BY row_key
"""

REBUILD_CLICK_COUNTERS = _DAILY + """
SELECT 'course' AS counter, row_key, CAST(clicks AS BIGINT) AS click_count FROM course
UNION ALL
SELECT 'search', row_key, CAST(clicks AS BIGINT) FROM search
"""

# The click job's final counter tables: stored totals plus all clicks.
CLICK_STATS_STREAM = _DAILY + """
SELECT 'course' AS counter, row_key, CAST(sum(n) AS BIGINT) AS click_count FROM (
  SELECT row_key, click_count AS n FROM course_counts UNION ALL SELECT row_key, clicks FROM course
) GROUP BY row_key
UNION ALL
SELECT 'search', row_key, CAST(sum(n) AS BIGINT) FROM (
  SELECT row_key, click_count AS n FROM referral_counts UNION ALL SELECT row_key, clicks FROM search
) GROUP BY row_key
"""

RUNNING_COURSE_CLICKS = "WITH " + PARSED_RECORDS_CTE + """
SELECT course_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY course_id
"""


# Increments the click job writes: clicks per broker minute and counter key.
CLICK_BATCH_DELTAS = "WITH " + PARSED_RECORDS_CTE + """,
keyed AS (
  SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 60000000.0) * 60000000 AS BIGINT)) AS batch_start,
         day || '_' || CAST(course_id AS VARCHAR) AS course_key,
         CASE WHEN host <> '' THEN day || '_' || host || '_' || CAST(course_id AS VARCHAR) END AS search_key
  FROM clicks
)
SELECT batch_start, 'course' AS counter, course_key AS row_key, CAST(count(*) AS BIGINT) AS delta
FROM keyed GROUP BY 1, 3
UNION ALL
SELECT batch_start, 'search', search_key, CAST(count(*) AS BIGINT)
FROM keyed WHERE search_key IS NOT NULL GROUP BY 1, 3
"""
