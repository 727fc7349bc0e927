"""Reference SQL (DuckDB dialect) for :mod:`streamtally.plans.sessions`."""

from streamtally.plans.clicks_sql import PARSED_RECORDS_CTE

_SESSIONS = "WITH " + PARSED_RECORDS_CTE + """,
paused AS (
  SELECT *, millis - lag(millis) OVER client AS pause FROM parsed WHERE error IS NULL
  WINDOW client AS (PARTITION BY ip ORDER BY millis, topic, "partition", "offset")
),
numbered AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000) OVER client AS session
  FROM paused
  WINDOW client AS (PARTITION BY ip ORDER BY millis, topic, "partition", "offset")
)
"""

CLICK_SESSIONS = _SESSIONS + """,
hosted AS (
  SELECT n.*, CASE WHEN len(s.parts) > 2 THEN s.parts[2] ELSE '' END AS host
  FROM numbered n, LATERAL (
    SELECT string_split(rtrim(replace(n.referer, '//', '/'), '/'), '/') AS parts
  ) s
)
SELECT ip, make_timestamp(min(millis) * 1000) AS session_start, make_timestamp(max(millis) * 1000) AS session_end,
  count(*) AS requests, count(*) FILTER (course_id <> 0) AS clicks,
  count(DISTINCT course_id) FILTER (course_id <> 0) AS courses,
  first(host ORDER BY millis, topic, "partition", "offset") AS entry_host
FROM hosted GROUP BY ip, session
"""

RELATED_COURSES = _SESSIONS + """,
held AS (SELECT DISTINCT ip, session, course_id FROM numbered WHERE course_id <> 0),
sizes AS (SELECT course_id, count(*) AS n FROM held GROUP BY course_id),
pairs AS (
  SELECT a.course_id, b.course_id AS related_course_id, count(*) AS shared_sessions
  FROM held a JOIN held b ON a.ip = b.ip AND a.session = b.session AND a.course_id <> b.course_id
  GROUP BY 1, 2
),
scored AS (
  SELECT p.*, p.shared_sessions / (x.n + y.n - p.shared_sessions) AS similarity
  FROM pairs p JOIN sizes x ON x.course_id = p.course_id JOIN sizes y ON y.course_id = p.related_course_id
)
SELECT course_id, CAST(row_number() OVER best AS INTEGER) AS rank, related_course_id, shared_sessions, similarity
FROM scored
WINDOW best AS (PARTITION BY course_id ORDER BY similarity DESC, shared_sessions DESC, related_course_id)
QUALIFY rank <= 10
"""

CLIENT_RETENTION = f"""
WITH {PARSED_RECORDS_CTE},
days AS (SELECT DISTINCT ip, strptime(substr(time, 1, 8), '%Y%m%d')::DATE AS day FROM parsed WHERE error IS NULL),
first_days AS (SELECT ip, min(day) AS cohort FROM days GROUP BY ip),
cohorts AS (SELECT cohort, count(*) AS size FROM first_days GROUP BY cohort)
SELECT strftime(cohort, '%Y%m%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS days_later,
       count(*) AS clients, any_value(size) AS cohort_clients, count(*) / any_value(size) AS share
FROM days JOIN first_days USING (ip) JOIN cohorts USING (cohort)
GROUP BY cohort, day
"""
