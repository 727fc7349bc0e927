"""Reference SQL (DuckDB dialect) for the click jobs in :mod:`streamtally.plans.clicks`.

Each constant states, independently of the Spark code, what one job returns
over the landed tables registered as views under their own names.  The tests
run both and compare.  The shared prefix parses every access-log record once,
following the same rules: tab fields with trailing empty fields dropped, a
strict ``yyyy-MM-dd HH:mm:ss`` time, a signed-integer status, the course id
cut from the third path element, and the host taken by slash position.
"""

# Split a string on a one-character separator the way the jobs do: leading and
# inner empty pieces kept, trailing ones dropped, '' -> [''], separators only -> [].
_SPLIT = (
    "CASE WHEN {s} IS NULL THEN NULL WHEN {s} = '' THEN [''] "
    "WHEN rtrim({s}, {sep}) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({s}, {sep}), {sep}) END"
)


def _split(s: str, sep: str) -> str:
    return _SPLIT.format(s=s, sep=sep)


PARSED_RECORDS_CTE = f"""
rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM log_messages WHERE topic IN ('weblog', 'weblog_backfill')
),
l AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS line FROM rec
),
f AS (
  SELECT *, {_split('line', 'chr(9)')} AS fields FROM l
),
g AS (
  SELECT *, len(fields) AS n_fields, fields[1] AS ip_text, fields[2] AS time_text,
         fields[3] AS request, fields[4] AS status_text, fields[5] AS referer_text
  FROM f
),
h AS (
  SELECT *, ({_split('request', "' '")})[2] AS path FROM g
),
i AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND CAST(substr(time_text, 18, 2) AS INTEGER) < 60
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
    ({_split('path', "'/'")})[3] AS seg,
    CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+')
         THEN TRY_CAST(status_text AS INTEGER) END AS status_raw
  FROM h
),
j AS (
  SELECT *,
    CASE WHEN path IS NULL THEN NULL
         WHEN NOT starts_with(path, '/class') THEN 0
         WHEN regexp_full_match(seg, '[+-]?[0-9]+[.][^.]*')
         THEN TRY_CAST(regexp_extract(seg, '^([+-]?[0-9]+)[.]', 1) AS INTEGER) END AS course_raw
  FROM i
),
k AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'null_value'
         WHEN n_fields < 5 THEN 'too_few_fields'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN path IS NULL THEN 'no_path'
         WHEN course_raw IS NULL THEN 'bad_course_id'
         WHEN status_raw IS NULL THEN 'bad_status' END AS error
  FROM j
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", line, error,
    CASE WHEN error IS NULL THEN ip_text END AS ip,
    CASE WHEN error IS NULL THEN strftime(ts, '%Y%m%d%H%M%S') END AS time,
    CASE WHEN error IS NULL THEN course_raw END AS course_id,
    CASE WHEN error IS NULL THEN status_raw END AS status_code,
    CASE WHEN error IS NULL THEN referer_text END AS referer,
    CASE WHEN error IS NULL THEN epoch_ms(ts) END AS millis
  FROM k
),
clicks AS (
  SELECT *, substr(time, 1, 8) AS day,
    CASE WHEN len({_split("replace(referer, '//', '/')", "'/'")}) > 2
         THEN ({_split("replace(referer, '//', '/')", "'/'")})[2] ELSE '' END AS host
  FROM parsed WHERE error IS NULL AND course_id <> 0
)
"""

_WITH = "WITH " + PARSED_RECORDS_CTE

SPLIT_FIELDS = _WITH + """
SELECT topic, "partition", "offset", fields, CAST(n_fields AS INTEGER) AS n_fields FROM g
"""

REQUEST_PATH = _WITH + """
SELECT topic, "partition", "offset", path FROM h
"""

COURSE_ID_PARSE = _WITH + """
SELECT topic, "partition", "offset", course_raw AS course_id FROM j
"""

STATUS_CODE_PARSE = _WITH + """
SELECT topic, "partition", "offset", status_raw AS status_code FROM i
"""

EPOCH_MILLIS = _WITH + """
SELECT topic, "partition", "offset", epoch_ms(ts) AS millis FROM i
"""

COMPACT_TIME = _WITH + """
SELECT topic, "partition", "offset", strftime(ts, '%Y%m%d%H%M%S') AS compact FROM i
"""

DAY_KEY = _WITH + """
SELECT topic, "partition", "offset", strftime(ts, '%Y%m%d') AS day FROM i
"""

REFERER_HOST = _WITH + f"""
SELECT topic, "partition", "offset",
  CASE WHEN referer_text IS NULL THEN NULL
       WHEN len({_split("replace(referer_text, '//', '/')", "'/'")}) > 2
       THEN ({_split("replace(referer_text, '//', '/')", "'/'")})[2] ELSE '' END AS host
FROM g
"""

CLEAN_CLICK_LOG = _WITH + """
SELECT topic, "partition", "offset", ip, time, course_id, status_code, referer, error FROM parsed
"""

MALFORMED_LOG_QUARANTINE = _WITH + """
SELECT topic, "partition", "offset", line, error AS reason FROM parsed WHERE error IS NOT NULL
"""

FILTER_COURSE_CLICKS = _WITH + """
SELECT topic, "partition", "offset", ip, time, course_id, status_code, referer FROM clicks
"""

FILTER_SEARCH_REFERRALS = _WITH + """
SELECT topic, "partition", "offset", host, course_id, time FROM clicks WHERE host <> ''
"""

DAILY_COURSE_CLICKS = _WITH + """
SELECT day, course_id, day || '_' || CAST(course_id AS VARCHAR) AS row_key,
       CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY day, course_id
"""

DAILY_SEARCH_CLICKS = _WITH + """
SELECT day, host, course_id, day || '_' || host || '_' || CAST(course_id AS VARCHAR) AS row_key,
       CAST(count(*) AS BIGINT) AS clicks
FROM clicks WHERE host <> '' GROUP BY day, host, course_id
"""

SEARCH_HOST_DAILY_CLICKS = _WITH + """
SELECT day, host, CAST(count(*) AS BIGINT) AS clicks
FROM clicks WHERE host <> '' GROUP BY day, host
"""

COUNTER_ROW_KEYS = _WITH + """
SELECT topic, "partition", "offset", day || '_' || CAST(course_id AS VARCHAR) AS course_key,
       CASE WHEN host <> '' THEN day || '_' || host || '_' || CAST(course_id AS VARCHAR) END AS search_key
FROM clicks
"""

CLICK_OUTCOME_COUNTS = _WITH + """
SELECT topic, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE error IS NULL AND course_id <> 0) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE error IS NULL AND course_id = 0) AS BIGINT) AS not_course,
  CAST(count(*) FILTER (WHERE error IS NOT NULL) AS BIGINT) AS rejected
FROM parsed GROUP BY topic
"""

LATE_CLICK_COUNTS = _WITH + """
SELECT day, CAST(count(*) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) > CAST(strptime(day, '%Y%m%d') AS DATE)) AS BIGINT) AS late_clicks,
  CAST(max(floor((epoch_us("timestamp") - millis * 1000) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM clicks GROUP BY day
"""

COURSE_CLICKS_PER_MINUTE = _WITH + """
SELECT make_timestamp(CAST(floor(millis / 60000.0) * 60000000 AS BIGINT)) AS minute_start,
       course_id, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY 1, 2
"""

# Each click falls in the three 30-second windows that start at the
# 10-second marks in (t - 30 s, t].
SLIDING_COURSE_CLICKS = _WITH + """
, w AS (
  SELECT course_id, (floor(millis / 10000.0) - o) * 10 AS start_s
  FROM clicks, (VALUES (0), (1), (2)) AS offsets(o)
)
SELECT make_timestamp(CAST(start_s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((start_s + 30) * 1000000 AS BIGINT)) AS window_end,
       course_id, CAST(count(*) AS BIGINT) AS clicks
FROM w GROUP BY start_s, course_id
"""

# Exact distinct counts; the estimate must lie close to these.
APPROX_DAILY_COURSE_VISITORS = _WITH + """
SELECT day, course_id, CAST(count(DISTINCT ip) AS BIGINT) AS visitors
FROM clicks GROUP BY day, course_id
"""

QUARANTINE_REASON_DAILY = _WITH + """
SELECT strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS day, topic, error AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM parsed WHERE error IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_COURSES_PER_DAY = _WITH + """
SELECT day, CAST(rank AS INTEGER) AS rank, course_id, clicks FROM (
  SELECT day, course_id, clicks,
         row_number() OVER (PARTITION BY day ORDER BY clicks DESC, course_id) AS rank
  FROM (SELECT day, course_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY 1, 2)
) WHERE rank <= 10
"""

REFERRAL_SHARE_BY_HOST = _WITH + """
SELECT day, course_id, host, CAST(n AS BIGINT) AS clicks, n / sum(n) OVER (PARTITION BY day, course_id) AS share
FROM (SELECT day, course_id, host, count(*) AS n FROM clicks GROUP BY 1, 2, 3)
QUALIFY host <> ''
"""

COURSE_STATUS_DAILY = _WITH + """
SELECT day, course_id, status_code, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY day, course_id, status_code
"""

SEARCH_PHRASE_CLICKS = _WITH + """
, named AS (
  SELECT course_id, list_filter(string_split(substr(referer, strpos(referer, '?') + 1), '&'),
    lambda p: string_split(p, '=')[1] IN ('q', 'query', 'wd'))[1] AS parameter
  FROM clicks WHERE host <> '' AND contains(referer, '?')
),
phrased AS (
  SELECT course_id, regexp_replace(CASE WHEN contains(parameter, '=')
    THEN substr(parameter, strpos(parameter, '=') + 1) ELSE '' END,
    '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS phrase
  FROM named
)
SELECT course_id, phrase, count(*) AS clicks FROM phrased WHERE phrase <> '' GROUP BY 1, 2
"""
