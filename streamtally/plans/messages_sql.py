"""Reference SQL (DuckDB dialect) for :mod:`streamtally.plans.messages`."""

MESSAGE_COUNT_PER_MINUTE = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_messages),
b AS (
  SELECT CAST(floor(epoch(min("timestamp")) / 60) * 60 AS BIGINT) AS lo,
         CAST(floor(epoch(max("timestamp")) / 60) * 60 AS BIGINT) AS hi FROM r
),
minutes AS (SELECT unnest(range(lo, hi + 60, 60)) AS m FROM b),
topics AS (SELECT * FROM (VALUES ('weblog'), ('weblog_backfill'), ('chat')) AS t(topic)),
c AS (
  SELECT topic, CAST(floor(epoch("timestamp") / 60) * 60 AS BIGINT) AS m, count(*) AS n
  FROM r GROUP BY 1, 2
)
SELECT t.topic, make_timestamp(minutes.m * 1000000) AS minute_start,
       CAST(coalesce(c.n, 0) AS BIGINT) AS messages
FROM topics t CROSS JOIN minutes LEFT JOIN c ON c.topic = t.topic AND c.m = minutes.m
"""

TOPIC_MESSAGE_COUNT = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_messages
  WHERE topic IN ('weblog', 'weblog_backfill', 'chat')
),
b AS (
  SELECT CAST(floor(epoch(min("timestamp")) / 5) * 5 AS BIGINT) AS lo,
         CAST(floor(epoch(max("timestamp")) / 5) * 5 AS BIGINT) AS hi FROM r
),
s AS (SELECT unnest(range(lo, hi + 5, 5)) AS m FROM b),
c AS (SELECT CAST(floor(epoch("timestamp") / 5) * 5 AS BIGINT) AS m, count(*) AS n FROM r GROUP BY 1)
SELECT make_timestamp(s.m * 1000000) AS batch_start, CAST(coalesce(c.n, 0) AS BIGINT) AS messages
FROM s LEFT JOIN c USING (m)
"""

# Every broker record once, all columns unchanged.
DEDUP_MESSAGE_RECORDS = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestampType FROM log_messages
"""

MESSAGE_GAP_AUDIT = """
WITH copies AS (
  SELECT topic, "partition", "offset" AS o, count(*) AS n FROM log_messages GROUP BY 1, 2, 3
),
islands AS (
  SELECT *, o - row_number() OVER (PARTITION BY topic, "partition" ORDER BY o) AS island FROM copies
),
runs AS (
  SELECT topic, "partition", min(o) AS first_offset, max(o) AS last_offset, count(*) AS records,
         CAST(sum(n - 1) AS BIGINT) AS redelivered
  FROM islands GROUP BY topic, "partition", island
)
SELECT *, coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0)
  AS missing_before
FROM runs
"""
