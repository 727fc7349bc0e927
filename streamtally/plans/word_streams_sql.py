"""Reference SQL (DuckDB dialect) for :mod:`streamtally.plans.word_streams`.

Batches are epoch-aligned 5-second intervals of arrival time; tokens follow
the splitting rule of the jobs.
"""

from streamtally.plans.clicks_sql import _split


def _tokens(origin_prefix: str) -> str:
    return f"""
lines AS (
  SELECT arrived_at, {_split('value', "' '")} AS toks FROM text_lines
  WHERE starts_with(origin, '{origin_prefix}')
),
tokens AS (SELECT arrived_at, unnest(toks) AS word FROM lines),
counts AS (
  SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 5000000.0) * 5000000 AS BIGINT)) AS batch_start,
         word, CAST(count(*) AS BIGINT) AS total
  FROM tokens GROUP BY 1, 2
)
"""


SOCKET_WORD_COUNT = "WITH " + _tokens("socket:") + "SELECT batch_start, word, total FROM counts"

FILE_WORD_COUNT = "WITH " + _tokens("file:") + "SELECT batch_start, word, total FROM counts"

SQL_WORD_COUNT = SOCKET_WORD_COUNT

TOP_WORDS_PER_BATCH = "WITH " + _tokens("socket:") + """
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, total FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, word) AS rank FROM counts
) WHERE rank <= 10
"""

JDBC_WORD_COUNT = "WITH " + _tokens("socket:") + "SELECT word, total AS wordcount FROM counts"

STATEFUL_WORD_COUNT = "WITH " + _tokens("socket:") + """
SELECT word, CAST(count(*) AS BIGINT) AS total FROM tokens GROUP BY word
"""

_WINDOWS = "WITH " + _tokens("socket:") + """,
w AS (
  SELECT (floor(epoch_us(arrived_at) / 10000000.0) - o) * 10 AS start_s, word
  FROM tokens, (VALUES (0), (1), (2)) AS offsets(o)
),
wc AS (
  SELECT make_timestamp(CAST(start_s * 1000000 AS BIGINT)) AS window_start,
         make_timestamp(CAST((start_s + 30) * 1000000 AS BIGINT)) AS window_end,
         word, CAST(count(*) AS BIGINT) AS total
  FROM w GROUP BY start_s, word
)
"""

WINDOW_WORD_COUNT = _WINDOWS + "SELECT window_start, window_end, word, total FROM wc"

TOP_WINDOW_WORDS = _WINDOWS + """
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, total FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, word) AS rank FROM wc
) WHERE rank <= 5
"""

# The previews keep each batch's most frequent words, ties broken by word.
BATCH_PREVIEW = "WITH " + _tokens("socket:") + """
SELECT batch_start, word, total FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, word) AS rank FROM counts
) WHERE rank <= 10
"""

BATCH_TABLE_PREVIEW = "WITH " + _tokens("socket:") + """
SELECT batch_start, word, total FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, word) AS rank FROM counts
) WHERE rank <= 20
"""
