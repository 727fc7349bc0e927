"""Reference SQL (DuckDB dialect) for the text jobs in :mod:`streamtally.plans.text`."""

from streamtally.plans.clicks_sql import _split

TOKENS_CTE = f"""
lines AS (SELECT arrived_at, origin, value, {_split('value', "' '")} AS toks FROM text_lines),
tokens AS (
  SELECT arrived_at, origin, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos
  FROM lines
)
"""

EXPLODE_WORDS = "WITH " + TOKENS_CTE + """
SELECT arrived_at, origin, CAST(pos AS INTEGER) AS pos, word FROM tokens
"""

TUMBLING_WORD_COUNT = "WITH " + TOKENS_CTE + """
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 60000000.0) * 60000000 AS BIGINT)) AS window_start,
       word, CAST(count(*) AS BIGINT) AS total
FROM tokens GROUP BY 1, 2
"""
