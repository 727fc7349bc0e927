"""Fields of a web access-log line, as native column expressions.

A line is ``ip TAB time TAB "METHOD path PROTOCOL" TAB status TAB referer``;
fields after the fifth (a user agent, say) are ignored.  Every parser here is
strict and total: malformed input gives NULL instead of raising, so one bad
line never fails a batch.  The zone of the log time is taken to be UTC and
all arithmetic on it is zone-free, so results do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.text import split_keep_leading, strip_controls

# Exact shape of the log time: yyyy-MM-dd HH:mm:ss, nothing before or after.
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A signed decimal integer in ASCII digits (leading zeros allowed).
SIGNED_INT_SHAPE = r"^[+-]?[0-9]+\z"
# A path segment cut at its last dot: the part before it must be an integer.
COURSE_SEGMENT = r"^([+-]?[0-9]+)\.[^.]*\z"
# A query parameter that holds what was searched for.
PHRASE_PARAMETER = r"^(q|query|wd)(=|\z)"
# Paths of class pages start with this prefix (no closing slash required).
CLASS_PREFIX = "/class"

_MILLIS_PER_DAY = 86_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def log_fields(line: Column | str) -> Column:
    """Tab-separated fields of a line (trailing empty fields dropped)."""
    return split_keep_leading(line, "\t")


def request_path(request: Column | str) -> Column:
    """Second space-separated token of the request field, NULL if absent."""
    return F.get(split_keep_leading(request, " "), 1)


def course_id(path: Column | str) -> Column:
    """Course id of a request path.

    0 when the path does not start with ``/class``; otherwise the third
    ``/``-separated element cut before its last dot, which must be a signed
    integer fitting INT.  NULL when that fails or the path is NULL.
    """
    p = _c(path)
    segment = F.get(split_keep_leading(p, "/"), 2)
    parsed = F.regexp_extract(segment, COURSE_SEGMENT, 1).try_cast("int")
    return F.when(~p.startswith(CLASS_PREFIX), F.lit(0)).otherwise(parsed)


def status_code(text: Column | str) -> Column:
    """Strict integer conversion: sign and ASCII digits only, must fit INT."""
    t = _c(text)
    return F.when(t.rlike(SIGNED_INT_SHAPE), t.try_cast("int"))


def log_time_ntz(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly into a TIMESTAMP_NTZ.

    Unpadded fields, impossible dates (31 June), second 60, a ``T`` or
    ``Z`` or any extra text give NULL.
    """
    t = _c(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    second = part(18, 2)
    valid_shape = t.rlike(LOG_TIME_SHAPE) & (second < F.lit(60))
    return F.when(
        valid_shape,
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second
        ),
    )


def ntz_epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP_NTZ read as UTC.

    Pure arithmetic on the wall-clock fields, independent of the session
    time zone; NULL stays NULL.
    """
    t = _c(ts)
    seconds_of_day = (
        F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60 + F.second(t).cast("bigint")
    )
    return F.unix_date(t.cast("date")).cast("bigint") * _MILLIS_PER_DAY + seconds_of_day * 1000


def ntz_compact(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ as ``yyyyMMddHHmmss`` (no zone shift)."""
    return F.translate(_c(ts).cast("string"), "- :", "")


def epoch_millis(text: Column | str) -> Column:
    """Milliseconds since the epoch of the log time read as UTC (BIGINT)."""
    return ntz_epoch_millis(log_time_ntz(text))


def compact_time(text: Column | str) -> Column:
    """The log time as ``yyyyMMddHHmmss`` (seconds kept), NULL if invalid."""
    return ntz_compact(log_time_ntz(text))


def day_key(compact: Column | str) -> Column:
    """``yyyyMMdd`` day of a compact time."""
    return F.substring(_c(compact), 1, 8)


def referer_host(referer: Column | str) -> Column:
    """Referring host by slash position.

    ``//`` is collapsed to ``/`` (non-overlapping, left to right), the result
    is split on ``/``; the host is the second element when there are more
    than two, else ``''``.  Case, user name and port are kept; NULL stays NULL.
    """
    r = _c(referer)
    parts = split_keep_leading(F.replace(r, F.lit("//"), F.lit("/")), "/")
    # Elements from the second on, but only when there are more than two.
    tail = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    return F.when(r.isNotNull(), F.coalesce(F.get(tail, 0), F.lit("")))


def search_phrase(referer: Column | str) -> Column:
    """What was searched for, as written in the referer's address.

    The value of the first parameter named ``q``, ``query`` or ``wd`` after the
    first ``?``, without controls and spaces at its ends and not decoded.  NULL
    without such a parameter.
    """
    r = _c(referer)
    asked = F.position(F.lit("?"), r)
    parameters = F.split(F.when(asked > 0, F.substring(r, asked + 1, F.length(r))), "&", -1)
    named = F.get(F.filter(parameters, lambda p: p.rlike(PHRASE_PARAMETER)), 0)
    return strip_controls(F.regexp_replace(named, "^[^=]*=?", ""))


def counter_key(*parts: Column | str) -> Column:
    """Counter row key: the parts joined by ``_`` without padding or escaping.

    Integers are rendered in plain decimal with a leading minus if negative.
    NULL if any part is NULL.
    """
    return F.concat(*_interleave([_c(p).cast("string") for p in parts]))


def _interleave(cols: list[Column]) -> list[Column]:
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit("_"))
        out.append(c)
    return out
