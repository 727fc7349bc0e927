"""Column expressions.  All of them run inside the JVM (no Python UDFs)."""

from streamtally.functions.text import (
    split_keep_leading,
    strip_controls,
    utf8_text,
    word_tokens,
)
from streamtally.functions.logline import (
    compact_time,
    counter_key,
    course_id,
    day_key,
    epoch_millis,
    log_fields,
    log_time_ntz,
    referer_host,
    request_path,
    status_code,
)

__all__ = [
    "split_keep_leading",
    "strip_controls",
    "utf8_text",
    "word_tokens",
    "compact_time",
    "counter_key",
    "course_id",
    "day_key",
    "epoch_millis",
    "log_fields",
    "log_time_ntz",
    "referer_host",
    "request_path",
    "status_code",
]
