"""Readers for landed tables and live streams."""

from streamtally.sources.tables import (
    AGENT_EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_KEY,
    TEXT_LINE_SCHEMA,
    VISIT_LINE_SCHEMA,
    WEBLOG_TOPICS,
    read_messages,
    read_table,
    table_glob,
    table_path,
)
from streamtally.sources.streams import (
    kafka_message_stream,
    landed_stream,
    message_stream,
    socket_line_stream,
    text_dir_stream,
)

__all__ = [
    "AGENT_EVENT_SCHEMA",
    "MESSAGE_SCHEMA",
    "RECORD_KEY",
    "TEXT_LINE_SCHEMA",
    "VISIT_LINE_SCHEMA",
    "WEBLOG_TOPICS",
    "read_messages",
    "read_table",
    "table_glob",
    "table_path",
    "kafka_message_stream",
    "landed_stream",
    "message_stream",
    "socket_line_stream",
    "text_dir_stream",
]
