"""Batch and streaming sources that deliver the raw log and message tables."""
from eventloom.sources.tables import (
    MESSAGE_COLUMNS,
    MESSAGE_KEY,
    distinct_messages,
    read_messages,
    read_table,
    table_path,
)

__all__ = [
    "MESSAGE_COLUMNS",
    "MESSAGE_KEY",
    "distinct_messages",
    "read_messages",
    "read_table",
    "table_path",
]
