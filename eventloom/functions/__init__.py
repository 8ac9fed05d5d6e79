"""Column expressions shared by the operators: text decoding, log fields and UTC time."""

from eventloom.functions.logs import item_id, referrer_host, request_url, song_id
from eventloom.functions.text import decode_line, decode_utf8, fields, strict_int, trim_controls, words
from eventloom.functions.time import (
    day_label,
    floor_to,
    minute_label,
    parse_day_label,
    parse_log_time,
    utc_date,
    utc_hour,
    utc_instant,
)

__all__ = [
    "day_label",
    "decode_line",
    "decode_utf8",
    "fields",
    "floor_to",
    "item_id",
    "minute_label",
    "parse_day_label",
    "parse_log_time",
    "referrer_host",
    "request_url",
    "song_id",
    "strict_int",
    "trim_controls",
    "utc_date",
    "utc_hour",
    "utc_instant",
    "words",
]
