"""Cleaning web access logs: structure lines, quarantine bad ones, keep item views.

An access-log line is tab-separated: IP, ``yyyy-MM-dd HH:mm:ss`` time,
``METHOD url PROTOCOL`` request, status and referrer.  Parsing never fails a
batch: a malformed line gets ``error`` set to the first rule it breaks, in
the order ``fields``, ``request``, ``time``, ``status``, ``id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import (
    decode_line,
    fields,
    item_id,
    parse_log_time,
    referrer_host,
    request_url,
    strict_int,
    utc_date,
)
from eventloom.functions.logs import ITEM_PREFIX
from eventloom.operators.common import settled
from eventloom.sources.tables import MESSAGE_KEY, distinct_messages

ACCESS_ERRORS = ("fields", "request", "time", "status", "id")


def parse_access(messages: DataFrame, prefix: str = ITEM_PREFIX, keep: Sequence[str] = ()) -> DataFrame:
    """Structure access-log messages, one output row per input row.

    Input: message rows (``topic, kafka_partition, msg_offset, kafka_ts,
    msg_value``).  Output adds ``line, ip, ts, day, url, item_id, status,
    referrer, error``.  Parsed fields are NULL on rows with an error.  Columns in ``keep`` are passed on.
    Works on batch and streaming DataFrames.
    """
    parts = messages.withColumn("line", decode_line(F.col("msg_value"))).withColumn(
        "_f", fields(F.col("line"), "\t")
    )
    raw = parts.withColumns(
        {
            "_n": F.size("_f"),
            "_ip": F.get("_f", 0),
            "_url": request_url(F.get("_f", 2)),
            "_ts": parse_log_time(F.get("_f", 1)),
            "_status": strict_int(F.get("_f", 3)),
            "_referrer": F.get("_f", 4),
        }
    ).withColumn("_item", item_id(F.col("_url"), prefix))
    error = (
        F.when(F.col("_n") < 5, F.lit("fields"))
        .when(F.col("_url").isNull(), F.lit("request"))
        .when(F.col("_ts").isNull(), F.lit("time"))
        .when(F.col("_status").isNull(), F.lit("status"))
        .when(F.col("_item").isNull(), F.lit("id"))
    )
    with_error = raw.withColumn("error", error)
    ok = F.col("error").isNull()
    return settled(
        with_error,
        [*MESSAGE_KEY, "kafka_ts", *keep],
        F.col("line"),
        F.when(ok, F.col("_ip")).alias("ip"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, utc_date(F.col("_ts"))).alias("day"),
        F.when(ok, F.col("_url")).alias("url"),
        F.when(ok, F.col("_item")).alias("item_id"),
        F.when(ok, F.col("_status")).alias("status"),
        F.when(ok, F.col("_referrer")).alias("referrer"),
        F.col("error"),
    )


def access_events(messages: DataFrame, prefix: str = ITEM_PREFIX) -> DataFrame:
    """One structured row per distinct access-log message."""
    return parse_access(distinct_messages(messages), prefix)


def access_rejects(events: DataFrame) -> DataFrame:
    """Rows of ``parse_access`` output that carry an error, with their line."""
    return events.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "kafka_ts", "line", "error")


def is_valid_click() -> F.Column:
    """Predicate for a successful item view: parsed, item id not 0, status 200."""
    return F.col("error").isNull() & (F.col("item_id") != 0) & (F.col("status") == 200)


def valid_clicks(events: DataFrame) -> DataFrame:
    """Successful item views among parsed access events."""
    return events.where(is_valid_click()).select(
        *MESSAGE_KEY, "kafka_ts", "ip", "ts", "day", "item_id", "status", "referrer"
    )


def with_host(clicks: DataFrame) -> DataFrame:
    """Add the referring ``host`` (NULL when the referrer names none)."""
    return clicks.withColumn("host", referrer_host(F.col("referrer")))


def referred(clicks: DataFrame) -> DataFrame:
    """Keep clicks that have a referring host."""
    return clicks.where(F.col("host").isNotNull())


def distinct_clicks(events: DataFrame, *columns: str, referred_only: bool = False) -> DataFrame:
    """Valid clicks projected to ``columns`` with one row per distinct message.

    The narrow projection happens before deduplication, so the shuffle that
    removes re-delivered copies carries only the message key and ``columns``.
    Copies are identical rows, so filtering before deduplicating is exact.
    """
    clicks = events.where(is_valid_click())
    if referred_only or "host" in columns:
        clicks = referred(with_host(clicks))
    return distinct_messages(clicks.select(*MESSAGE_KEY, *columns))
