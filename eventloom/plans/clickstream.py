"""Batch jobs over the web access-log topic table ``access_messages``.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is computed until the caller acts on it.  Counts use
distinct messages: re-delivered copies of one (topic, partition, offset)
count once, while producer retries under a new offset count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import floor_to
from eventloom.operators import access as acc
from eventloom.operators import clicks as clk
from eventloom.operators import visitors as vis
from eventloom.sources.tables import MESSAGE_KEY, read_messages
from eventloom.streaming.storage import run_dir, write_table

ACCESS_TABLE = "access_messages"


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return acc.parse_access(read_messages(spark, root, ACCESS_TABLE))


def access_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct access-log message as typed fields, malformed ones marked."""
    return acc.access_events(read_messages(spark, root, ACCESS_TABLE))


def access_rejects(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Quarantine access-log messages that cannot be parsed, with the reason.

    The rejects are written to their own table at ``path`` (default: a fresh
    folder in the shared checkpoint folder) and returned as stored.
    """
    rejects = acc.distinct_messages(acc.access_rejects(_parsed(spark, root))).select(
        "topic", "kafka_partition", "msg_offset", "kafka_ts", "line", "error"
    )
    return write_table(rejects, path or run_dir(spark, "access_rejects"))


def valid_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Successful item views: parsed, item id not 0 and status exactly 200."""
    return acc.distinct_clicks(_parsed(spark, root), "ip", "ts", "day", "item_id", "status", "referrer")


def referred_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks attributed to the referring host, only those that have one."""
    return acc.distinct_clicks(_parsed(spark, root), "ts", "day", "item_id", "host")


def daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per event day and item."""
    return clk.daily_clicks(acc.distinct_clicks(_parsed(spark, root), "day", "item_id"))


def daily_referrer_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Referred clicks per event day, referring host and item."""
    return clk.daily_referrer_clicks(acc.distinct_clicks(_parsed(spark, root), "day", "host", "item_id"))


def daily_referrer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Referred clicks and distinct items per event day and referring host."""
    return clk.daily_referrer_totals(acc.distinct_clicks(_parsed(spark, root), "day", "host", "item_id"))


def click_trend(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per item in tumbling 30-minute event-time windows, with export key."""
    clicks = acc.distinct_clicks(_parsed(spark, root), "ts", "day", "item_id")
    return clk.with_trend_key(clk.click_trend(clicks))


def arrival_click_trend(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per item in tumbling 30-minute windows of arrival time."""
    clicks = acc.distinct_clicks(_parsed(spark, root), "kafka_ts", "day", "item_id")
    return clk.click_trend(clicks, time_col="kafka_ts")


def intraday_click_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clicks so far today per item at the end of each hour that had clicks."""
    return clk.intraday_click_totals(acc.distinct_clicks(_parsed(spark, root), "ts", "day", "item_id"))


def click_count_increments(spark: SparkSession, root: str, batch_seconds: int = 60) -> DataFrame:
    """Per-batch increments of the three click counters, one batch per minute of arrival.

    A message belongs to the batch of its first arrival; re-delivered copies
    share their arrival time, so deduplicating by message is enough.
    """
    clicks = acc.distinct_clicks(_parsed(spark, root), "kafka_ts", "ts", "day", "item_id", "referrer")
    clicks = acc.with_host(clicks)
    per_batch = clicks.withColumn("batch_start", floor_to(F.col("kafka_ts"), batch_seconds))
    return clk.click_counter_rows(per_batch, "batch_start").withColumnRenamed("click_count", "amount")


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every client's requests grouped into visits that end after 30 idle minutes."""
    events = _parsed(spark, root).where(F.col("error").isNull())
    viewed = F.when(acc.is_valid_click(), F.col("item_id")).alias("item_id")
    return vis.visits(acc.distinct_messages(events.select(*MESSAGE_KEY, "ip", "ts", viewed)))


def item_audience(spark: SparkSession, root: str) -> DataFrame:
    """Unique visitors per event day and item, and how many of them came to the item for the first time."""
    return vis.item_audience(acc.valid_clicks(_parsed(spark, root)))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Search phrases that brought visitors to items, per event day."""
    return vis.search_terms(acc.distinct_clicks(_parsed(spark, root), "day", "item_id", "referrer", referred_only=True))


def _requests(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Well-formed requests, one row per message."""
    events = _parsed(spark, root).where(F.col("error").isNull())
    return acc.distinct_messages(events.select(*MESSAGE_KEY, *columns))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors come back, and after how many days, by the day of their first visit."""
    return vis.visitor_retention(_parsed(spark, root).where(F.col("error").isNull()))


def request_bursts(spark: SparkSession, root: str, span_seconds: int = 60) -> DataFrame:
    """Every client's requests and its busiest minute."""
    return vis.request_bursts(_requests(spark, root, "ip", "ts"), span_seconds)


def failing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that answer with an error, how many clients hit them, and the site that sends most of them there."""
    # No URL starts with a space: no item id is looked for, so pages with a malformed one count too.
    events = acc.parse_access(read_messages(spark, root, ACCESS_TABLE), prefix=" ")
    failed = events.where(F.col("error").isNull() & (F.col("status") >= 400))
    messages = acc.distinct_messages(failed.select(*MESSAGE_KEY, "url", "status", "ip", "ts", "referrer"))
    return vis.failing_pages(acc.with_host(messages))
