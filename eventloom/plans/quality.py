"""Ingest quality reports over the access-log and song topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import access as acc
from eventloom.operators import quality as ql
from eventloom.operators import songs as sg
from eventloom.sources.tables import MESSAGE_KEY, distinct_messages, read_messages


def access_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: access messages that were valid clicks, filtered, or rejected per reason."""
    parsed = acc.parse_access(read_messages(spark, root, "access_messages"))
    events = distinct_messages(parsed.select("topic", "kafka_partition", "msg_offset", "kafka_ts", "item_id", "status", "error"))
    return ql.outcomes_by_arrival_day(events, ql.access_outcome())


def song_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day and topic: song messages that were valid or rejected per reason."""
    parsed = sg.parse_songs(read_messages(spark, root, "song_messages"))
    events = distinct_messages(parsed.select("topic", "kafka_partition", "msg_offset", "kafka_ts", "error"))
    return ql.outcomes_by_arrival_day(events, ql.song_outcome(), "topic")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per source and event day: parsed events that arrived over ten minutes late, and the worst lag."""
    access = distinct_messages(
        acc.parse_access(read_messages(spark, root, "access_messages")).select(
            "topic", "kafka_partition", "msg_offset", "kafka_ts", "ts", "day", "error"
        )
    )
    songs = distinct_messages(
        sg.parse_songs(read_messages(spark, root, "song_messages")).select(
            "topic", "kafka_partition", "msg_offset", "kafka_ts", "ts", "day", "error"
        )
    )
    late = ql.late_rows(access, "access").unionByName(ql.late_rows(songs, "song"))
    return ql.late_summary(late)


def producer_retries(spark: SparkSession, root: str, within_seconds: int = 60) -> DataFrame:
    """Log lines that a producer sent twice under new offsets, and whether the counters count them twice."""
    earlier = ["earlier_partition", "earlier_offset"]

    def retries(table: str) -> DataFrame:
        return ql.producer_retries(distinct_messages(read_messages(spark, root, table)), within_seconds)

    access = acc.parse_access(retries("access_messages"), keep=earlier)
    songs = sg.parse_songs(retries("song_messages"), keep=earlier)
    found = [
        (access, "access", F.coalesce(acc.is_valid_click(), F.lit(False))),
        (songs, "song", F.col("error").isNull()),
    ]
    columns = [*MESSAGE_KEY, "kafka_ts", *earlier]
    both = [df.select(F.lit(source).alias("source"), *columns, counted.alias("counted")) for df, source, counted in found]
    return both[0].unionByName(both[1])
