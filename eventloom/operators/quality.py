"""Ingest accounting: what became of every message, and how late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import utc_date
from eventloom.operators.common import in_chunks

#: Arrivals are compared in chunks of this length.
ARRIVAL_CHUNK = 60 * 60


def access_outcome() -> F.Column:
    """'valid' for a valid click, 'filtered' for a parsed non-click, else the error name."""
    return (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when((F.col("item_id") != 0) & (F.col("status") == 200), F.lit("valid"))
        .otherwise(F.lit("filtered"))
    )


def song_outcome() -> F.Column:
    """'valid' for a parsed song message, else the error name."""
    return F.coalesce(F.col("error"), F.lit("valid"))


def outcomes_by_arrival_day(events: DataFrame, outcome: F.Column, *keys: str) -> DataFrame:
    """Messages per UTC arrival day, ``keys`` and outcome.

    Input: distinct parsed messages.  The law that outcomes of a day add up
    to that day's messages holds because every message gets exactly one.
    """
    return events.groupBy(utc_date(F.col("kafka_ts")).alias("arrival_day"), *keys, outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def late_rows(events: DataFrame, source: str, min_lag_seconds: int = 600) -> DataFrame:
    """Parsed events that arrived more than ``min_lag_seconds`` after they happened.

    Output: ``source, day, lag_micros``; lag is arrival minus event time.
    """
    lag = F.unix_micros("kafka_ts") - F.unix_micros("ts")
    return (
        events.where(F.col("error").isNull())
        .select(F.lit(source).alias("source"), "day", lag.alias("lag_micros"))
        .where(F.col("lag_micros") > min_lag_seconds * 1_000_000)
    )


def late_summary(late: DataFrame) -> DataFrame:
    """Late rows and the largest lag in whole seconds (rounded down) per source and event day."""
    return late.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.floor(F.max("lag_micros") / 1_000_000).cast("bigint").alias("max_lag_seconds"),
    )


def producer_retries(messages: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Messages whose value arrived on the same topic at most ``within_seconds`` before, under another offset.

    Input: distinct messages.  Adds ``earlier_partition`` and ``earlier_offset`` of the arrival just before.  Missing and
    empty values are no retries.  Arrivals of one value are put in order hour by hour, however often it is sent.
    """
    values = messages.where(F.octet_length("msg_value") > 0)
    arrivals = Window.partitionBy("topic", "msg_value", "chunk").orderBy("kafka_ts", "kafka_partition", "msg_offset")
    before = F.lag(F.struct("kafka_ts", "kafka_partition", "msg_offset")).over(arrivals)
    near = in_chunks(values, "kafka_ts", ARRIVAL_CHUNK, before=within_seconds).withColumn("before", before)
    gap = F.unix_micros("kafka_ts") - F.unix_micros("before.kafka_ts")
    return near.where(F.col("own") & (gap <= within_seconds * 1_000_000)).select(
        *messages.columns,
        F.col("before.kafka_partition").alias("earlier_partition"), F.col("before.msg_offset").alias("earlier_offset"),
    )
