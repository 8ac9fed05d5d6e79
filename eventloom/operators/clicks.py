"""Click counters: per day and item, per referring host, and per time window.

All counts are plain ``groupBy().count()`` aggregations, which Spark runs as
a partial (map-side) and a final hash aggregate.  A hot item therefore costs
one row per map partition in the shuffle, not one row per click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventloom.functions import day_label, floor_to, minute_label, utc_hour

TREND_WINDOW = "30 minutes"
TREND_SECONDS = 30 * 60


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """Valid clicks per event day and item."""
    return clicks.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_referrer_clicks(clicks: DataFrame) -> DataFrame:
    """Referred clicks per event day, host and item."""
    return clicks.groupBy("day", "host", "item_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_referrer_totals(clicks: DataFrame) -> DataFrame:
    """Referred clicks and distinct items per event day and host.

    Counting per (day, host, item) first keeps the distinct count a second
    cheap aggregation over pre-aggregated rows instead of a distinct shuffle
    of every click.
    """
    per_item = daily_referrer_clicks(clicks)
    return per_item.groupBy("day", "host").agg(
        F.sum("click_count").alias("click_count"), F.count(F.lit(1)).alias("items")
    )


def click_trend(clicks: DataFrame, size: str = TREND_WINDOW, time_col: str = "ts") -> DataFrame:
    """Clicks per item in tumbling, epoch-aligned windows of ``time_col``.

    ``time_col='ts'`` gives event-time windows; passing the arrival time
    (``kafka_ts``) gives windows of arrival as a receiver-driven job sees them.
    ``day`` stays the click's event day either way, so a window spanning
    midnight has one row per day.
    """
    return (
        clicks.groupBy(F.window(time_col, size).alias("w"), "day", "item_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(F.col("w.end").alias("window_end"), "day", "item_id", "click_count")
    )


def window_end(ts: F.Column, size_seconds: int) -> F.Column:
    """End of the half-open, epoch-aligned tumbling window of ``size_seconds`` holding ``ts``."""
    return floor_to(ts, size_seconds) + F.make_dt_interval(secs=F.lit(size_seconds))


def with_row_key(df: DataFrame, *parts: F.Column | str) -> DataFrame:
    """Add the export key ``row_key``: the ``parts`` joined by '_'.

    Dates should be passed as ``day_label(...)`` and instants as
    ``minute_label(...)`` so keys read ``yyyyMMdd_...`` or ``yyyyMMddHHmm_...``.
    """
    return df.withColumn("row_key", F.concat_ws("_", *[F.col(p) if isinstance(p, str) else p for p in parts]))


def with_trend_key(trend: DataFrame) -> DataFrame:
    """Add the export key ``yyyyMMddHHmm`` of the window end, '_', item id."""
    return with_row_key(trend, minute_label(F.col("window_end")), F.col("item_id").cast("string"))


def intraday_click_totals(clicks: DataFrame) -> DataFrame:
    """Clicks so far in the day per item at the end of each UTC hour with clicks.

    Clicks are first counted per (day, item, hour); the running sum then runs
    over at most 24 pre-aggregated rows per (day, item), so no window
    partition ever holds raw clicks.
    """
    hourly = clicks.groupBy("day", "item_id", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy("day", "item_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select("day", "item_id", "hour", F.sum("n").over(running).alias("total_so_far"))


def click_counter_rows(clicks: DataFrame, *by: str, size_seconds: int = TREND_SECONDS) -> DataFrame:
    """The three click counters of the clickstream job as keyed rows.

    Input: distinct valid clicks with ``day, item_id, ts, host`` (host NULL
    when there is none).  Output: ``counter_table, row_key, click_count`` for
    ``daily_clicks`` (yyyyMMdd_item), ``daily_referrer_clicks``
    (yyyyMMdd_host_item) and ``click_trend`` (yyyyMMddHHmm of the window end,
    '_', item).  Groups that render to the same key are added up.  Extra
    grouping columns ``by`` (such as a batch start) are kept in front.
    """
    item = F.col("item_id").cast("string")
    keyed = clicks.select(
        *by,
        F.concat_ws("_", day_label(F.col("day")), item).alias("daily"),
        F.when(F.col("host").isNotNull(), F.concat_ws("_", day_label(F.col("day")), F.col("host"), item)).alias(
            "referrer"
        ),
        F.concat_ws("_", minute_label(window_end(F.col("ts"), size_seconds)), item).alias("trend"),
    )
    exploded = keyed.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("daily_clicks").alias("counter_table"), F.col("daily").alias("row_key")),
                F.struct(F.lit("daily_referrer_clicks").alias("counter_table"), F.col("referrer").alias("row_key")),
                F.struct(F.lit("click_trend").alias("counter_table"), F.col("trend").alias("row_key")),
            )
        ).alias("c")
    ).select(*by, "c.counter_table", "c.row_key")
    return (
        exploded.where(F.col("row_key").isNotNull())
        .groupBy(*by, "counter_table", "row_key")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
