"""Laws between jobs, and recovery from a failure in the middle of a batch's writes."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventloom.operators.counters import lookup_counts
from eventloom.plans import clickstream, quality, songs, store
from eventloom.streaming import jobs
from eventloom.streaming.storage import read_counts, write_batch


def test_trend_sums_to_daily(spark, tables):
    trend = Counter()
    for r in clickstream.click_trend(spark, tables).collect():
        trend[(r.day, r.item_id)] += r.click_count
    daily = {(r.day, r.item_id): r.click_count for r in clickstream.daily_clicks(spark, tables).collect()}
    assert dict(trend) == daily


def test_intraday_last_hour_equals_daily(spark, tables):
    last = {}
    for r in clickstream.intraday_click_totals(spark, tables).collect():
        if r.hour >= last.get((r.day, r.item_id), (-1, 0))[0]:
            last[(r.day, r.item_id)] = (r.hour, r.total_so_far)
    daily = {(r.day, r.item_id): r.click_count for r in clickstream.daily_clicks(spark, tables).collect()}
    assert {k: v[1] for k, v in last.items()} == daily


def test_outcomes_add_up_to_messages(spark, tables):
    report = quality.access_quality_report(spark, tables)
    total = report.agg(F.sum("messages")).first()[0]
    assert total == clickstream.access_events(spark, tables).count()
    valid = report.where("outcome = 'valid'").agg(F.sum("messages")).first()[0]
    assert valid == clickstream.valid_clicks(spark, tables).count()
    rejected = report.where("outcome NOT IN ('valid', 'filtered')").agg(F.sum("messages")).first()[0]
    assert rejected == clickstream.access_rejects(spark, tables).count()


def test_song_engagement_matches_daily_tables(spark, tables):
    engagement = {(r.day, r.song_id): (r.play_count, r.like_count, r.comment_count)
                  for r in songs.daily_song_engagement(spark, tables).collect()}
    plays = {(r.day, r.song_id): r.play_count for r in songs.daily_plays(spark, tables).collect()}
    assert {k: v[0] for k, v in engagement.items() if v[0]} == plays


def test_lookup_of_every_counter_returns_its_total(spark, tables):
    totals = store.counter_totals(spark, tables).where("family = 'info'")
    per_key = totals.groupBy("table_name", "row_key").agg(F.sum("total").alias("expected"))
    requests = per_key.select(F.monotonically_increasing_id().alias("request_id"), "table_name", "row_key")
    got = lookup_counts(store.counter_totals(spark, tables), requests).join(per_key, ["table_name", "row_key"])
    assert got.count() == per_key.count()
    assert got.where("value <> expected").count() == 0


COUNTS = StructType([StructField("row_key", StringType()), StructField("n", LongType())])


def test_failure_between_fan_out_writes_then_replay(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    batch = spark.createDataFrame([("k1", 1), ("k2", 2)], COUNTS)
    attempts = {"n": 0}

    def second(df):
        attempts["n"] += 1
        if attempts["n"] == 1:
            raise RuntimeError("executor lost")
        return df

    run = jobs.fan_out(lambda df: df, {"first": lambda df: df, "second": second}, store_dir)
    with pytest.raises(RuntimeError):
        run(batch, 7)
    run(batch, 7)
    for table in ("first", "second"):
        got = {r.row_key: r.n for r in read_counts(spark, f"{store_dir}/{table}", COUNTS, ["row_key"], "n").collect()}
        assert got == {"k1": 1, "k2": 2}
    write_batch(batch, f"{store_dir}/first", 8)
    got = {r.row_key: r.n for r in read_counts(spark, f"{store_dir}/first", COUNTS, ["row_key"], "n").collect()}
    assert got == {"k1": 2, "k2": 4}
