"""Streaming jobs: stream equals batch, restarts resume, replays and re-deliveries count once."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import model
from pyspark.sql import functions as F

from eventloom.plans import streams
from eventloom.streaming import jobs
from eventloom.streaming.storage import read_counts, write_batch


def _stage(spark, folder, tables, name, parts):
    """Copy a message table into ``parts`` files cut by arrival time, oldest first."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    ordered = df.withColumn("_u", F.unix_micros("kafka_ts"))
    cuts = ordered.approxQuantile("_u", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("_u") > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col("_u") <= edges[i + 1]
        path = f"{folder}/part{i}"
        ordered.where(cond).drop("_u").coalesce(1).write.parquet(path)
        paths.append(path)
    return df.schema, paths


def _move_in(src, inbox, i):
    """Land the Parquet files written under ``src`` directly in ``inbox``, as arrival ``i``.

    The file source reads files in order of modification time, so each
    arrival gets a strictly later time than the ones before it.
    """
    os.makedirs(inbox, exist_ok=True)
    landed = 1_700_000_000 + 10 * i
    for k, name in enumerate(sorted(os.listdir(src))):
        if name.endswith(".parquet") and not name.startswith("."):
            target = os.path.join(inbox, f"f{i}-{name}")
            shutil.copy(os.path.join(src, name), target)
            os.utime(target, (landed + k, landed + k))


def _write_file(spark, df, scratch, inbox, i):
    path = os.path.join(scratch, f"w{i}")
    df.coalesce(1).write.parquet(path)
    _move_in(path, inbox, i)


def test_clickstream_stream_equals_batch(spark, tables):
    expected = model.click_counters(model.valid_clicks(tables))
    got = {(r.counter_table, r.row_key): r.click_count for r in streams.clickstream_counters(spark, tables).collect()}
    assert got == dict(expected)


def test_shuffle_width_follows_rows(spark, tmp_path):
    # Rows that compress to almost nothing still need a share each.
    spark.range(0, 3_000_001, numPartitions=1).select(F.lit("x").alias("value")).write.parquet(f"{tmp_path}/lines.parquet")
    assert streams.shuffle_width(spark, str(tmp_path), "lines") == 7


def test_song_counters_equal_batch(spark, tables):
    events = [e for e in model.song_events(tables) if e["error"] is None]
    for action, fn in (("play", streams.song_play_counters), ("comment", streams.song_comment_counters)):
        expected = Counter(e["day"].strftime("%Y%m%d") + "_" + e["song_id"] for e in events if e["action"] == action)
        assert {r[0]: r[1] for r in fn(spark, tables).collect()} == dict(expected)


def test_replayed_batch_counts_once(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    store = str(tmp_path / "store")
    messages = spark.read.parquet(f"{tables}/access_messages.parquet").dropDuplicates(
        ["topic", "kafka_partition", "msg_offset"])
    run = jobs.clickstream_batch(store)
    run(messages, 0)
    run(messages, 0)
    expected = model.click_counters(model.valid_clicks(tables))
    got = {(r.counter_table, r.row_key): r.click_count for r in streams.read_click_counters(spark, store).collect()}
    assert got == dict(expected)
    rejects = spark.read.parquet(f"{store}/rejects")
    assert rejects.count() == sum(1 for e in model.access_events(tables) if e["error"])


def test_watermarked_windows_are_closed_windows(spark, tables):
    plays = [e for e in model.song_events(tables) if e["error"] is None and e["action"] == "play"]
    got = {(r.window_end, r.day, r.song_id): r.play_count for r in streams.watermarked_sliding_plays(spark, tables).collect()}
    watermark = max(p["ts"] for p in plays) - model.dt.timedelta(minutes=10)
    full = Counter()
    for p in plays:
        end = model.window_end(p["ts"], 600)
        for k in range(6):
            full[(end + model.dt.timedelta(minutes=10 * k), p["day"], p["song_id"])] += 1
    # One pass over the table: every window the final watermark closed, complete.
    assert got == {k: n for k, n in full.items() if k[0] <= watermark}


def test_write_batch_replay_leaves_one_copy(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([("x", 1)], "word string, n bigint")
    write_batch(df, table, 3)
    write_batch(df, table, 3)
    assert spark.read.parquet(table).count() == 1


def test_recent_plays_table_from_stream(spark, data_dir, tmp_path):
    from eventloom.plans import songs

    tables = f"{data_dir}/sf0.01"
    store = str(tmp_path / "store")
    streams.watermarked_sliding_plays(spark, tables, store)
    as_of = "2024-03-20 12:34:56"
    got = {(r.day, r.song_id): r.play_count for r in streams.read_recent_plays(spark, store, as_of).collect()}
    expected = {(r.day, r.song_id): r.play_count for r in songs.recent_plays(spark, tables, as_of).collect()}
    assert got == expected and got
    stale = {(r.day, r.song_id): (r.play_count, r.last_window_end)
             for r in streams.read_recent_plays(spark, store, as_of, keep_stale=True).collect()}
    batch = {(r.day, r.song_id): (r.play_count, r.last_window_end)
             for r in songs.recent_plays_stale(spark, tables, as_of).collect()}
    assert stale == batch


MESSAGE = "topic string, kafka_partition int, msg_offset bigint, kafka_ts timestamp, msg_key binary, msg_value binary"


def test_offsets_may_arrive_in_any_order(spark, tmp_path):
    store = str(tmp_path / "store")
    seen = []
    run = jobs.once_per_message(store, lambda fresh, batch_id: seen.append(sorted(r.msg_offset for r in fresh.collect())))
    offsets = [[5, 6, 7], [0, 1, 2, 3, 4, 6], [7, 0, 9, 9, 2_000_000], [8, 9, 2_000_000]]
    for batch_id, batch in enumerate(offsets):
        run(spark.createDataFrame([("t", 0, o, None, None, None) for o in batch], MESSAGE), batch_id)
    assert seen == [[5, 6, 7], [0, 1, 2, 3, 4], [9, 2_000_000], [8]]
    assert spark.read.parquet(f"{store}/offsets/batch_id=3").count() == 2


def test_stream_rejects_are_quarantined(spark, data_dir, tmp_path):
    tables = f"{data_dir}/odd"
    store = str(tmp_path / "store")
    streams.song_like_counters(spark, tables, store)
    rejects = streams.read_rejects(spark, store)
    expected = Counter(
        (e["msg_offset"], e["error"]) for e in model.song_events(tables) if e["error"] and e["action"] == "like"
    )
    assert Counter((r.msg_offset, r.error) for r in rejects.collect()) == expected


def test_publish_click_counters_by_day(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    store, out = str(tmp_path / "store"), str(tmp_path / "published")
    counters = {(r.counter_table, r.row_key): r.click_count
                for r in streams.clickstream_counters(spark, tables, store).collect()}
    published = streams.publish_click_counters(spark, store, out).collect()
    assert {(r.counter_table, r.row_key): r.click_count for r in published} == counters
    assert all(r.day.strftime("%Y%m%d") == r.row_key[:8] for r in published)
