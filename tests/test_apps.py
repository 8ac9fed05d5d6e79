"""Command-line launcher: argument handling and source options."""

from __future__ import annotations

import pytest

from helpers import rows

from eventloom import apps
from eventloom.apps import _parser
from eventloom.plans import streams, text_streams
from eventloom.streaming.sinks import kafka_write_options
from eventloom.streaming.storage import read_latest, write_batch


def test_clickstream_arguments():
    args = _parser().parse_args(
        ["clickstream", "--brokers", "b:9092", "--topics", "web_access,web_access_mirror", "--group", "g",
         "--threads", "2", "--store", "/s", "--checkpoint", "/c"]
    )
    assert (args.topics, args.group, args.threads, args.store) == ("web_access,web_access_mirror", "g", 2, "/s")


def test_song_action_is_checked():
    with pytest.raises(SystemExit):
        _parser().parse_args(["songs", "--action", "skip", "--brokers", "b", "--topics", "t", "--store", "s",
                              "--checkpoint", "c"])


def test_batch_command_writes_the_job_result(spark, data_dir, tmp_path):
    from eventloom.apps import run_batch
    from eventloom.plans import clickstream

    out = str(tmp_path / "daily")
    run_batch(spark, "clickstream.daily_clicks", f"{data_dir}/sf0.001", out)
    written = {(r.day, r.item_id, r.click_count) for r in spark.read.parquet(out).collect()}
    expected = {tuple(r) for r in clickstream.daily_clicks(spark, f"{data_dir}/sf0.001").collect()}
    assert written == expected


def test_jdbc_batch_statements():
    from eventloom.streaming.sinks import batch_statements

    delete, remaining = batch_statements("word_counts", 7)
    assert delete == "DELETE FROM word_counts WHERE batch_id = 7"
    assert remaining == "SELECT COUNT(*) AS n FROM word_counts WHERE batch_id = 7"


def _parse(*args):
    return _parser().parse_args([*args, "--checkpoint", "/c"])


def test_first_run_with_once_reads_a_topic_from_its_start(monkeypatch):
    asked = []
    monkeypatch.setattr(apps, "kafka_messages", lambda *args, **options: asked.append(options["starting_offsets"]))
    topic = ["message-count", "--brokers", "b", "--topics", "t", "--store", "/s"]
    for more in ([], ["--once"], ["--once", "--start", "latest"]):
        apps._messages(None, _parse(*topic, *more))
    assert asked == ["latest", "earliest", "latest"]


def _write_lines(folder, *lines):
    folder.mkdir(exist_ok=True)
    (folder / f"{len(list(folder.iterdir()))}.txt").write_text("\n".join(lines))


def test_relational_word_counts_go_to_the_table(spark, tmp_path, monkeypatch):
    # Connection details and lines made up for the test.
    sent, inbox = [], tmp_path / "inbox"
    monkeypatch.setattr(apps, "jdbc_batches", lambda url, table, options: lambda batch, n: sent.append(
        (url, table, options, n, sorted(map(tuple, batch.collect())))))
    _write_lines(inbox, "a b a")
    (tmp_path / "options.json").write_text('{"user": "words"}')
    args = _parser().parse_args(["relational-word-count", "--folder", str(inbox), "--url", "jdbc:x", "--table", "t", "--once",
                                 "--options-file", str(tmp_path / "options.json"), "--checkpoint", str(tmp_path / "cp")])
    apps.start(spark, args)[0].awaitTermination()
    assert sent == [("jdbc:x", "t", {"user": "words"}, 0, [("a", 2), ("b", 1)])]


def test_lines_are_published_as_unkeyed_messages(spark, tmp_path, monkeypatch):
    published = []
    monkeypatch.setattr(apps, "stream_to_kafka", lambda records, *rest: published.append((records.columns, records.isStreaming, rest)))
    (tmp_path / "inbox").mkdir()
    apps.start(spark, _parse("publish", "--folder", str(tmp_path / "inbox"), "--to-brokers", "b:1", "--to-topic", "lines"))
    assert published == [(["topic", "msg_key", "msg_value"], True, ("b:1", "lines", "/c", False))]
    assert kafka_write_options("b:1", "lines") == {"kafka.bootstrap.servers": "b:1", "topic": "lines", "kafka.acks": "1"}


def test_running_word_count_stores_changed_words(spark, tmp_path):
    inbox, out = tmp_path / "inbox", str(tmp_path / "out")
    args = _parser().parse_args(["running-word-count", "--folder", str(inbox), "--out", out, "--once", "--checkpoint", str(tmp_path / "cp")])
    for line in ("a b a", "b c"):
        _write_lines(inbox, line)
        apps.start(spark, args)[0].awaitTermination()
    assert {tuple(r) for r in spark.read.parquet(f"{out}/batch_id=1").collect()} == {("b", 2), ("c", 1)}
    totals = read_latest(spark, out, text_streams.TOTALS, ["word"], "total")
    assert {(r.word, r.total) for r in totals.collect()} == {("a", 2), ("b", 2), ("c", 1)}


def test_fold_command_keeps_the_counters(spark, data_dir, tmp_path):
    store, tables = str(tmp_path / "store"), f"{data_dir}/sf0.001"
    expected = rows(streams.song_play_counters(spark, tables, store))
    streams.fold_song_counters(spark, store, "play")
    assert not list((tmp_path / "store").glob("*_folded"))  # the only batch may still be written again
    for n in range(1, 4):
        write_batch(spark.createDataFrame([("20240301_7", n)], "row_key string, play_count long"), f"{store}/counters", n)
    before = rows(streams.read_song_counters(spark, store, "play"))
    streams.fold_song_counters(spark, store, "play", open_batches=1)
    assert rows(streams.read_song_counters(spark, store, "play")) == before != expected
    assert list((tmp_path / "store").glob("counters_folded/*"))
