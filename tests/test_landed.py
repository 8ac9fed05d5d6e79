"""Jobs over tables that land one after another: progress, rejects and the last-hour table."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import model
from helpers import rows
from pyspark.sql import functions as F

from eventloom.plans import songs, streams
from eventloom.streaming import jobs
from eventloom.streaming.storage import fold_counts

MESSAGE = "topic string, kafka_partition int, msg_offset bigint, kafka_ts timestamp, msg_key binary, msg_value binary"


def _landed(folder, source):
    """(batch, key, row) of every row of a source's landed tables, in order."""
    for batch in (1, 2, 3):
        for row in model.load(folder, f"{source}_landed_{batch}"):
            yield batch, (row["topic"], row["kafka_partition"], row["msg_offset"]), row


def _song_error(line):
    return "time" if model.log_time(line) is None else "id" if model.song_id(line) is None else None


def test_stream_rejects(spark, tables):
    expected = Counter()
    for source in ("access", "song"):
        seen = set()
        for batch, key, row in _landed(tables, source):
            if key in seen:
                continue
            seen.add(key)
            line = model.decode(row["msg_value"])
            error = model.parse_access_line(line)["error"] if source == "access" else _song_error(line)
            if error:
                expected[(source, batch, *key, row["kafka_ts"], line, error)] += 1
    assert rows(streams.stream_rejects(spark, tables)) == expected


def test_offset_marks(spark, tables):
    expected = set()
    for source in ("access", "song"):
        seen, highest = set(), {}
        landed = defaultdict(list)
        for batch, key, _ in _landed(tables, source):
            landed[batch].append(key)
        for batch in (1, 2, 3):
            new, repeated = Counter(), Counter()
            for key in landed[batch]:
                (repeated if key in seen else new)[key[:2]] += 1
                seen.add(key)
                highest[key[:2]] = max(highest.get(key[:2], 0), key[2])
            expected |= {(source, batch, *p, top, new[p], repeated[p]) for p, top in highest.items()}
    got = rows(streams.offset_marks(spark, tables))
    assert set(got) == expected and max(got.values()) == 1


def test_progress_keeps_idle_partitions_and_counts_low_offsets_as_new(spark, tmp_path):
    # Offsets made up for the test: partition 1 lands nothing in the second batch; offset 3 lands late.
    store = str(tmp_path / "store")
    run = jobs.once_per_message(store, lambda fresh, batch_id: None)
    batches = [[(0, 9), (0, 9), (1, 4)], [(0, 3), (0, 9), (0, 10)], []]
    for n in (0, 1, 1, 2):  # the second batch is replayed
        found = [("t", p, o, None, None, None) for p, o in batches[n]]
        run(spark.createDataFrame(found, MESSAGE), n)
    marks = {(r.batch_id, r.kafka_partition): (r.highest_offset, r.new_messages, r.repeated_rows)
             for r in spark.read.parquet(f"{store}/progress").collect()}
    assert marks == {(0, 0): (9, 1, 1), (0, 1): (4, 1, 0), (1, 0): (10, 2, 1), (1, 1): (4, 0, 0),
                     (2, 0): (10, 0, 0), (2, 1): (4, 0, 0)}


def test_song_jobs_keep_each_batch_once(spark, tmp_path, monkeypatch):
    # Song messages made up for the test: each landing has a line that can't be read, one without a value and
    # a play that comes twice; the second landing brings the play of the first again.
    noon = dt.datetime(2024, 3, 1, 12)
    play = b"2024-03-01 12:00:00,000 user 7 [song:5]"
    for landed in (1, 2):
        found = [("song_play", 0, 10 * landed + n, noon, None, v) for n, v in enumerate((play, play, None, b"no time"))]
        found += [found[0], ("song_play", 0, 10, noon, None, play), ("song_like", 0, landed, noon, None, play)]
        spark.createDataFrame(found, MESSAGE).coalesce(1).write.parquet(f"{tmp_path}/song_landed_{landed}.parquet")
        spark.createDataFrame([], MESSAGE).write.parquet(f"{tmp_path}/access_landed_{landed}.parquet")
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    store = str(tmp_path / "store")
    marks = rows(streams.offset_marks(spark, str(tmp_path), 2, store).where("source = 'song'"))
    # Of each batch only the parsed messages are kept, not the raw messages too.
    assert [c for c in kept if "action" in c] and not any("msg_value" in columns for columns in kept)
    assert marks == Counter([("song", 1, "song_play", 0, 13, 4, 2), ("song", 2, "song_play", 0, 23, 4, 2),
                             ("song", 1, "song_like", 0, 1, 1, 0), ("song", 2, "song_like", 0, 2, 1, 0)])
    assert rows(streams.read_song_counters(spark, store + "/play", "play")) == Counter([("20240301_5", 4)])
    rejects = streams.read_rejects(spark, store + "/play").select("batch_id", "msg_offset", "line", "error")
    assert rows(rejects) == Counter([(0, 12, "", "time"), (0, 13, "no time", "time"),
                                     (1, 22, "", "time"), (1, 23, "no time", "time")])


def _last_hour(folder, as_of):
    end = model.floor_ts(as_of, 600)
    counts, seen = Counter(), set()
    for _, key, row in _landed(folder, "song"):
        line = model.decode(row["msg_value"])
        if key in seen or row["topic"] != "song_play" or _song_error(line):
            continue
        seen.add(key)
        ts = model.log_time(line)
        if end - dt.timedelta(hours=1) <= ts < end:
            counts[(ts.date(), model.song_id(line), end)] += 1
    return Counter((*key, n) for key, n in counts.items())


def test_recent_plays_table(spark, tables):
    got = rows(streams.recent_plays_table(spark, tables))
    assert got == _last_hour(tables, dt.datetime(2024, 3, 2, 15, 35)) and got


def test_recent_plays_table_resumes_and_folds(spark, data_dir, tmp_path):
    tables, store = f"{data_dir}/sf0.01", str(tmp_path / "store")
    as_of = "2024-03-02 15:35:00"
    streams.recent_plays_table(spark, tables, as_of, 2, store)  # stops after the second landing
    got = rows(streams.recent_plays_table(spark, tables, as_of, 3, store))
    expected = _last_hour(tables, dt.datetime(2024, 3, 2, 15, 35))
    assert got == expected
    assert len(list((tmp_path / "store" / "play_slots").glob("batch_id=*"))) == 3
    assert fold_counts(spark, f"{store}/play_slots", jobs.PLAY_SLOTS, ["slot", "day", "song_id"], "plays", 1)
    assert rows(jobs.last_hour(spark, store, as_of)) == expected
    messages = spark.read.parquet(f"{tables}/song_landed_3.parquet").where("topic = 'song_play'")
    jobs.once_per_message(store, jobs.song_batch(store, "play"))(messages, 2)  # the last batch is replayed
    assert rows(jobs.last_hour(spark, store, as_of)) == expected


def test_play_job_puts_the_last_hour_when_arrivals_pass_a_boundary(spark, tmp_path):
    # Plays made up for the test.
    store = str(tmp_path / "store")
    run = jobs.song_batch(store, "play", preview=False)
    for n, (arrived, played) in enumerate([("12:01", "11:55"), ("12:09", "12:08"), ("12:11", "11:56")]):
        line = f"2024-03-01 {played}:00,000 INFO PlayerService - user u1 played [song:7]".encode()
        at = dt.datetime.fromisoformat(f"2024-03-01 {arrived}:00")
        run(spark.createDataFrame([("song_play", 0, n, at, None, line)], MESSAGE), n)
    puts = {(r.batch_id, r.window_end.strftime("%H:%M"), r.play_count)
            for r in spark.read.parquet(f"{store}/recent_plays").collect()}
    assert puts == {(0, "12:00", 1), (2, "12:10", 3)}


def test_last_hour_skips_files_of_other_days(spark, tmp_path):
    # Plays made up for the test: one a day before, two around midnight, one after the hour.
    store = str(tmp_path / "store")
    run = jobs.song_batch(store, "play", preview=False)
    for n, played in enumerate(["2024-02-29 00:05", "2024-02-29 23:55", "2024-03-01 00:05", "2024-03-01 00:15"]):
        line = f"{played}:00,000 INFO PlayerService - user u1 played [song:7]".encode()
        run(spark.createDataFrame([("song_play", 0, n, dt.datetime(2024, 3, 1), None, line)], MESSAGE), n)
    table = jobs.last_hour(spark, store, "2024-03-01 00:12:00")
    end = dt.datetime(2024, 3, 1, 0, 10)
    assert rows(table) == Counter([(dt.date(2024, 2, 29), "7", end, 1), (dt.date(2024, 3, 1), "7", end, 1)])
    later = jobs.last_hour(spark, store, "2024-03-01 02:00:00")
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(day,2024-03-01)" in plan and "LessThanOrEqual(day," in plan  # reaches the scan
    assert not rows(later)


def test_song_play_counters_fill_the_last_hour_table(spark, data_dir, tmp_path):
    tables, store = f"{data_dir}/sf0.01", str(tmp_path / "store")
    streams.song_play_counters(spark, tables, store)
    as_of = "2024-03-20 12:34:56"
    assert rows(jobs.last_hour(spark, store, as_of).drop("window_end")) == rows(songs.recent_plays(spark, tables, as_of))


def test_live_blocklist_filter(spark, tables, tmp_path, capsys):
    store = str(tmp_path / "store")
    blocked = {r["blocked_key"] for r in model.load(tables, "blocked_keys")}
    passed, rejected, dropped = Counter(), Counter(), 0
    for r in model.load(tables, "keyed_lines"):
        fields = r["value"].rstrip(",").split(",")
        row = (model.floor_ts(r["arrived_ts"], 5), r["value"])
        if len(fields) < 2:
            rejected[row] += 1
        elif fields[1] in blocked:
            dropped += 1
        else:
            passed[row] += 1
    assert rows(streams.live_blocklist_filter(spark, tables, store)) == passed and dropped
    assert rows(spark.read.parquet(f"{store}/rejects"), "batch_start", "value") == rejected
    assert "batch 0" in capsys.readouterr().out
    # A second run resumes from the checkpoint and finds nothing new.
    assert rows(streams.live_blocklist_filter(spark, tables, store)) == passed


def test_blocklist_is_read_for_every_batch(spark, tmp_path):
    # Lines and handles made up for the test.
    inbox, store = str(tmp_path / "inbox"), str(tmp_path / "store")
    listed = []

    def blocklist(session):
        return session.createDataFrame([(key,) for key in listed], "blocked_key string")

    lines = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10), "1,ann")], "arrived_ts timestamp, value string")
    for entry in ("bob", "ann"):
        lines.write.mode("append").parquet(inbox)
        listed.append(entry)
        stream = spark.readStream.schema(lines.schema).parquet(inbox)
        jobs.blocklist_job(stream, blocklist, store, f"{store}/cp", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{store}/lines").select(F.max("batch_id"), F.count("value")).first() == (0, 1)
