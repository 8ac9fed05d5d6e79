"""Song-log jobs against the brute-force model, on whole test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import model
from helpers import from_dicts, rows

from eventloom.operators import songs as sg
from eventloom.plans import songs

EVENT_COLUMNS = ("topic", "kafka_partition", "msg_offset", "kafka_ts", "line", "ts", "day", "song_id", "action", "error")


def _valid(tables, action=None):
    return [e for e in model.song_events(tables) if e["error"] is None and (action is None or e["action"] == action)]


def test_song_events_match_model(spark, tables):
    assert rows(songs.song_events(spark, tables), *EVENT_COLUMNS) == from_dicts(model.song_events(tables), *EVENT_COLUMNS)


def test_rejects_add_up(spark, tables):
    events = model.song_events(tables)
    cols = ("topic", "kafka_partition", "msg_offset", "line", "action", "error")
    assert rows(songs.song_rejects(spark, tables), *cols) == from_dicts([e for e in events if e["error"]], *cols)


def test_daily_counts_and_engagement(spark, tables):
    for action, fn in (("play", songs.daily_plays), ("like", songs.daily_likes), ("comment", songs.daily_comments)):
        expected = Counter((e["day"], e["song_id"]) for e in _valid(tables, action))
        got = {(r[0], r[1]): r[2] for r in fn(spark, tables).collect()}
        assert got == dict(expected), action
    expected = {}
    for e in _valid(tables):
        counts = expected.setdefault((e["day"], e["song_id"]), {"play": 0, "like": 0, "comment": 0})
        counts[e["action"]] += 1
    got = {(r.day, r.song_id): {"play": r.play_count, "like": r.like_count, "comment": r.comment_count}
           for r in songs.daily_song_engagement(spark, tables).collect()}
    assert got == expected


def _windows(plays):
    out = Counter()
    for p in plays:
        first_end = model.window_end(p["ts"], 600)
        for k in range(6):
            out[(first_end + dt.timedelta(minutes=10 * k), p["day"], p["song_id"])] += 1
    return out


def test_sliding_and_recent_plays(spark, tables):
    plays = _valid(tables, "play")
    windows = _windows(plays)
    got = {(r.window_end, r.day, r.song_id): r.play_count for r in songs.sliding_plays(spark, tables).collect()}
    assert got == dict(windows)
    assert sum(got.values()) == 6 * len(plays)
    latest = max(p["ts"] for p in plays)
    boundary = model.window_end(latest, 600)
    recent = Counter((p["day"], p["song_id"]) for p in plays if boundary - dt.timedelta(hours=1) <= p["ts"] < boundary)
    assert {(r.day, r.song_id): r.play_count for r in songs.recent_plays(spark, tables).collect()} == dict(recent)
    stale = {}
    for (end, day, song), n in windows.items():
        if end > boundary:
            continue
        if (day, song) not in stale or end > stale[(day, song)][1]:
            stale[(day, song)] = (n, end)
    got = {(r.day, r.song_id): (r.play_count, r.last_window_end) for r in songs.recent_plays_stale(spark, tables).collect()}
    assert got == stale


def test_recent_plays_at_given_time(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    as_of = dt.datetime(2024, 3, 10, 12, 34, 56)
    boundary = dt.datetime(2024, 3, 10, 12, 30)
    plays = _valid(tables, "play")
    expected = Counter((p["day"], p["song_id"]) for p in plays if boundary - dt.timedelta(hours=1) <= p["ts"] < boundary)
    got = {(r.day, r.song_id): r.play_count for r in songs.recent_plays(spark, tables, as_of).collect()}
    assert got == dict(expected) and expected


def test_song_increments(spark, tables):
    expected = Counter(
        (model.floor_ts(e["kafka_ts"], 5), e["action"], e["day"].strftime("%Y%m%d") + "_" + e["song_id"])
        for e in _valid(tables)
    )
    got = {(r.batch_start, r.action, r.row_key): r.amount for r in songs.song_count_increments(spark, tables).collect()}
    assert got == dict(expected)


def test_as_of_is_read_as_utc_in_any_session_zone(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    before = {tuple(r) for r in songs.recent_plays(spark, tables, "2024-03-10 12:34:56").collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {tuple(r) for r in songs.recent_plays(spark, tables, dt.datetime(2024, 3, 10, 12, 34, 56)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and before


def test_song_charts(spark, tables):
    plays = Counter((e["day"], e["song_id"]) for e in _valid(tables, "play"))
    per_day = defaultdict(list)
    for (day, _), n in plays.items():
        per_day[day].append(n)

    def rank(day, song):
        return 1 + sum(n > plays[(day, song)] for n in per_day[day]) if (day, song) in plays else None

    for n in (3, 100):
        expected = {(day, song, rank(day, song), count, rank(day - dt.timedelta(days=1), song))
                    for (day, song), count in plays.items() if rank(day, song) <= n}
        got = rows(songs.song_charts(spark, tables, n))
        assert set(got) == expected and sum(got.values()) == len(expected)
    assert any(r[4] and r[4] > 3 for r in rows(songs.song_charts(spark, tables, 3)))


def _listener(line):
    pieces = line.split(" ")
    place = pieces.index("user") + 1 if "user" in pieces else len(pieces)
    return pieces[place] if place < len(pieces) else ""


def _next(plays, minutes=30, n=10):
    by_listener, times = defaultdict(list), defaultdict(Counter)
    for listener, ts, song in plays:
        by_listener[listener].append((ts, song.encode(), song))
    for found in by_listener.values():
        found.sort()
        for (t, _, a), (u, _, b) in zip(found, found[1:]):
            if a != b and u - t <= dt.timedelta(minutes=minutes):
                times[a][b] += 1
    return Counter((song, rank, other, count, count / sum(after.values())) for song, after in times.items()
                   for rank, (other, count) in enumerate(sorted(after.items(), key=lambda x: (-x[1], x[0].encode()))[:n], 1))


def test_next_songs(spark, tables):
    plays = [(_listener(e["line"]), e["ts"], e["song_id"]) for e in _valid(tables, "play") if _listener(e["line"])]
    assert rows(songs.next_songs(spark, tables)) == _next(plays)
    assert rows(songs.next_songs(spark, tables, 86_400, 1)) == _next(plays, 1440, 1)


def test_steps_across_midnight(spark):
    # Plays made up for the test.
    start = dt.datetime(2024, 3, 1, 23, 30)
    plays = [("u", start + dt.timedelta(minutes=m), song) for m, song in [(0, "a"), (30, "b"), (60, "b"), (60, "é"), (91, "a"), (91, ""), (1500, "b")]]
    got = rows(sg.next_songs(spark.createDataFrame(plays[::-1], "listener string, ts timestamp, song_id string")))
    assert got == _next(plays) and {r[:3] for r in got} == {("a", 1, "b"), ("b", 1, "é"), ("", 1, "a")}


def test_listener_reactions(spark, tables):
    first, after = {}, Counter()
    events = [(e["song_id"], _listener(e["line"]), e["ts"], e["action"]) for e in _valid(tables) if _listener(e["line"])]
    for song, who, ts, action in events:
        if action == "play":
            first[(song, who)] = min(first.get((song, who), ts), ts)
    reacted = {(song, who, action) for song, who, ts, action in events if action != "play" and ts >= first.get((song, who), dt.datetime.max)}
    after = Counter((song, action) for song, _, action in reacted)
    listeners = Counter(song for song, _ in first)
    expected = Counter((song, n, after[(song, "like")], after[(song, "comment")]) for song, n in listeners.items())
    assert rows(songs.listener_reactions(spark, tables)) == expected
