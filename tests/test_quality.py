"""Ingest quality reports against the brute-force model."""

from __future__ import annotations

from collections import Counter, defaultdict

import model
from helpers import rows

from eventloom.plans import quality


def test_access_quality_report(spark, tables):
    expected = Counter()
    for e in model.access_events(tables):
        if e["error"]:
            outcome = e["error"]
        elif e["item_id"] != 0 and e["status"] == 200:
            outcome = "valid"
        else:
            outcome = "filtered"
        expected[(e["kafka_ts"].date(), outcome)] += 1
    got = {(r.arrival_day, r.outcome): r.messages for r in quality.access_quality_report(spark, tables).collect()}
    assert got == dict(expected)


def test_song_quality_report(spark, tables):
    expected = Counter((e["kafka_ts"].date(), e["topic"], e["error"] or "valid") for e in model.song_events(tables))
    got = {(r.arrival_day, r.topic, r.outcome): r.messages for r in quality.song_quality_report(spark, tables).collect()}
    assert got == dict(expected)


def test_late_arrivals(spark, tables):
    expected = defaultdict(lambda: [0, 0])
    for source, events in (("access", model.access_events(tables)), ("song", model.song_events(tables))):
        for e in events:
            if e["error"] is None:
                lag = e["kafka_ts"] - e["ts"]
                if lag.total_seconds() > 600:
                    slot = expected[(source, e["day"])]
                    slot[0] += 1
                    slot[1] = max(slot[1], lag.days * 86400 + lag.seconds)
    got = {(r.source, r.day): [r.late_rows, r.max_lag_seconds] for r in quality.late_arrivals(spark, tables).collect()}
    assert got == dict(expected)


def _retries(folder, seconds=60):
    valid = {(c["topic"], c["kafka_partition"], c["msg_offset"]) for c in model.valid_clicks(folder)}
    valid |= {(e["topic"], e["kafka_partition"], e["msg_offset"]) for e in model.song_events(folder) if e["error"] is None}
    out = Counter()
    for source, table in (("access", "access_messages"), ("song", "song_messages")):
        sent = defaultdict(list)
        for r in model.distinct(model.load(folder, table)):
            if r["msg_value"]:
                sent[(r["topic"], r["msg_value"])].append((r["kafka_ts"], r["kafka_partition"], r["msg_offset"]))
        for (topic, _), found in sent.items():
            found.sort()
            for (before, *earlier), (at, *own) in zip(found, found[1:]):
                if (at - before).total_seconds() <= seconds:
                    out[(source, topic, *own, at, *earlier, (topic, *own) in valid)] += 1
    return out


def test_producer_retries(spark, tables):
    got = rows(quality.producer_retries(spark, tables))
    assert got == _retries(tables) and got
    assert rows(quality.producer_retries(spark, tables, 5000)) == _retries(tables, 5000)
