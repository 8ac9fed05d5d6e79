"""Access-log jobs against the brute-force model, on whole test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import model
from helpers import from_dicts, rows

from eventloom.plans import clickstream as cs

EVENT_COLUMNS = ("topic", "kafka_partition", "msg_offset", "kafka_ts", "line", "ip", "ts", "day", "url",
                 "item_id", "status", "referrer", "error")


def test_access_events_match_model(spark, tables):
    got = rows(cs.access_events(spark, tables), *EVENT_COLUMNS)
    assert got == from_dicts(model.access_events(tables), *EVENT_COLUMNS)


def test_rejects_and_clicks_add_up(spark, tables):
    events = model.access_events(tables)
    rejects = cs.access_rejects(spark, tables)
    assert rows(rejects, "msg_offset", "topic", "kafka_partition", "error") == Counter(
        (e["msg_offset"], e["topic"], e["kafka_partition"], e["error"]) for e in events if e["error"]
    )
    parsed = cs.access_events(spark, tables).where("error IS NULL").count()
    assert rejects.count() + parsed == len(events)


def test_valid_and_referred_clicks(spark, tables):
    cols = ("topic", "kafka_partition", "msg_offset", "ip", "ts", "day", "item_id", "status", "referrer")
    assert rows(cs.valid_clicks(spark, tables), *cols) == from_dicts(model.valid_clicks(tables), *cols)
    cols = ("topic", "kafka_partition", "msg_offset", "ts", "day", "item_id", "host")
    assert rows(cs.referred_clicks(spark, tables), *cols) == from_dicts(model.referred_clicks(tables), *cols)


def test_daily_counts(spark, tables):
    clicks = model.valid_clicks(tables)
    expected = Counter((c["day"], c["item_id"]) for c in clicks)
    got = {(r.day, r.item_id): r.click_count for r in cs.daily_clicks(spark, tables).collect()}
    assert got == dict(expected)
    referred = model.referred_clicks(tables)
    expected = Counter((c["day"], c["host"], c["item_id"]) for c in referred)
    got = {(r.day, r.host, r.item_id): r.click_count for r in cs.daily_referrer_clicks(spark, tables).collect()}
    assert got == dict(expected)
    items = defaultdict(set)
    for c in referred:
        items[(c["day"], c["host"])].add(c["item_id"])
    per_host = Counter((c["day"], c["host"]) for c in referred)
    got = {(r.day, r.host): (r.click_count, r.items) for r in cs.daily_referrer_totals(spark, tables).collect()}
    assert got == {k: (n, len(items[k])) for k, n in per_host.items()}


def test_trends(spark, tables):
    clicks = model.valid_clicks(tables)
    expected = Counter((model.window_end(c["ts"], 1800), c["day"], c["item_id"]) for c in clicks)
    trend = cs.click_trend(spark, tables).collect()
    assert {(r.window_end, r.day, r.item_id): r.click_count for r in trend} == dict(expected)
    for r in trend:
        assert r.row_key == r.window_end.strftime("%Y%m%d%H%M") + "_" + str(r.item_id)
    expected = Counter((model.window_end(c["kafka_ts"], 1800), c["day"], c["item_id"]) for c in clicks)
    got = {(r.window_end, r.day, r.item_id): r.click_count for r in cs.arrival_click_trend(spark, tables).collect()}
    assert got == dict(expected)


def test_intraday_totals(spark, tables):
    clicks = model.valid_clicks(tables)
    expected = {}
    for day, item, hour in {(c["day"], c["item_id"], c["ts"].hour) for c in clicks}:
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hour + 1)
        expected[(day, item, hour)] = sum(1 for c in clicks if c["day"] == day and c["item_id"] == item and c["ts"] < end)
    got = {(r.day, r.item_id, r.hour): r.total_so_far for r in cs.intraday_click_totals(spark, tables).collect()}
    assert got == expected


def test_click_increments_sum_to_counters(spark, tables):
    clicks = model.valid_clicks(tables)
    expected = Counter()
    for c in clicks:
        batch = model.floor_ts(c["kafka_ts"], 60)
        for key, n in model.click_counters([c]).items():
            expected[(batch, *key)] += n
    got = {(r.batch_start, r.counter_table, r.row_key): r.amount for r in cs.click_count_increments(spark, tables).collect()}
    assert got == dict(expected)
