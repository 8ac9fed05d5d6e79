"""Visits, audiences and search phrases against plain Python versions and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import model
import pytest
from helpers import rows

from eventloom.operators import visitors as vis
from eventloom.plans import clickstream


def _visits(requests):
    """Visits of (ip, ts, item or None) rows, by walking through each client's sorted requests."""
    out, by_ip = Counter(), defaultdict(list)
    for ip, ts, item in requests:
        by_ip[ip].append((ts, item))
    for ip, found in by_ip.items():
        found.sort(key=lambda r: r[0])
        visit = [found[0]]
        for request in [*found[1:], None]:
            if request and request[0] - visit[-1][0] <= dt.timedelta(minutes=30):
                visit.append(request)
                continue
            items = [i for _, i in visit if i is not None]
            out[(ip, visit[0][0], visit[-1][0], len(visit), len(items), len(set(items)))] += 1
            visit = [request]
    return out


def test_visit_sessions(spark, tables):
    valid = {(c["topic"], c["kafka_partition"], c["msg_offset"]) for c in model.valid_clicks(tables)}
    requests = [
        (e["ip"], e["ts"], e["item_id"] if (e["topic"], e["kafka_partition"], e["msg_offset"]) in valid else None)
        for e in model.access_events(tables) if e["error"] is None
    ]
    assert rows(clickstream.visit_sessions(spark, tables)) == _visits(requests)


def test_visits_end_after_more_than_half_an_hour(spark):
    # Requests made up for the test: a gap of exactly 30 minutes, one of a second more, one across midnight.
    t = dt.datetime(2024, 3, 1, 22, 59, 59)
    gaps = [0, 1800, 1801, 0, 1799, 1800, 5400, 1]
    times = [t + dt.timedelta(seconds=sum(gaps[: i + 1])) for i in range(len(gaps))]
    requests = [(ip, ts, i % 3 or None) for ip in ("", "a") for i, ts in enumerate(times)]
    got = rows(vis.visits(spark.createDataFrame(requests[::-1], "ip string, ts timestamp, item_id int")))
    assert got == _visits(requests)
    assert sorted(r[3] for r in got if r[0] == "a") == [2, 2, 4]


def test_visits_of_no_requests(spark):
    assert vis.visits(spark.createDataFrame([], "ip string, ts timestamp, item_id int")).count() == 0


def test_item_audience(spark, tables):
    seen = defaultdict(set)
    for c in model.valid_clicks(tables):
        seen[(c["item_id"], c["ip"])].add(c["day"])
    visitors, new = Counter(), Counter()
    for (item, _), days in seen.items():
        new[(min(days), item)] += 1
        visitors.update((day, item) for day in days)
    got = {(r.day, r.item_id): (r.visitors, r.new_visitors) for r in clickstream.item_audience(spark, tables).collect()}
    assert got == {key: (n, new[key]) for key, n in visitors.items()}
    assert sum(n for _, n in got.values()) == len(seen)


def _phrase(referrer):
    _, _, query = referrer.partition("?")
    for piece in query.partition("#")[0].split("&"):
        if piece.startswith("q="):
            written = piece[2:]
            hexes = "0123456789abcdefABCDEF"
            good = all(len(part) >= 2 and part[0] in hexes and part[1] in hexes for part in written.split("%")[1:])
            return unquote_plus(written, errors="replace") if good else written
    return ""


def test_search_terms(spark, tables):
    clicks, items = Counter(), defaultdict(set)
    for c in model.referred_clicks(tables):
        phrase = _phrase(c["referrer"])
        if phrase:
            clicks[(c["day"], phrase)] += 1
            items[(c["day"], phrase)].add(c["item_id"])
    got = {(r.day, r.phrase): (r.click_count, r["items"]) for r in clickstream.search_terms(spark, tables).collect()}
    assert got == {key: (n, len(items[key])) for key, n in clicks.items()}


@pytest.mark.parametrize("referrer, phrase", [
    ("http://s.example/find?q=old+song", "old song"),
    ("http://s.example/?lang=de&q=m%C3%BCde%21#q=no", "müde!"),
    ("http://s.example/?a=1?q=x&q=%E4%20b&q=second", "� b"),
    ("http://s.example/?q=100%+sure", "100%+sure"),
    ("http://s.example/?q=%+5%-1", "%+5%-1"),
    ("http://s.example/?q=%１２", "%１２"),
    ("http://s.example/?Q=loud&qq=x", ""),
    ("http://s.example/#?q=after+hash", "after hash"),
    ("http://s.example/?q=&q=late", ""),
    ("http://s.example/?q=a%0Ab\nc", "a\nb\nc"),
    ("-", ""),
])
def test_search_phrase(spark, referrer, phrase):
    df = spark.createDataFrame([(referrer,)], "referrer string")
    assert df.select(vis.search_phrase(df.referrer)).first()[0] == phrase == _phrase(referrer)


def _well_formed(tables):
    return [e for e in model.access_events(tables) if e["error"] is None]


def test_visitor_retention(spark, tables):
    days = defaultdict(set)
    for e in _well_formed(tables):
        days[e["ip"]].add(e["day"])
    came = Counter((min(seen), (day - min(seen)).days) for seen in days.values() for day in seen)
    got = rows(clickstream.visitor_retention(spark, tables))
    assert got == Counter({(first, later, n, n / came[(first, 0)]): 1 for (first, later), n in came.items()})


def _bursts(requests, span=60):
    by_ip, out = defaultdict(list), Counter()
    for ip, ts in requests:
        by_ip[ip].append(ts)
    for ip, times in by_ip.items():
        within = {s: sum(s <= t < s + dt.timedelta(seconds=span) for t in times) for s in times}
        peak = max(within.values())
        out[(ip, len(times), peak, min(s for s, n in within.items() if n == peak))] += 1
    return out


def test_request_bursts(spark, tables):
    assert rows(clickstream.request_bursts(spark, tables)) == _bursts([(e["ip"], e["ts"]) for e in _well_formed(tables)])


def test_bursts_across_hours(spark):
    # Requests made up for the test, around full hours and with equal times.
    start = dt.datetime(2024, 3, 1, 9, 59, 1)
    seconds = [0, 0, 30, 58, 59, 60, 61, 3599, 3600, 3600, 3658, 3659, 3659, 7200]
    requests = [("a", start + dt.timedelta(seconds=s)) for s in seconds] + [("", start)]
    df = spark.createDataFrame(requests, "ip string, ts timestamp")
    for span in (1, 60, 61, 4000):
        assert rows(vis.request_bursts(df, span)) == _bursts(requests, span)


def test_failing_pages(spark, tables):
    failed = defaultdict(list)
    for e in model.access_events(tables):
        fields = e["line"].rstrip("\t").split("\t")
        if e["error"] in (None, "id") and model.strict(fields[3]) >= 400:
            page = fields[2].rstrip(" ").split(" ")[1].split("?")[0].split("#")[0]
            failed[(page, model.strict(fields[3]))].append((fields[0], model.log_time(fields[1]), model.host_of(fields[4])))
    expected = Counter()
    for key, found in failed.items():
        hosts = Counter(host for *_, host in found if host is not None)
        top = min(hosts, key=lambda h: (-hosts[h], h.encode())) if hosts else None
        expected[(*key, len(found), len({ip for ip, *_ in found}), max(ts for _, ts, _ in found), top)] += 1
    assert rows(clickstream.failing_pages(spark, tables)) == expected
