"""Brute-force, row-at-a-time Python versions of the jobs, used as test oracles.

They follow the written rules of each job directly with plain Python strings
and dictionaries, sharing no code with the Spark implementation, and are only
meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)
_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
_INT = re.compile(r"[+-]?[0-9]+")


def load(folder: str, name: str) -> list[dict]:
    """Rows of a table as dictionaries, timestamps as naive UTC datetimes."""
    return [dict(r) for r in _load(folder, name)]


@lru_cache(maxsize=32)
def _load(folder: str, name: str) -> tuple:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for row in rows:
        for k, v in row.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                row[k] = v.astimezone(UTC).replace(tzinfo=None)
    return tuple(rows)


def distinct(rows: list[dict]) -> list[dict]:
    """One row per (topic, kafka_partition, msg_offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["kafka_partition"], r["msg_offset"]), r)
    return list(seen.values())


def decode(b: bytes | None) -> str:
    return "" if b is None else b.decode("utf-8", "replace")


def log_time(text: str):
    m = _TIME.fullmatch(text[:19])
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def strict(text: str):
    if not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def parse_access_line(line: str) -> dict:
    f = line.rstrip("\t").split("\t")
    out = {"ip": None, "ts": None, "day": None, "url": None, "item_id": None, "status": None, "referrer": None}
    if len(f) < 5:
        return {**out, "error": "fields"}
    tokens = f[2].rstrip(" ").split(" ")
    if len(tokens) < 2:
        return {**out, "error": "request"}
    url = tokens[1]
    ts = log_time(f[1])
    if ts is None:
        return {**out, "error": "time"}
    status = strict(f[3])
    if status is None:
        return {**out, "error": "status"}
    if not url.startswith("/music"):
        item = 0
    else:
        pieces = url.split("/")
        item = None
        if len(pieces) >= 3 and "." in pieces[2]:
            item = strict(pieces[2][: pieces[2].rfind(".")])
        if item is None:
            return {**out, "error": "id"}
    return {
        "ip": f[0],
        "ts": ts,
        "day": ts.date(),
        "url": url,
        "item_id": item,
        "status": status,
        "referrer": f[4],
        "error": None,
    }


@lru_cache(maxsize=8)
def _access_events(folder: str) -> tuple:
    rows = []
    for r in distinct(load(folder, "access_messages")):
        line = decode(r["msg_value"])
        rows.append({**{k: r[k] for k in ("topic", "kafka_partition", "msg_offset", "kafka_ts")}, "line": line,
                     **parse_access_line(line)})
    return tuple(rows)


def access_events(folder: str) -> list[dict]:
    return [dict(r) for r in _access_events(folder)]


def host_of(referrer: str):
    s = referrer.replace("//", "/")
    parts = s.split("/")
    if len(parts) < 3 or parts[1] == "":
        return None
    rest = s[len(parts[0]) + 1 + len(parts[1]) + 1:]
    return parts[1] if any(c != "/" for c in rest) else None


def valid_clicks(folder: str) -> list[dict]:
    return [e for e in access_events(folder) if e["error"] is None and e["item_id"] != 0 and e["status"] == 200]


def referred_clicks(folder: str) -> list[dict]:
    out = []
    for c in valid_clicks(folder):
        h = host_of(c["referrer"])
        if h is not None:
            out.append({**c, "host": h})
    return out


def floor_ts(ts: dt.datetime, seconds: int) -> dt.datetime:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    delta = ts - EPOCH
    whole = delta.days * 86400 + delta.seconds
    return EPOCH + dt.timedelta(seconds=whole - whole % seconds)


def window_end(ts: dt.datetime, seconds: int) -> dt.datetime:
    return floor_ts(ts, seconds) + dt.timedelta(seconds=seconds)


def click_counters(clicks: list[dict]) -> Counter:
    out = Counter()
    for c in clicks:
        item = str(c["item_id"])
        day = c["day"].strftime("%Y%m%d")
        out[("daily_clicks", f"{day}_{item}")] += 1
        h = host_of(c["referrer"])
        if h is not None:
            out[("daily_referrer_clicks", f"{day}_{h}_{item}")] += 1
        out[("click_trend", window_end(c["ts"], 1800).strftime("%Y%m%d%H%M") + "_" + item)] += 1
    return out


def song_id(line: str):
    token = line.rstrip(" ").split(" ")[-1]
    pieces = token.rstrip(":").split(":")
    if len(pieces) < 2:
        return None
    return pieces[1][:-1]


ACTIONS = {"song_play": "play", "song_like": "like", "song_comment": "comment"}


@lru_cache(maxsize=8)
def _song_events(folder: str) -> tuple:
    out = []
    for r in distinct(load(folder, "song_messages")):
        line = decode(r["msg_value"])
        ts = log_time(line)
        sid = song_id(line)
        error = "time" if ts is None else ("id" if sid is None else None)
        ok = error is None
        out.append({
            **{k: r[k] for k in ("topic", "kafka_partition", "msg_offset", "kafka_ts")},
            "line": line,
            "ts": ts if ok else None,
            "day": ts.date() if ok else None,
            "song_id": sid if ok else None,
            "action": ACTIONS.get(r["topic"]),
            "error": error,
        })
    return tuple(out)


def song_events(folder: str) -> list[dict]:
    return [dict(r) for r in _song_events(folder)]


def words(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    if stripped == "":
        return []
    return stripped.split(" ")


def group_count(items) -> Counter:
    return Counter(items)


def mutations_effective(rows: list[dict]) -> list[dict]:
    top = defaultdict(int)
    for r in rows:
        top[(r["writer"], r["batch_id"])] = max(top[(r["writer"], r["batch_id"])], r["attempt"])
    return [r for r in rows if r["attempt"] == top[(r["writer"], r["batch_id"])]]


def counter_totals(folder: str) -> dict:
    out = defaultdict(int)
    for r in mutations_effective(load(folder, "store_mutations")):
        if r["op"] == "increment":
            out[(r["table_name"], r["row_key"], r["family"], r["qualifier"])] += r["amount"] or 0
    return dict(out)
