"""Edge cases of the column expressions, one small DataFrame per expression."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventloom.functions import (
    item_id,
    minute_label,
    parse_day_label,
    parse_log_time,
    referrer_host,
    request_url,
    song_id,
    strict_int,
    utc_date,
)


def _apply(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


STRICT_INT = [("200", 200), ("+5", 5), ("007", 7), (" 200", None), ("2.0", None), ("2147483648", None), ("", None),
              ("-2147483648", -2147483648), ("２００", None)]
LOG_TIME = [
    ("2019-04-01 11:52:04,488", dt.datetime(2019, 4, 1, 11, 52, 4)),
    ("2024-03-01 00:00:00", dt.datetime(2024, 3, 1)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-02-30 00:00:00", None), ("2023-02-29 00:00:00", None), ("2024-3-1 1:2:3", None), ("soon", None),
    ("2024-03-01 24:00:00", None), ("2024-03-01 23:60:00", None), ("2024-03-01 23:59:60", None),
    ("0000-01-01 00:00:00", None), ("2024-03-01T10:00:00", None),
]
ITEM_ID = [("/music/12.html", 12), ("/class/128.html", 0), ("/music/0.html", 0), ("/music/007.html", 7),
           ("/music/-3.html", -3), ("/musical/7.html", 7), ("/music/12.html?x=1", 12), ("/music/12.html/more", 12),
           ("/music/12.html?v=1.2", None), ("/music/12", None), ("/music/abc.html", None), ("/music", None),
           ("/MUSIC/7.html", 0), ("/music//1.html", None)]
HOST = [("http://a.example/s?q=1", "a.example"), ("https://A.example:8080/x", "A.example:8080"),
        ("http://a.example/?q=1", "a.example"), ("http://u@a.example/x", "u@a.example"), ("a.example/p/q", "p"),
        ("-", None), ("http://a.example", None), ("http://a.example/", None), ("http://a.example?q=1", None), ("", None)]
SONG_ID = [("d t [song:15]", "15"), ("d t [song:15]  ", "15"), ("d t [song:007]", "007"), ("d t id:15", "1"),
           ("d t id:5", ""), ("d t a:12:34]", "1"), ("d t id:", None), ("d t none", None), ("x [song:]", ""),
           ("", None)]
REQUEST = [("GET /x HTTP/1.1", "/x"), ("GET  /x", ""), (" GET", "GET"), ("GET", None), ("GET ", None), ("", None)]


@pytest.mark.parametrize(
    "expr, cases",
    [(strict_int, STRICT_INT), (parse_log_time, LOG_TIME), (item_id, ITEM_ID), (referrer_host, HOST),
     (song_id, SONG_ID), (request_url, REQUEST)],
    ids=["strict_int", "parse_log_time", "item_id", "referrer_host", "song_id", "request_url"],
)
def test_expression_cases(spark, expr, cases):
    assert _apply(spark, expr, [c for c, _ in cases]) == [e for _, e in cases]


def test_day_labels_and_minutes(spark):
    assert _apply(spark, parse_day_label, ["20240301_7", "20240230_7", "2024031", "", "abcdefgh"]) == [
        dt.date(2024, 3, 1), None, None, None, None]
    ts = [dt.datetime(2024, 3, 1, 23, 59, 59), dt.datetime(2024, 3, 2, 0, 0)]
    assert _apply(spark, minute_label, ts, "timestamp") == ["202403012359", "202403020000"]
    assert _apply(spark, utc_date, ts, "timestamp") == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
