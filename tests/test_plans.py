"""Physical plan checks: JVM-only evaluation, pruned scans, partial aggregation, broadcast blocklist."""

from __future__ import annotations

import inspect

import pytest

from eventloom.plans import clickstream, quality, songs, store, text

MODULES = [clickstream, songs, store, text, quality]
JOBS = [
    (m, name)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation_and_no_unused_columns(spark, folder, module, name):
    plan = _plan(getattr(module, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    assert "msg_key:binary" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [clickstream.daily_clicks, songs.daily_plays, text.running_word_counts,
                                 store.counter_totals, clickstream.daily_referrer_clicks])
def test_counts_aggregate_before_the_shuffle(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "partial_count" in plan or "partial_sum" in plan


def test_blocklist_is_broadcast(spark, folder):
    df = text.blocklist_filter(spark, folder)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_preview_limits_rows_before_the_shuffle(spark, folder):
    plan = _plan(text.batch_preview(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, folder):
    plan = _plan(text.socket_word_counts(spark, folder))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,socket)]" in plan


def test_parse_stays_in_one_codegen_stage(spark, folder):
    import re

    df = clickstream.daily_clicks(spark, folder)
    df.collect()
    plan = _plan(df)
    stages = {m.group(2): m.group(1) for m in re.finditer(r"\*\((\d+)\) (Generate|Filter) ", plan)}
    assert set(stages) == {"Generate", "Filter"} and stages["Generate"] == stages["Filter"]


@pytest.mark.parametrize("job", [songs.daily_plays, songs.daily_likes, songs.daily_comments, songs.sliding_plays])
def test_topic_filter_reaches_the_scan(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().toString()
    assert "EqualTo(topic,song_" in plan
