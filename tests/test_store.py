"""Counter-store jobs against the brute-force model, plus the replay-safe table layout."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import model
import pytest
from helpers import rows
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventloom.operators import counters
from eventloom.plans import store
from eventloom.streaming import storage


def test_counter_totals(spark, tables):
    got = {(r.table_name, r.row_key, r.family, r.qualifier): r.total for r in store.counter_totals(spark, tables).collect()}
    assert got == model.counter_totals(tables)


def test_latest_cells(spark, tables):
    best = {}
    for r in model.mutations_effective(model.load(tables, "store_mutations")):
        if r["op"] != "put":
            continue
        key = (r["table_name"], r["row_key"], r["family"], r["qualifier"])
        if key not in best or (r["batch_id"], r["written_ts"]) > (best[key]["batch_id"], best[key]["written_ts"]):
            best[key] = r
    got = {(r.table_name, r.row_key, r.family, r.qualifier): (r.cell_value, r.batch_id)
           for r in store.latest_cells(spark, tables).collect()}
    assert got == {k: (v["cell_value"], v["batch_id"]) for k, v in best.items()}


def test_counter_lookup(spark, tables):
    totals = model.counter_totals(tables)
    per_key = defaultdict(int)
    for (table, key, family, _), total in totals.items():
        if family == "info":
            per_key[(table, key)] += total
    expected = {r["request_id"]: per_key.get((r["table_name"], r["row_key"]), 0)
                for r in model.load(tables, "count_requests")}
    got = {r.request_id: r.value for r in store.counter_lookup(spark, tables).collect()}
    assert got == expected


def test_publish_by_day(spark, tables, tmp_path):
    target = str(tmp_path / "published")
    got = store.counter_table_publish(spark, tables, target).collect()
    expected = {}
    for (table, key, family, qualifier), total in model.counter_totals(tables).items():
        if family != "info":
            continue
        try:
            day = dt.datetime.strptime(key[:8], "%Y%m%d").date() if key[:8].isdigit() and len(key) >= 8 else None
        except ValueError:
            day = None
        expected[(table, key, qualifier)] = (day, total)
    assert {(r.table_name, r.row_key, r.qualifier): (r.day, r.total) for r in got} == expected


def test_publish_replaces_only_its_days(spark, tmp_path):
    target = str(tmp_path / "days")
    schema = "day date, table_name string, row_key string, qualifier string, total bigint"
    first = [(dt.date(2024, 3, 1), "t", "20240301_1", "c", 5), (dt.date(2024, 3, 2), "t", "20240302_1", "c", 7)]
    storage.publish_by_day(spark.createDataFrame(first, schema), target)
    storage.publish_by_day(spark.createDataFrame([(dt.date(2024, 3, 2), "t", "20240302_1", "c", 9)], schema), target)
    got = {(r.day, r.total) for r in spark.read.parquet(target).collect()}
    assert got == {(dt.date(2024, 3, 1), 5), (dt.date(2024, 3, 2), 9)}


def test_replay_audit(spark, tables):
    rows = model.load(tables, "store_mutations")
    top = defaultdict(int)
    attempts = defaultdict(set)
    for r in rows:
        top[(r["writer"], r["batch_id"])] = max(top[(r["writer"], r["batch_id"])], r["attempt"])
        attempts[(r["writer"], r["batch_id"])].add(r["attempt"])
    expected = {}
    for r in rows:
        e = expected.setdefault(r["writer"], [set(), 0, 0])
        e[0].add(r["batch_id"])
        if r["attempt"] < top[(r["writer"], r["batch_id"])]:
            e[1] += 1
        else:
            e[2] += 1
    got = {r.writer: (r.batches, r.rerun_batches, r.void_rows, r.effective_rows)
           for r in store.counter_replay_audit(spark, tables).collect()}
    assert got == {
        w: (len(b), sum(1 for (ww, bid), a in attempts.items() if ww == w and len(a) > 1), void, eff)
        for w, (b, void, eff) in expected.items()
    }


COUNTS = StructType([StructField("row_key", StringType()), StructField("click_count", LongType())])


def test_counter_table_adds_and_replays(spark, tmp_path):
    table = str(tmp_path / "counts")
    once = {"20240229_71": 11, "20240229_72": 6, "20240301_71": 1}
    batch = spark.createDataFrame(list(once.items()), COUNTS)

    def totals() -> dict[str, int]:
        rows = storage.read_counts(spark, table, COUNTS, ["row_key"], "click_count").collect()
        return {r.row_key: r.click_count for r in rows}

    for batch_id in (0, 1, 1):
        storage.write_batch(batch, table, batch_id)
    assert totals() == {key: 2 * count for key, count in once.items()}
    storage.write_batch(spark.createDataFrame([], COUNTS), table, 1)
    assert totals() == once


def test_published_days_keep_their_type(spark, tmp_path):
    rows = spark.createDataFrame([(None, "undated")], "day date, row_key string")
    found = storage.publish_by_day(rows, str(tmp_path / "published"))
    assert dict(found.dtypes)["day"] == "date"
    assert [(r.day, r.row_key) for r in found.collect()] == [(None, "undated")]
    assert storage.publish_by_day(rows.limit(0), str(tmp_path / "none")).count() == 0


def test_upsert_table_keeps_latest(spark, tmp_path):
    table = str(tmp_path / "cells")
    storage.write_batch(spark.createDataFrame([("a", 5), ("b", 2)], COUNTS), table, 0)
    storage.write_batch(spark.createDataFrame([("a", 1)], COUNTS), table, 1)
    got = {r.row_key: r.click_count for r in storage.read_latest(spark, table, COUNTS, ["row_key"], "click_count").collect()}
    assert got == {"a": 1, "b": 2}


def test_empty_table_reads_as_no_rows(spark, tmp_path):
    assert storage.read_counts(spark, str(tmp_path / "none"), COUNTS, ["row_key"], "click_count").count() == 0


@pytest.mark.parametrize("name", ["x"])
def test_run_dirs_are_fresh(spark, name):
    assert storage.run_dir(spark, name) != storage.run_dir(spark, name)


def test_counter_reconciliation(spark, tables):
    stored, logged = defaultdict(int), defaultdict(int)
    kept = {**store.CLICK_STORE, **store.SONG_STORE}
    for (table, key, family, _), total in model.counter_totals(tables).items():
        if family == "info" and table in kept.values():
            stored[(table, key)] += total
    for (counter, key), n in model.click_counters(model.valid_clicks(tables)).items():
        logged[(kept[counter], key)] += n
    for e in model.song_events(tables):
        if e["error"] is None:
            logged[(kept[e["action"]], e["day"].strftime("%Y%m%d") + "_" + e["song_id"])] += 1
    got = {(r.table_name, r.row_key): (r.stored_total, r.logged_total, r.difference)
           for r in store.counter_reconciliation(spark, tables).collect()}
    assert got == {k: (stored[k], logged[k], stored[k] - logged[k]) for k in {*stored, *logged}}


def test_compaction_keeps_counters_and_cells(spark, tables, tmp_path):
    before = spark.read.parquet(f"{tables}/store_mutations.parquet")
    path = str(tmp_path / "log")
    folded = store.counter_compaction(spark, tables, path)
    assert folded.where("state = 'folded'").count() > 0
    log = folded.drop("state").withColumn("attempt", F.lit(1))
    for view in (counters.counter_totals, counters.latest_cells):
        assert rows(view(log)) == rows(view(before))
    assert rows(counters.folded_mutations(log).drop("state")) == rows(folded.drop("state"))
    # A later re-run of an open batch still replaces its rows.
    newest = before.where("writer = 'song_play'").agg(F.max("batch_id")).first()[0]
    rerun = before.where(f"writer = 'song_play' AND batch_id = {newest}").limit(1).withColumn("attempt", F.lit(9))
    assert rows(counters.counter_totals(log.unionByName(rerun))) == rows(counters.counter_totals(before.unionByName(rerun)))
    # Another run adds a version; one that never finished is not read.
    store.counter_compaction(spark, tables, path)
    (tmp_path / "log" / f"{7:019d}-unfinished").mkdir()
    assert storage.newest_snapshot(spark, path)[0] == 1


def test_folded_batches_read_as_before(spark, tmp_path):
    table = str(tmp_path / "counts")
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def write(batch_id, *found):
        storage.write_batch(spark.createDataFrame(found, schema), table, batch_id)

    def read():
        counts = rows(storage.read_counts(spark, table, schema, ["word"], "n"))
        return counts, rows(storage.read_latest(spark, table, schema, ["word"], "n"))

    for n in range(6):
        write(n, ("a", n), (None if n == 2 else f"w{n}", 1))
    before = read()
    assert storage.fold_counts(spark, table, schema, ["word"], "n", open_batches=2)
    assert rows(storage.read_counts(spark, table, schema, ["word"], "n")) == before[0]
    assert not storage.fold_counts(spark, table, schema, ["word"], "n", open_batches=2)
    write(5, ("a", 5), ("w5", 1))  # the last batch is replayed
    write(6, ("a", 10))
    assert rows(storage.read_counts(spark, table, schema, ["word"], "n"))[("a", 25)] == 1
    assert storage.fold_counts(spark, table, schema, ["word"], "n", open_batches=1)
    assert storage.read_batches(spark, table, schema).count() == 8  # a, w0 to w5 without w2, and null; then a again
    with pytest.raises(ValueError):
        storage.fold_counts(spark, table, schema, ["word"], "n", open_batches=0)


def test_folded_puts_keep_the_latest_value(spark, tmp_path):
    table = str(tmp_path / "cells")
    schema = StructType([StructField("cell", StringType()), StructField("value", StringType())])
    for n, found in enumerate([[("x", "1"), ("y", "old")], [("x", "2")], [("z", None)], [("y", "new")]]):
        storage.write_batch(spark.createDataFrame(found, schema), table, n)
    before = rows(storage.read_latest(spark, table, schema, ["cell"], "value"))
    assert storage.fold_latest(spark, table, schema, ["cell"], "value", open_batches=1)
    assert rows(storage.read_latest(spark, table, schema, ["cell"], "value")) == before
    assert before[("x", "2", 1)] == before[("y", "new", 3)] == before[("z", None, 2)] == 1


def test_counter_backfill(spark, tables, tmp_path):
    both = {(r.table_name, r.row_key): (r.stored_total, r.logged_total) for r in store.counter_reconciliation(spark, tables).collect()}
    stored = {key for key in both if key in {(t, k) for (t, k, family, _) in model.counter_totals(tables) if family == "info"}}

    def expected(first, last):
        chosen = {(dt.date(2024, 3, 1) + dt.timedelta(days=n)).strftime("%Y%m%d") for n in range(first - 1, last)}
        return Counter(
            [(*key, logged, "logs") for key, (_, logged) in both.items() if key[1][:8] in chosen and logged]
            + [(*key, both[key][0], "store") for key in stored if key[1][:8] not in chosen]
        )

    path = str(tmp_path / "counters")
    assert rows(store.counter_backfill(spark, tables, path=path)) == expected(10, 12)
    assert rows(store.counter_backfill(spark, tables, path=path)) == expected(10, 12)
    assert rows(store.counter_backfill(spark, tables, "2024-03-13", "2024-03-14", path)) == expected(10, 14)


def test_backfill_empties_days_without_logs(spark, data_dir, tmp_path):
    # A store whose only counter lies on a day long before the logs, made up for the test.
    path = str(tmp_path / "counters")
    row = (dt.date(2020, 1, 2), "item_daily_clicks", "20200102_7", 3, "store")
    storage.publish_by_day(spark.createDataFrame([row], "day date, table_name string, row_key string, total long, source string"), path)
    assert store.counter_backfill(spark, f"{data_dir}/sf0.001", "2020-01-01", "2020-01-03", path).count() == 0
