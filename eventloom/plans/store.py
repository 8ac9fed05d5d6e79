"""Batch jobs over the counter store's write log ``store_mutations`` and its readers.

The write log records every increment and put the streaming jobs sent,
with writer, batch id and attempt.  These jobs rebuild the store's current
state from it (re-run batches count once), answer reads, publish the
counters for batch readers and audit re-runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import day_label, parse_day_label
from eventloom.operators import access as acc
from eventloom.operators import clicks as clk
from eventloom.operators import counters as ct
from eventloom.operators import songs as sg
from eventloom.sources.tables import read_messages, read_table
from eventloom.streaming.storage import folder_names, newest_snapshot, publish_by_day, run_dir, write_snapshot, write_table

_MUTATION_COLUMNS = [
    "writer",
    "batch_id",
    "attempt",
    "table_name",
    "row_key",
    "family",
    "qualifier",
    "op",
    "amount",
    "cell_value",
    "written_ts",
]


def _mutations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_mutations", _MUTATION_COLUMNS)


def counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current counter values: effective increments summed per cell."""
    return ct.counter_totals(_mutations(spark, root))


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current cell values after effective puts."""
    return ct.latest_cells(_mutations(spark, root))


def counter_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Counter reads for every request; a missing counter reads 0."""
    requests = read_table(spark, root, "count_requests", ["request_id", "table_name", "row_key"])
    return ct.lookup_counts(ct.counter_totals(_mutations(spark, root)), requests)


def counter_table_publish(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish current 'info' counters to a day-partitioned Parquet table and read it back.

    ``path`` defaults to a fresh folder under the shared checkpoint folder.
    Re-publishing replaces whole day partitions and leaves other days.
    """
    target = path or run_dir(spark, "counter_table_publish")
    published = publish_by_day(ct.publishable_counters(ct.counter_totals(_mutations(spark, root))), target)
    return published.select("day", "table_name", "row_key", "qualifier", "total")


def counter_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per writer: batches, re-run batches, voided rows and effective rows."""
    return ct.replay_audit(_mutations(spark, root))


#: Counter table of the store that holds each counter of the clickstream job and of the song jobs.
CLICK_STORE = {
    "daily_clicks": "item_daily_clicks",
    "daily_referrer_clicks": "item_referrer_clicks",
    "click_trend": "item_click_trend",
}
SONG_STORE = {"play": "song_daily_plays", "like": "song_daily_likes", "comment": "song_daily_comments"}


def _named(column: str, names: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(part) for pair in names.items() for part in pair])[F.col(column)].alias("table_name")


def logged_counters(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The counters that the raw access and song messages give: ``table_name, row_key, total``.

    With ``days`` (first and last) only events of these days and the day before count, which is
    all that counters of these days need: a trend window may end on the day after its clicks.
    """

    def wanted(events: DataFrame) -> DataFrame:
        return events.where(F.col("day").between(days[0] - dt.timedelta(days=1), days[1])) if days else events

    events = wanted(acc.parse_access(read_messages(spark, root, "access_messages")))
    clicks = acc.with_host(acc.distinct_clicks(events, "ts", "day", "item_id", "referrer"))
    from_clicks = clk.click_counter_rows(clicks).select(
        _named("counter_table", CLICK_STORE), "row_key", F.col("click_count").alias("total")
    )
    songs = wanted(sg.parse_songs(read_messages(spark, root, "song_messages")))
    row_key = F.concat_ws("_", day_label(F.col("day")), "song_id").alias("row_key")
    from_songs = (
        sg.distinct_song_events(songs, "day", "song_id", "action")
        .select(_named("action", SONG_STORE), row_key)
        .groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("total"))
    )
    return from_clicks.unionByName(from_songs)


def _stored_counters(spark: SparkSession, root: str) -> DataFrame:
    """The click and song counters as stored: ``table_name, row_key, total``, qualifiers added up."""
    kept = [*CLICK_STORE.values(), *SONG_STORE.values()]
    totals = ct.counter_totals(_mutations(spark, root)).where((F.col("family") == "info") & F.col("table_name").isin(kept))
    return totals.groupBy("table_name", "row_key").agg(F.sum("total").alias("total"))


def counter_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every counter of the click and song tables as stored, beside the count that the raw messages give."""
    return ct.reconciled(_stored_counters(spark, root), logged_counters(spark, root))


def counter_backfill(
    spark: SparkSession, root: str, first_day: str = "2024-03-10", last_day: str = "2024-03-12", path: str | None = None
) -> DataFrame:
    """Rebuild the stored click and song counters of the days from ``first_day`` to ``last_day`` from the raw logs.

    The counters lie in a table partitioned by the day their key starts with, at ``path`` (default: a fresh folder in
    the shared checkpoint folder), which is first filled from the store if it doesn't exist.  The chosen days'
    partitions are replaced, also where the logs have nothing for them; all other data stay untouched, so a
    second run changes nothing.  ``source`` says where a counter comes from: 'logs' or 'store'.
    """
    target = path or run_dir(spark, "counter_backfill")
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)

    def by_day(counters: DataFrame, source: str) -> DataFrame:
        return counters.select(
            parse_day_label(F.col("row_key")).alias("day"), "table_name", "row_key", "total", F.lit(source).alias("source")
        )

    if not folder_names(spark, target):
        publish_by_day(by_day(_stored_counters(spark, root), "store"), target)
    logged = by_day(logged_counters(spark, root, (first, last)), "logs").where(F.col("day").between(first, last))
    rebuilt = write_table(logged, run_dir(spark, "logged_counters"))
    found = {row.day for row in rebuilt.select("day").distinct().collect()}  # chosen days only
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        if day not in found and f"day={day}" in folder_names(spark, target):
            rebuilt.where("false").drop("day").write.mode("overwrite").parquet(f"{target}/day={day}")
    return publish_by_day(rebuilt, target).drop("day")


def counter_compaction(spark: SparkSession, root: str, path: str | None = None, open_batches: int = 10) -> DataFrame:
    """Fold each writer's old batches of the write log into one row per cell, and return the log as then stored.

    Every run adds a version to the folder ``path`` (default: a fresh one in the shared checkpoint
    folder).  A version counts once it is complete, so readers see the old log or the
    new one, and an interrupted run changes nothing.
    """
    target = path or run_dir(spark, "counter_compaction")
    before = newest_snapshot(spark, target)
    write_snapshot(ct.folded_mutations(_mutations(spark, root), open_batches), target, before[0] + 1 if before else 0)
    return spark.read.parquet(newest_snapshot(spark, target)[1])


# SQL stating the result of each job above (DuckDB dialect, raw tables as views), used as a test oracle.
EFFECTIVE_MUTATIONS_SQL = """
WITH last AS (SELECT writer, batch_id, max(attempt) AS attempt FROM store_mutations GROUP BY writer, batch_id)
SELECT m.* FROM store_mutations m JOIN last USING (writer, batch_id, attempt)
"""

COUNTER_TOTALS_SQL = f"""
WITH eff AS ({EFFECTIVE_MUTATIONS_SQL})
SELECT table_name, row_key, family, qualifier, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS total
FROM eff WHERE op = 'increment' GROUP BY table_name, row_key, family, qualifier
"""

LATEST_CELLS_SQL = f"""
WITH eff AS ({EFFECTIVE_MUTATIONS_SQL})
SELECT table_name, row_key, family, qualifier,
       arg_max(cell_value, (batch_id, written_ts)) AS cell_value, max(batch_id) AS batch_id
FROM eff WHERE op = 'put' GROUP BY table_name, row_key, family, qualifier
"""

COUNTER_LOOKUP_SQL = f"""
WITH totals AS ({COUNTER_TOTALS_SQL}),
per_key AS (SELECT table_name, row_key, sum(total) AS value FROM totals WHERE family = 'info' GROUP BY 1, 2)
SELECT r.request_id, r.table_name, r.row_key, CAST(coalesce(p.value, 0) AS BIGINT) AS value
FROM count_requests r LEFT JOIN per_key p ON r.table_name = p.table_name AND r.row_key = p.row_key
"""

COUNTER_TABLE_PUBLISH_SQL = f"""
WITH totals AS ({COUNTER_TOTALS_SQL})
SELECT CASE WHEN regexp_full_match(substr(row_key, 1, 8), '[0-9]{{8}}')
            THEN CAST(try_strptime(substr(row_key, 1, 8), '%Y%m%d') AS DATE) END AS day,
       table_name, row_key, qualifier, total
FROM totals WHERE family = 'info'
"""

COUNTER_REPLAY_AUDIT_SQL = """
WITH last AS (SELECT writer, batch_id, max(attempt) AS top, count(DISTINCT attempt) AS attempts
              FROM store_mutations GROUP BY writer, batch_id)
SELECT m.writer, count(DISTINCT m.batch_id) AS batches,
       count(DISTINCT CASE WHEN l.attempts > 1 THEN m.batch_id END) AS rerun_batches,
       CAST(sum(CASE WHEN m.attempt < l.top THEN 1 ELSE 0 END) AS BIGINT) AS void_rows,
       CAST(sum(CASE WHEN m.attempt = l.top THEN 1 ELSE 0 END) AS BIGINT) AS effective_rows
FROM store_mutations m JOIN last l USING (writer, batch_id)
GROUP BY m.writer
"""

COUNTER_COMPACTION_SQL = f"""
WITH eff AS ({EFFECTIVE_MUTATIONS_SQL}),
edge AS (SELECT writer, batch_id FROM (SELECT DISTINCT writer, batch_id FROM store_mutations)
         QUALIFY row_number() OVER (PARTITION BY writer ORDER BY batch_id DESC) <= 10),
first_open AS (SELECT writer, min(batch_id) AS b FROM edge GROUP BY writer)
SELECT 'open' AS state, writer, batch_id, table_name, row_key, family, qualifier, op, amount, cell_value, written_ts
FROM eff JOIN first_open USING (writer) WHERE batch_id >= b
UNION ALL
SELECT 'folded', writer, max(batch_id), table_name, row_key, family, qualifier, op,
       CASE WHEN op = 'increment' THEN CAST(sum(coalesce(amount, 0)) AS BIGINT) END,
       CASE WHEN op = 'put' THEN last(cell_value ORDER BY batch_id) END, last(written_ts ORDER BY batch_id)
FROM eff JOIN first_open USING (writer) WHERE batch_id < b
GROUP BY writer, table_name, row_key, family, qualifier, op
"""
