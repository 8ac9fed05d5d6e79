"""The streaming jobs run over a whole message table, returning what they stored.

Each function reads a message table as a file stream, runs the streaming job
until the table is consumed (``availableNow``), and returns the job's
counter table as readers see it.  The result does not depend on how the
input is cut into micro-batches, on restarts, or on a batch being replayed.
Jobs write under a fresh folder inside the shared checkpoint folder unless a
``store`` folder is given; given one, they resume from its checkpoint.  A table
of more than ``BATCH_BYTES`` runs as several micro-batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventloom.functions import parse_day_label, utc_instant
from eventloom.operators import songs as sg
from eventloom.sources.streams import landed_tables, message_files
from eventloom.sources.tables import read_table, table_path
from eventloom.streaming import jobs
from eventloom.streaming.storage import fold_counts, publish_by_day, read_batches, read_counts, read_latest, run_dir

CLICK_COUNTERS = StructType([StructField("row_key", StringType()), StructField("click_count", LongType())])

#: Input of one micro-batch when a stored table runs as a stream.
BATCH_BYTES = 64 << 30

#: Rows of a stored table for each shuffle partition of its job.
PARTITION_ROWS = 500_000

PASSED_LINES = StructType([StructField("batch_start", TimestampType()), StructField("value", StringType())])

WINDOWS = StructType(
    [
        StructField("window_end", TimestampType()),
        StructField("day", DateType()),
        StructField("song_id", StringType()),
        StructField("play_count", LongType()),
    ]
)


def shuffle_width(spark: SparkSession, root: str, name: str) -> int:
    """Shuffle partitions for a job over table ``name``: one for each ``PARTITION_ROWS`` rows or split of its files.

    There is one per core at least.  A split of well-compressed files holds many times
    its size in rows, so splits alone would leave each task with too much of a large table.
    """
    table = spark.read.parquet(table_path(root, name))
    shares = -(-table.count() // PARTITION_ROWS)
    return max(spark.sparkContext.defaultParallelism, table.rdd.getNumPartitions(), shares)


def _song_counters(action: str) -> StructType:
    return StructType([StructField("row_key", StringType()), StructField(f"{action}_count", LongType())])


def read_click_counters(spark: SparkSession, store: str) -> DataFrame:
    """Current values of the clickstream job's three counter tables, as ``counter_table, row_key, click_count``."""
    tables = [
        read_counts(spark, f"{store}/{table}", CLICK_COUNTERS, ["row_key"], "click_count").select(
            F.lit(table).alias("counter_table"), "row_key", "click_count"
        )
        for table in jobs.CLICK_TABLES
    ]
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result


def read_song_counters(spark: SparkSession, store: str, action: str) -> DataFrame:
    """Current daily counters of a song job's store."""
    return read_counts(spark, f"{store}/counters", _song_counters(action), ["row_key"], f"{action}_count")


def fold_click_counters(spark: SparkSession, store: str, open_batches: int = 10) -> None:
    """Fold the old batches of a clickstream store's counter tables, so that readers meet one row per counter."""
    for table in jobs.CLICK_TABLES:
        fold_counts(spark, f"{store}/{table}", CLICK_COUNTERS, ["row_key"], "click_count", open_batches)


def fold_song_counters(spark: SparkSession, store: str, action: str, open_batches: int = 10) -> None:
    """The same for a song job's daily counters and, for plays, the ten-minute slots."""
    fold_counts(spark, f"{store}/counters", _song_counters(action), ["row_key"], f"{action}_count", open_batches)
    if action == "play":
        fold_counts(spark, f"{store}/play_slots", jobs.PLAY_SLOTS, ["slot", "day", "song_id"], "plays", open_batches)


def read_windows(spark: SparkSession, store: str) -> DataFrame:
    """Closed play windows stored by the recent-plays job."""
    return read_latest(spark, f"{store}/windows", WINDOWS, ["window_end", "day", "song_id"], "play_count").drop(
        "batch_id"
    )


def clickstream_counters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the clickstream job over ``access_messages`` and return its three counter tables."""
    store = store or run_dir(spark, "clickstream")
    query = jobs.clickstream_job(
        message_files(spark, root, "access_messages", max_bytes_per_trigger=BATCH_BYTES),
        store,
        f"{store}/checkpoint",
        available_now=True,
        partitions=shuffle_width(spark, root, "access_messages"),
    )
    query.awaitTermination()
    return read_click_counters(spark, store)


def _song_counters_run(spark: SparkSession, root: str, action: str, store: str | None) -> DataFrame:
    store = store or run_dir(spark, f"song_{action}")
    query = jobs.song_job(
        message_files(spark, root, "song_messages", max_bytes_per_trigger=BATCH_BYTES),
        action,
        store,
        f"{store}/checkpoint",
        available_now=True,
        partitions=shuffle_width(spark, root, "song_messages"),
    )
    query.awaitTermination()
    return read_song_counters(spark, store, action)


def song_play_counters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the song play job over ``song_messages`` and return its daily play counters."""
    return _song_counters_run(spark, root, "play", store)


def song_like_counters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the song like job over ``song_messages`` and return its daily like counters."""
    return _song_counters_run(spark, root, "like", store)


def song_comment_counters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the song comment job over ``song_messages`` and return its daily comment counters."""
    return _song_counters_run(spark, root, "comment", store)


def watermarked_sliding_plays(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the recent-plays job over ``song_messages`` and return the windows it closed."""
    store = store or run_dir(spark, "recent_plays")
    query = jobs.recent_plays_job(
        message_files(spark, root, "song_messages"),
        store,
        f"{store}/checkpoint",
        available_now=True,
        partitions=shuffle_width(spark, root, "song_messages"),
    )
    query.awaitTermination()
    return read_windows(spark, store)


def read_recent_plays(spark: SparkSession, store: str, as_of, keep_stale: bool = False) -> DataFrame:
    """The played-in-the-last-hour table kept by the recent-plays job, as of ``as_of``.

    Reads the closed windows the job stored.  By default only the window that
    ends at the last ten-minute boundary not after ``as_of`` counts; with
    ``keep_stale`` every song keeps the count of its latest window, as an
    overwrite-only table would.
    """
    windows = read_windows(spark, store)
    if keep_stale:
        return sg.recent_plays_stale(windows, as_of)
    secs = F.unix_seconds(utc_instant(as_of))
    boundary = F.timestamp_seconds(secs - F.pmod(secs, F.lit(sg.SLIDE_SECONDS)))
    return windows.where(F.col("window_end") == boundary).select("day", "song_id", "play_count")


def recent_plays_table(
    spark: SparkSession, root: str, as_of="2024-03-02 15:35:00", tables: int = 3, store: str | None = None
) -> DataFrame:
    """Run the song play job over ``song_landed_1`` and those after it, and read its last-hour table as of ``as_of``."""
    store = store or run_dir(spark, "recent_plays_table")
    for landed in range(1, tables + 1):
        jobs.song_job(
            landed_tables(spark, root, "song_landed", landed),
            "play",
            store,
            f"{store}/checkpoint",
            available_now=True,
            partitions=shuffle_width(spark, root, f"song_landed_{landed}"),
        ).awaitTermination()
    return jobs.last_hour(spark, store, as_of)


#: Store of each job of ``run_counter_jobs``, by the stream it reads.
COUNTER_JOBS = {"access": ["clicks"], "song": ["play", "like", "comment"]}


def run_counter_jobs(spark: SparkSession, root: str, store: str, tables: int = 3) -> None:
    """Run the clickstream job and the three song jobs over the landed tables, one micro-batch for each landing.

    The jobs run side by side and keep their stores in ``<store>/clicks``, ``/play``,
    ``/like`` and ``/comment``.
    """
    for landed in range(1, tables + 1):
        width = {source: shuffle_width(spark, root, f"{source}_landed_{landed}") for source in COUNTER_JOBS}
        access, songs = (landed_tables(spark, root, f"{source}_landed", landed) for source in COUNTER_JOBS)
        clicks = f"{store}/clicks"
        running = [jobs.clickstream_job(
            access, clicks, f"{clicks}/checkpoint", available_now=True, partitions=width["access"]
        )]
        for action in COUNTER_JOBS["song"]:
            kept = f"{store}/{action}"
            running.append(jobs.song_job(
                songs, action, kept, f"{kept}/checkpoint", available_now=True, partitions=width["song"]
            ))
        for query in running:
            query.awaitTermination()


def _kept_by_jobs(spark: SparkSession, store: str, table: str, schema: StructType) -> DataFrame:
    """Table ``table`` of every store of ``run_counter_jobs``, with the ``source`` read and the ``batch``, from 1."""
    parts = [
        read_batches(spark, f"{store}/{job}/{table}", schema).withColumn("source", F.lit(source))
        for source, names in COUNTER_JOBS.items()
        for job in names
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("batch", (F.col("batch_id") + 1).cast("int"))


REJECTS = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("line", StringType()),
        StructField("error", StringType()),
    ]
)


def stream_rejects(spark: SparkSession, root: str, tables: int = 3, store: str | None = None) -> DataFrame:
    """Run the counter jobs over the landed tables and return every line they could not parse.

    A message belongs to the batch it first landed in; copies that land later add nothing.
    """
    store = store or run_dir(spark, "stream_rejects")
    run_counter_jobs(spark, root, store, tables)
    return _kept_by_jobs(spark, store, "rejects", REJECTS).select("source", "batch", *REJECTS.names)


def offset_marks(spark: SparkSession, root: str, tables: int = 3, store: str | None = None) -> DataFrame:
    """Run the counter jobs over the landed tables and return how far each batch brought every topic partition."""
    store = store or run_dir(spark, "offset_marks")
    run_counter_jobs(spark, root, store, tables)
    return _kept_by_jobs(spark, store, "progress", jobs.PROGRESS).select("source", "batch", *jobs.PROGRESS.names)


def live_blocklist_filter(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the blocklist job over ``keyed_lines`` and return the lines it passed on, with their arrival interval."""
    store = store or run_dir(spark, "blocklist")
    jobs.blocklist_job(
        message_files(spark, root, "keyed_lines", max_bytes_per_trigger=BATCH_BYTES),
        lambda session: read_table(session, root, "blocked_keys", ["blocked_key"]),
        store,
        f"{store}/checkpoint",
        available_now=True,
        partitions=shuffle_width(spark, root, "keyed_lines"),
    ).awaitTermination()
    return read_batches(spark, f"{store}/lines", PASSED_LINES).drop("batch_id")


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines a clickstream or song job quarantined, with their reason and batch id."""
    return spark.read.option("basePath", f"{store}/rejects").parquet(f"{store}/rejects/batch_id=*")


def publish_click_counters(spark: SparkSession, store: str, path: str) -> DataFrame:
    """Fold a clickstream store's per-batch counters into a day-partitioned table at ``path``.

    The day is the ``yyyyMMdd`` that each row key starts with.  Only the days
    present are replaced, so the publish can run on a schedule next to the
    streaming job, and readers of ``path`` see a few files per day instead of
    one per micro-batch.
    """
    counters = read_click_counters(spark, store).select(
        parse_day_label(F.col("row_key")).alias("day"), "counter_table", "row_key", "click_count"
    )
    return publish_by_day(counters, path)
