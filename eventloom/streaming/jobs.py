"""Micro-batch streaming jobs.

Every job takes a streaming DataFrame from ``eventloom.sources`` and a
checkpoint folder, and returns the started ``StreamingQuery``.  Offsets
(or the list of files already read) live in the checkpoint, so a stopped
job resumes where it left off.  Jobs that keep counters write each
micro-batch's increments to the ``batch_id=<n>`` partition of a Parquet
table (``eventloom.streaming.storage``): a retried or replayed batch
overwrites its own partition and never counts twice.

Re-delivered copies of a message carry the same (topic, partition, offset).
The counter jobs remember which ranges of offsets they have processed
(``<store>/offsets``) and treat any message inside one as a re-delivery.  Unlike a
watermark, this never drops an original message that arrives late or out of order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventloom.functions import floor_to, utc_date, utc_instant
from eventloom.operators import access as acc
from eventloom.operators import clicks as clk
from eventloom.operators import songs as sg
from eventloom.operators import text as tx
from eventloom.sources.tables import MESSAGE_KEY
from eventloom.streaming.sinks import console_preview
from eventloom.streaming.storage import folder_names, read_counts, write_batch

# Ranges of offsets processed per topic partition, kept per batch.
OFFSET_MARKS = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("block", LongType()),
        StructField("first_offset", LongType()),
        StructField("last_offset", LongType()),
    ]
)

# What a job has read of each topic partition, kept per batch.
PROGRESS = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("highest_offset", LongType()),
        StructField("new_messages", LongType()),
        StructField("repeated_rows", LongType()),
    ]
)

# Processed offsets are kept as ranges inside blocks of this many offsets.
OFFSET_BLOCK = 1_000_000

CLICK_TRIGGER = "60 seconds"
SONG_TRIGGER = "5 seconds"
RECENT_PLAYS_TRIGGER = "10 minutes"
TEXT_TRIGGER = "5 seconds"


def start(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    available_now: bool = False,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch of ``stream``.

    ``every`` is the trigger interval; ``available_now=True`` processes what
    is there now and stops, which serves backfills and tests.  ``partitions``
    sets the shuffle width of the per-batch work (see ``start_with_partitions``).
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return start_with_partitions(writer, stream.sparkSession, partitions)


def start_with_partitions(writer, spark, partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query, optionally with its own shuffle width.

    A new query copies the session configuration when it starts; its
    micro-batches, their ``foreachBatch`` work and its state all use that
    copy, and a stateful query keeps the shuffle width of its first batch in
    its checkpoint.  The width is therefore applied only while the query
    starts and the session is left as it was.  Micro-batches do not coalesce
    partitions adaptively, so a small stream wants a small width; a large
    one enough partitions that each holds a manageable share.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _in_batch(batch: DataFrame, work: Callable[[DataFrame], None]) -> None:
    """Run ``work`` on a persisted batch, so several outputs share one parse."""
    batch.persist()
    try:
        work(batch)
    finally:
        batch.unpersist()


def _left_by(spark, store: str, table: str, batch_id: int, schema: StructType) -> DataFrame | None:
    """What batch ``batch_id`` left in a bookkeeping table of ``store``; None before the first batch."""
    path = f"{store}/{table}/batch_id={int(batch_id)}"
    return spark.read.schema(schema).parquet(path) if folder_names(spark, path) else None


def tagged_messages(messages: DataFrame, store: str, batch_id: int) -> DataFrame:
    """One row per message of the batch, with its number of ``copies`` and whether it was ``seen`` before.

    A message was seen if its offset lies in a range that earlier batches
    processed, so messages may arrive in any order of offsets.
    """
    tagged = messages.groupBy(*messages.columns).agg(F.count(F.lit(1)).alias("copies"))
    marks = _left_by(messages.sparkSession, store, "offsets", batch_id - 1, OFFSET_MARKS)
    if marks is None:
        return tagged.withColumn("seen", F.lit(False))
    new, old = tagged.alias("new"), marks.alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("topic", "kafka_partition")]
    same.append(F.floor(F.col("new.msg_offset") / OFFSET_BLOCK) == F.col("old.block"))
    same.append(F.col("new.msg_offset").between(F.col("old.first_offset"), F.col("old.last_offset")))
    # Ranges don't overlap, so a message meets at most one.
    return new.join(old, same, "left").select("new.*", F.col("old.block").isNotNull().alias("seen"))


def save_marks(fresh: DataFrame, store: str, batch_id: int) -> None:
    """Record the ranges of offsets processed up to and including this batch.

    ``fresh`` holds the batch's messages that no earlier batch processed.  Adjoining ranges of a block
    merge, so a partition without gaps keeps one row per block.
    """
    offset = F.col("msg_offset")
    added = fresh.select(
        "topic", "kafka_partition", F.floor(offset / OFFSET_BLOCK).alias("block"),
        offset.alias("first_offset"), offset.alias("last_offset"),
    )
    block = ["topic", "kafka_partition", "block"]
    ordered = Window.partitionBy(*block).orderBy("first_offset")
    before = _left_by(fresh.sparkSession, store, "offsets", batch_id - 1, OFFSET_MARKS)
    reached = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    ranges = (
        (added.unionByName(before) if before else added)
        .withColumn("opens", opens)
        .withColumn("range", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*block, "range")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    )
    write_batch(ranges.drop("range"), f"{store}/offsets", batch_id)


def save_progress(tagged: DataFrame, store: str, batch_id: int) -> None:
    """Record how far each topic partition has been read and what this batch held of it.

    A partition stays listed, with the highest offset ever read, in batches that
    hold nothing of it.  ``new_messages`` counts messages that no earlier batch had, also
    those below the highest offset; ``repeated_rows`` counts the batch's other rows.
    """
    partition = ["topic", "kafka_partition"]
    new = F.count_if(~F.col("seen"))
    here = tagged.groupBy(*partition).agg(
        F.max("msg_offset").alias("highest_offset"), new.alias("new_messages"),
        (F.sum("copies") - new).alias("repeated_rows"),
    )
    before = _left_by(tagged.sparkSession, store, "progress", batch_id - 1, PROGRESS)
    if before is not None:
        idle = before.withColumns({"new_messages": F.lit(0), "repeated_rows": F.lit(0)})
        here = here.unionByName(idle).groupBy(*partition).agg(
            F.max("highest_offset").alias("highest_offset"), F.sum("new_messages").alias("new_messages"),
            F.sum("repeated_rows").alias("repeated_rows"),
        )
    write_batch(here.coalesce(1), f"{store}/progress", batch_id)  # one row per topic partition


def once_per_message(
    store: str,
    work: Callable[[DataFrame, int], None],
    parse: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Wrap per-batch ``work`` so it sees each message once across batches and replays.

    The batch is persisted, so the source is read once for ``work``, the new
    offset marks (``<store>/offsets``) and the progress (``<store>/progress``).  These
    are written only after ``work`` succeeds, so a batch that fails part-way is
    replayed against the same marks.

    With ``parse``, which gets the messages and the names of columns to pass on, the
    batch is persisted as parsed and ``work`` gets it so.
    """

    def run(messages: DataFrame, batch_id: int) -> None:
        def process(tagged: DataFrame) -> None:
            fresh = tagged.where(~F.col("seen")).drop("seen", "copies")
            work(fresh, batch_id)
            save_marks(fresh, store, batch_id)
            save_progress(tagged, store, batch_id)

        columns = messages.select("topic", "kafka_partition", "msg_offset", "kafka_ts", "msg_value")
        tagged = tagged_messages(columns, store, batch_id)
        if parse:
            # Messages seen before are only counted, so their text is not parsed again.
            text = F.when(~F.col("seen"), F.col("msg_value"))
            tagged = parse(tagged.withColumn("msg_value", text), ["copies", "seen"])
        _in_batch(tagged, process)

    return run


def fan_out(
    prepare: Callable[[DataFrame], DataFrame], outputs: dict[str, Callable[[DataFrame], DataFrame]], store: str
) -> Callable[[DataFrame, int], None]:
    """Per-batch work that feeds several result tables from one prepared batch.

    ``prepare`` runs once per batch and its result is persisted; each entry of
    ``outputs`` derives one table from it, written as partition
    ``batch_id=<n>`` of ``<store>/<name>``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        def work(prepared: DataFrame) -> None:
            for name, derive in outputs.items():
                write_batch(derive(prepared), f"{store}/{name}", batch_id)

        _in_batch(prepare(batch), work)

    return run


# The counter tables of the clickstream job.
CLICK_TABLES = ("daily_clicks", "daily_referrer_clicks", "click_trend")


def _line_of_rejects(parsed: DataFrame) -> DataFrame:
    """Parsed messages that keep their line only if it is rejected: no other output reads it."""
    return parsed.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))


def parsed_clicks(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What ``clickstream_batch`` reads of parsed access-log messages, and the columns in ``keep``."""
    return _line_of_rejects(acc.parse_access(messages, keep=keep)).drop("url")


def clickstream_batch(store: str, parsed: bool = False) -> Callable[[DataFrame, int], None]:
    """The per-batch work of the clickstream job, writing under ``store``.

    Writes the batch's rejected lines to ``<store>/rejects`` and its
    increments to the three counter tables ``<store>/daily_clicks``,
    ``<store>/daily_referrer_clicks`` and ``<store>/click_trend``
    (``row_key``, ``click_count``), each as partition ``batch_id=<n>``.  The
    batch is parsed once and the counters are aggregated once, then split.
    ``parsed`` says that batches come persisted, as ``parsed_clicks`` gives them.
    """

    def counters(events: DataFrame) -> DataFrame:
        return clk.click_counter_rows(acc.with_host(acc.valid_clicks(events)))

    def split(rows: DataFrame, batch_id: int) -> None:
        for table in CLICK_TABLES:
            part = rows.where(F.col("counter_table") == table).select("row_key", "click_count")
            write_batch(part, f"{store}/{table}", batch_id)

    def work(events: DataFrame, batch_id: int) -> None:
        write_batch(acc.access_rejects(events), f"{store}/rejects", batch_id)
        _in_batch(counters(events), lambda rows: split(rows, batch_id))

    def run(messages: DataFrame, batch_id: int) -> None:
        _in_batch(parsed_clicks(messages), lambda events: work(events, batch_id))

    return work if parsed else run


def clickstream_job(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    every: str = CLICK_TRIGGER,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Consume access-log messages and keep daily, per-referrer and 30-minute click counters."""
    work = once_per_message(store, clickstream_batch(store, parsed=True), parsed_clicks)
    return start(messages, work, checkpoint, every, available_now, partitions=partitions)


# Plays per ten-minute slot, day and song: every last-hour table is a sum of six slots.
PLAY_SLOTS = StructType(
    [
        StructField("slot", TimestampType()),
        StructField("day", DateType()),
        StructField("song_id", StringType()),
        StructField("plays", LongType()),
    ]
)


def last_hour(spark, store: str, as_of) -> DataFrame:
    """Plays per day and song in the hour that ends at the last ten-minute boundary not after ``as_of``.

    Summed from the slots that the play job keeps, so plays count however late
    they arrived.  Songs without a play in that hour have no row.
    """
    slots = read_counts(spark, f"{store}/play_slots", PLAY_SLOTS, ["slot", "day", "song_id"], "plays")
    end = floor_to(utc_instant(as_of), sg.SLIDE_SECONDS)
    start = F.timestamp_seconds(F.unix_seconds(end) - sg.WINDOW_SECONDS)
    # Follows from the slots, but Parquet files can be skipped by their days only.
    near = slots.where(F.col("day").between(utc_date(start), utc_date(end)))
    return sg.recent_plays(near, as_of).select("day", "song_id", end.alias("window_end"), "play_count")


def parsed_song_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What ``song_batch`` reads of parsed song messages, and the columns in ``keep``."""
    return _line_of_rejects(sg.parse_songs(messages, keep))


def song_batch(
    store: str, action: str, preview: bool = True, parsed: bool = False
) -> Callable[[DataFrame, int], None]:
    """The per-batch work of a song job: message count, rejects and daily counter increments.

    The play job also adds the batch's plays to their ten-minute slots
    (``<store>/play_slots``) and, whenever arrivals have passed another ten-minute
    boundary, puts the last hour's plays into ``<store>/recent_plays``.
    ``parsed`` says that batches come persisted, as ``parsed_song_events`` gives them.
    """
    put = None

    def keep_recent_plays(plays: DataFrame, batch_id: int, arrived: int | None) -> None:
        nonlocal put
        write_batch(sg.play_slots(plays), f"{store}/play_slots", batch_id)
        boundary = None if arrived is None else arrived - arrived % sg.SLIDE_SECONDS
        if boundary is not None and (put is None or boundary > put):
            table = last_hour(plays.sparkSession, store, F.timestamp_seconds(F.lit(boundary)))
            write_batch(table, f"{store}/recent_plays", batch_id)
            put = boundary

    def work(events: DataFrame, batch_id: int) -> None:
        batch = events.agg(F.count(F.lit(1)).alias("total"), F.max(F.unix_seconds("kafka_ts")).alias("arrived")).first()
        if preview:
            print(f"batch {batch_id}: {batch.total} messages")
        rejects = events.where(F.col("error").isNotNull())
        write_batch(rejects.select(*MESSAGE_KEY, "kafka_ts", "line", "action", "error"), f"{store}/rejects", batch_id)
        valid = events.where(F.col("error").isNull())
        write_batch(sg.song_counter_rows(valid, action), f"{store}/counters", batch_id)
        if action == "play":
            keep_recent_plays(valid, batch_id, batch.arrived)

    def run(messages: DataFrame, batch_id: int) -> None:
        _in_batch(parsed_song_events(messages), lambda events: work(events, batch_id))

    return work if parsed else run


def song_job(
    messages: DataFrame,
    action: str,
    store: str,
    checkpoint: str,
    every: str = SONG_TRIGGER,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Consume one song topic and keep per-day counters of ``action`` per song; plays also fill the last-hour table."""
    topic = {v: k for k, v in sg.SONG_TOPICS.items()}[action]
    mine = messages.where(F.col("topic") == topic)
    work = once_per_message(store, song_batch(store, action, parsed=True), parsed_song_events)
    return start(mine, work, checkpoint, every, available_now, partitions=partitions)


def recent_plays_job(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    every: str = RECENT_PLAYS_TRIGGER,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the sliding one-hour play windows, each written once when it closes.

    The event-time watermark trails the latest play by ``lateness``; a window
    is emitted when the watermark passes its end, and plays arriving after
    their windows closed are dropped.  Windows are upserted into
    ``<store>/windows`` keyed by (window_end, day, song_id).
    """
    plays = sg.parse_songs(messages.where(F.col("topic") == "song_play"))
    valid = plays.where(F.col("error").isNull()).select(*MESSAGE_KEY, "ts", "day", "song_id")
    # Each play is first assigned to its windows: a late play is then lost only
    # from windows that have closed, and copies are dropped window by window.
    placed = valid.withWatermark("ts", lateness).select(
        *MESSAGE_KEY, F.window("ts", sg.PLAYS_WINDOW, sg.PLAYS_SLIDE).alias("w"), "day", "song_id"
    )
    windows = (
        placed.dropDuplicates([*MESSAGE_KEY, "w"])
        .groupBy("w", "day", "song_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(F.col("w.end").alias("window_end"), "day", "song_id", "play_count")
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{store}/windows", batch_id)

    writer = (
        windows.writeStream.outputMode("append")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return start_with_partitions(writer, messages.sparkSession, partitions)


def blocklist_job(
    lines: DataFrame,
    blocklist: Callable[[SparkSession], DataFrame],
    store: str,
    checkpoint: str,
    seconds: int = 5,
    rows: int = 10,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Pass on the comma-separated lines of a stream whose key is on no blocklist entry.

    ``blocklist`` reads the entries (``blocked_key``) and is called for every batch,
    so new entries take effect with the next one.  Lines that pass go unchanged
    to ``<store>/lines`` and lines without a key to ``<store>/rejects``, each with the
    arrival interval (``batch_start``) it came in; ``rows`` rows of each batch are printed.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        def work(keyed: DataFrame) -> None:
            rejected = keyed.where(F.col("error").isNotNull())
            write_batch(rejected.select("batch_start", "value", "error"), f"{store}/rejects", batch_id)
            keyed = keyed.where(F.col("error").isNull())
            passed = tx.drop_blocked(keyed, blocklist(batch.sparkSession)).select("batch_start", "value")
            write_batch(passed, f"{store}/lines", batch_id)
            print(f"-------- batch {batch_id} --------")
            passed.show(rows, truncate=False)

        _in_batch(tx.with_batch_start(tx.line_keys(batch), "arrived_ts", seconds), work)

    return start(lines, run, checkpoint, f"{seconds} seconds", available_now, partitions=partitions)


def word_count_job(
    lines: DataFrame,
    checkpoint: str,
    time_col: str = "arrived_ts",
    seconds: int = 5,
    rows: int = 10,
    sink: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Word counts per arrival interval of ``seconds`` and micro-batch.

    A line counts in its own interval whenever it is read, so the counts of an
    interval add up over batches: store them with ``write_batch`` and read them
    with ``read_counts``.  By default each batch's counts are previewed on the
    console (``rows`` rows); ``sink`` replaces that.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = tx.batch_word_counts(batch, time_col, seconds)
        if sink:
            sink(counts, batch_id)
        else:
            print(f"-------- batch {batch_id} --------")
            counts.show(rows, truncate=False)

    return start(lines, run, checkpoint, f"{seconds} seconds", available_now, partitions=partitions)


def running_word_count_job(
    lines: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    changed_only: bool = False,
    every: str = TEXT_TRIGGER,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running word totals since the stream started, kept in checkpointed state.

    ``complete`` mode hands ``sink`` every total after each batch;
    ``changed_only=True`` uses ``update`` mode and hands over only the words
    that changed.  Totals are 64-bit and resume after a restart.
    """
    totals = tx.word_totals(lines)
    writer = (
        totals.writeStream.outputMode("update" if changed_only else "complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return start_with_partitions(writer, lines.sparkSession, partitions)


def kept_and_shown(table: str, rows: int = 10) -> Callable[[DataFrame, int], None]:
    """A sink that stores each batch as a partition of ``table`` and prints up to ``rows`` of its rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        def work(kept: DataFrame) -> None:
            write_batch(kept, table, batch_id)
            console_preview(rows, banner=True)(kept, batch_id)

        _in_batch(batch, work)

    return run


def sql_batches(query: str, view: str = "words", rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Per-batch work that exposes the batch's words as ``view`` and shows ``query``'s result.

    The view has one column, ``word``, with a row for each occurrence.
    """

    def run(lines: DataFrame, batch_id: int) -> None:
        result = tx.batch_sql(tx.line_words(lines), view, query)
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        print(f"-------- batch {batch_id} at {now} UTC --------")
        result.show(rows, truncate=False)

    return run


def message_count_batches(store: str | None = None, seconds: int = 5) -> Callable[[DataFrame, int], None]:
    """Per-batch work that prints how many messages the batch holds.

    With ``store`` it also adds them to the number of messages per arrival interval in ``<store>/volume``.
    Wrap it in ``once_per_message`` so that re-delivered messages don't count again.
    """

    def run(messages: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}: {tx.message_count(messages).first().total} messages")
        if store:
            arrived = tx.with_batch_start(messages, "kafka_ts", seconds)
            write_batch(arrived.groupBy("batch_start").agg(F.count(F.lit(1)).alias("total")), f"{store}/volume", batch_id)

    return run
