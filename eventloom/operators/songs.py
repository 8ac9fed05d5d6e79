"""Song engagement: structure play, like and comment logs and count them.

A song-log line starts with ``yyyy-MM-dd HH:mm:ss`` (often followed by
``,SSS``) and ends with a ``label:<id><closing character>`` token such as
``[song:8412]``.  The action is not in the line; it follows from the topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import decode_line, floor_to, parse_log_time, song_id, utc_date, utc_instant
from eventloom.operators.common import in_chunks, settled
from eventloom.sources.tables import MESSAGE_KEY, distinct_messages

# Action of each song topic.
SONG_TOPICS = {"song_play": "play", "song_like": "like", "song_comment": "comment"}

SONG_ERRORS = ("time", "id")

PLAYS_WINDOW = "1 hour"
PLAYS_SLIDE = "10 minutes"
SLIDE_SECONDS = 10 * 60
WINDOW_SECONDS = 60 * 60


def topic_action(topic: Column) -> Column:
    """Action ('play', 'like', 'comment') named by a song topic."""
    expr = None
    for name, action in SONG_TOPICS.items():
        expr = F.when(topic == name, F.lit(action)) if expr is None else expr.when(topic == name, F.lit(action))
    return expr


def parse_songs(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Structure song-log messages, one output row per input row.

    Output: ``topic, kafka_partition, msg_offset, kafka_ts, line, ts, day,
    song_id, action, error``.  ``error`` is 'time' when the line does not
    start with a real time, else 'id' when it has no song id, else NULL;
    ``ts``, ``day`` and ``song_id`` are NULL on error rows.  Columns in ``keep`` are passed on.
    """
    parsed = (
        messages.withColumn("line", decode_line(F.col("msg_value")))
        .withColumn("_ts", parse_log_time(F.col("line")))
        .withColumn("_song", song_id(F.col("line")))
    )
    error = F.when(F.col("_ts").isNull(), F.lit("time")).when(F.col("_song").isNull(), F.lit("id"))
    with_error = parsed.withColumn("error", error)
    ok = F.col("error").isNull()
    return settled(
        with_error,
        [*MESSAGE_KEY, "kafka_ts", *keep],
        F.col("line"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, utc_date(F.col("_ts"))).alias("day"),
        F.when(ok, F.col("_song")).alias("song_id"),
        topic_action(F.col("topic")).alias("action"),
        F.col("error"),
    )


def song_events(messages: DataFrame) -> DataFrame:
    """One structured row per distinct song message."""
    return parse_songs(distinct_messages(messages))


def song_rejects(events: DataFrame) -> DataFrame:
    """Song events that carry an error, with their line and action."""
    return events.where(F.col("error").isNotNull()).select(*MESSAGE_KEY, "line", "action", "error")


def distinct_song_events(events: DataFrame, *columns: str, action: str | None = None) -> DataFrame:
    """Valid song events projected to ``columns``, one row per distinct message.

    Projecting and filtering before deduplication keeps the shuffle narrow;
    copies are identical rows, so the result is the same.
    """
    valid = events.where(F.col("error").isNull())
    if action is not None:
        valid = valid.where(F.col("action") == action)
    return distinct_messages(valid.select(*MESSAGE_KEY, *columns))


def daily_song_counts(events: DataFrame, action: str) -> DataFrame:
    """Valid events of ``action`` per event day and song: ``day, song_id, <action>_count``."""
    return (
        events.where(F.col("action") == action)
        .groupBy("day", "song_id")
        .agg(F.count(F.lit(1)).alias(f"{action}_count"))
    )


def daily_song_engagement(events: DataFrame) -> DataFrame:
    """Plays, likes and comments per day and song in one aggregation.

    One shuffle with conditional counts replaces three aggregations and the
    outer joins that would combine them; absent actions count 0.
    """
    counts = [
        F.count_if(F.col("action") == action).alias(f"{action}_count") for action in ("play", "like", "comment")
    ]
    return events.groupBy("day", "song_id").agg(*counts)


def song_charts(plays: DataFrame, n: int = 100) -> DataFrame:
    """Songs of each day's ``n`` first ranks, with the rank they had the day before.

    Input: ``daily_song_counts`` of plays.  A rank is 1 plus the number of songs
    with more plays that day, so it follows from how many songs have each play count.
    Only these few numbers are put in order, not the songs.  Ties at the last rank all stay;
    ``previous_rank`` may exceed ``n`` and is NULL for a song without a play the day before.
    """
    sizes = plays.groupBy("day", "play_count").agg(F.count(F.lit(1)).alias("songs"))
    above = Window.partitionBy("day").orderBy(F.desc("play_count")).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1
    ranks = sizes.select("day", "play_count", rank.alias("chart_rank"))
    next_day = F.date_add("day", 1).alias("day")
    before = plays.select(next_day, "song_id", F.col("play_count").alias("count_before"))
    ranks_before = ranks.select(
        next_day, F.col("play_count").alias("count_before"), F.col("chart_rank").alias("previous_rank")
    )
    return (
        plays.join(ranks.where(F.col("chart_rank") <= n), ["day", "play_count"])
        .join(before, ["day", "song_id"], "left")
        .join(ranks_before, ["day", "count_before"], "left")
        .select("day", "song_id", "chart_rank", "play_count", "previous_rank")
    )


def sliding_plays(
    plays: DataFrame, size: str = PLAYS_WINDOW, slide: str = PLAYS_SLIDE, time_col: str = "ts"
) -> DataFrame:
    """Plays per song in sliding, epoch-aligned windows of ``time_col``.

    With the defaults each play falls in six one-hour windows.  ``day`` is the
    play's event day, so a window spanning midnight has one row per day.
    Spark expands each row into its windows before the partial aggregate.
    Works on streams too (with a watermark on ``time_col``).
    """
    return (
        plays.groupBy(F.window(time_col, size, slide).alias("w"), "day", "song_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(F.col("w.end").alias("window_end"), "day", "song_id", "play_count")
    )


def play_slots(plays: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Plays per slide interval, day and song: ``slot`` (interval start), ``day, song_id, plays``.

    Every sliding window is a union of whole slots, so windows, the latest
    play's slot and the last-window table can all be derived from this one
    pre-aggregated table instead of from raw plays.
    """
    return plays.groupBy(floor_to(F.col("ts"), slide_seconds).alias("slot"), "day", "song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )


def windows_from_slots(
    slots: DataFrame, window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Sliding windows summed from slot counts: each slot lands in window_seconds / slide_seconds windows."""
    per_window = window_seconds // slide_seconds
    ends = F.sequence(F.lit(1), F.lit(per_window))
    expanded = slots.select(
        F.explode(ends).alias("k"), "slot", "day", "song_id", "plays"
    ).select(
        F.timestamp_seconds(F.unix_seconds("slot") + F.col("k") * slide_seconds).alias("window_end"),
        "day",
        "song_id",
        "plays",
    )
    return expanded.groupBy("window_end", "day", "song_id").agg(F.sum("plays").cast("bigint").alias("play_count"))


def default_as_of(slots: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> Column:
    """First slide boundary strictly after the latest play, as a scalar subquery over slots."""
    latest = slots.agg(F.max(F.unix_seconds("slot")).alias("s")).scalar()
    return F.timestamp_seconds(latest + slide_seconds)


def _boundary(as_of, slide_seconds: int) -> Column:
    secs = F.unix_seconds(utc_instant(as_of))
    return secs - F.pmod(secs, F.lit(slide_seconds))


def recent_plays(
    slots: DataFrame,
    as_of=None,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Plays per day and song in the window ending at the last slide boundary.

    Input: ``play_slots`` output.  ``b`` is the latest boundary not after
    ``as_of`` (default: the first boundary after the latest play); plays with
    ``ts`` in ``[b - window, b)`` count.  Songs quiet in that window have no row.
    """
    as_of_col = default_as_of(slots, slide_seconds) if as_of is None else as_of
    end = _boundary(as_of_col, slide_seconds)
    start = F.unix_seconds("slot")
    return (
        slots.where((start >= end - window_seconds) & (start < end))
        .groupBy("day", "song_id")
        .agg(F.sum("plays").cast("bigint").alias("play_count"))
    )


def recent_plays_stale(windows: DataFrame, as_of) -> DataFrame:
    """The last-window table as an overwrite-only writer leaves it.

    Over sliding-window rows ended by ``as_of``, each (day, song) keeps the
    count of its latest window; nothing is ever removed, so a song that went
    quiet keeps its last count.  ``max_by`` is a partial aggregate, so a hot
    song costs one row per map partition.
    """
    return (
        windows.where(F.col("window_end") <= utc_instant(as_of))
        .groupBy("day", "song_id")
        .agg(
            F.max_by("play_count", "window_end").alias("play_count"),
            F.max("window_end").alias("last_window_end"),
        )
    )


def song_counter_rows(events: DataFrame, action: str) -> DataFrame:
    """Daily counter rows of one song job: ``row_key`` yyyyMMdd_song and ``<action>_count``."""
    counts = daily_song_counts(events, action)
    return counts.select(
        F.concat(F.date_format("day", "yyyyMMdd"), F.lit("_"), F.col("song_id")).alias("row_key"),
        f"{action}_count",
    ).groupBy("row_key").agg(F.sum(f"{action}_count").alias(f"{action}_count"))


def listener(line: Column) -> Column:
    """Who acted in a song-log line: the piece after the first piece 'user'; NULL or empty if there is none."""
    pieces = F.split(line, " ")
    place = F.array_position(pieces, "user").cast("int")
    return F.when(place > 0, F.get(pieces, place))


#: Plays are put in order in chunks of this length.
PLAY_CHUNK = 24 * 60 * 60


def next_songs(plays: DataFrame, within_seconds: int = 30 * 60, n: int = 10) -> DataFrame:
    """For every song, the ``n`` songs that listeners most often play next: ``song_id, next_rank, next_id, times, share``.

    Input: one row per play with ``listener, ts, song_id``.  A step leads from one play of a listener to the next if the
    songs differ and lie at most ``within_seconds`` apart; plays at the same time are ordered by song.  ``share`` is of all
    steps from the song.  Equal ``times`` are ranked by ``next_id``.  A listener's plays are put in order day by day.
    """
    in_order = Window.partitionBy("listener", "chunk").orderBy("ts", "song_id")
    near = in_chunks(plays.select("listener", "ts", "song_id"), "ts", PLAY_CHUNK, before=within_seconds)
    steps = near.select(
        "own", F.col("song_id").alias("next_id"), F.lag("song_id").over(in_order).alias("song_id"),
        (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_order))).alias("gap"),
    ).where(F.col("own") & (F.col("song_id") != F.col("next_id")) & (F.col("gap") <= within_seconds * 1_000_000))
    times = steps.groupBy("song_id", "next_id").agg(F.count(F.lit(1)).alias("times"))
    rank = F.row_number().over(Window.partitionBy("song_id").orderBy(F.desc("times"), "next_id"))
    top = times.withColumn("next_rank", rank).where(F.col("next_rank") <= n)
    every = times.groupBy("song_id").agg(F.sum("times").alias("every"))
    return top.join(every, "song_id").select("song_id", "next_rank", "next_id", "times", (F.col("times") / F.col("every")).alias("share"))


def listener_reactions(events: DataFrame) -> DataFrame:
    """How many listeners of each song liked it or commented on it, at or after their first play of it.

    Input: song events with ``listener, song_id, action, ts``; repeated ones change nothing.  One pass finds each
    listener's first play and last like and comment of each song.
    """

    def when(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("ts"))

    pairs = events.groupBy("song_id", "listener").agg(
        F.min(when("play")).alias("played"), F.max(when("like")).alias("liked"), F.max(when("comment")).alias("commented")
    )
    return pairs.where(F.col("played").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.col("liked") >= F.col("played")).alias("likers"),
        F.count_if(F.col("commented") >= F.col("played")).alias("commenters"),
    )
