"""Batch jobs over the song activity table ``song_messages``.

The table holds the play, like and comment topics; the topic names the
action.  Counts use distinct messages (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import floor_to
from eventloom.operators import songs as sg
from eventloom.sources.tables import MESSAGE_KEY, distinct_messages, read_messages
from eventloom.streaming.storage import checkpointed, run_dir, write_table

SONG_TABLE = "song_messages"


def _parsed(spark: SparkSession, root: str, action: str | None = None) -> DataFrame:
    """Parsed song messages, of one action's topic only if ``action`` is given."""
    messages = read_messages(spark, root, SONG_TABLE)
    if action:
        messages = messages.where(F.col("topic") == next(t for t, a in sg.SONG_TOPICS.items() if a == action))
    return sg.parse_songs(messages)


def _plays(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return sg.distinct_song_events(_parsed(spark, root, "play"), *columns, action="play")


def song_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct song message as event time, song id and action, malformed ones marked."""
    return sg.song_events(read_messages(spark, root, SONG_TABLE))


def song_rejects(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Quarantine song messages that cannot be parsed, with the reason.

    The rejects are written to their own table at ``path`` (default: a fresh
    folder in the shared checkpoint folder) and returned as stored.
    """
    rejects = distinct_messages(sg.song_rejects(_parsed(spark, root)))
    return write_table(rejects, path or run_dir(spark, "song_rejects"))


def daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays per event day and song."""
    return sg.daily_song_counts(sg.distinct_song_events(_parsed(spark, root, "play"), "day", "song_id", "action"), "play")


def song_charts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Each day's ``n`` most played songs, with their rank and the rank they had the day before."""
    return sg.song_charts(daily_plays(spark, root), n)


def daily_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes per event day and song."""
    return sg.daily_song_counts(sg.distinct_song_events(_parsed(spark, root, "like"), "day", "song_id", "action"), "like")


def daily_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments per event day and song."""
    events = sg.distinct_song_events(_parsed(spark, root, "comment"), "day", "song_id", "action")
    return sg.daily_song_counts(events, "comment")


def daily_song_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Plays, likes and comments per event day and song, 0 where there were none."""
    return sg.daily_song_engagement(sg.distinct_song_events(_parsed(spark, root), "day", "song_id", "action"))


def _slots(spark: SparkSession, root: str) -> DataFrame:
    return sg.play_slots(_plays(spark, root, "ts", "day", "song_id"))


def sliding_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays per song in one-hour event-time windows sliding every ten minutes.

    Windows are summed from ten-minute slot counts, so the six-fold expansion
    runs over pre-aggregated rows rather than over every play.
    """
    return sg.windows_from_slots(_slots(spark, root))


def recent_plays(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Plays per day and song in the hour ending at the last ten-minute boundary.

    Without ``as_of`` the boundary follows the latest play; the slot counts
    are then checkpointed so the table is parsed once for both the boundary
    and the counts.
    """
    slots = _slots(spark, root)
    return sg.recent_plays(checkpointed(slots) if as_of is None else slots, as_of)


def recent_plays_stale(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The last-hour play table as an overwrite-only writer leaves it."""
    slots = _slots(spark, root)
    if as_of is None:
        slots = checkpointed(slots)
    cutoff = sg.default_as_of(slots) if as_of is None else as_of
    return sg.recent_plays_stale(sg.windows_from_slots(slots), cutoff)


def song_count_increments(spark: SparkSession, root: str, batch_seconds: int = 5) -> DataFrame:
    """Per-batch increments of the three daily song counters, one batch per five seconds of arrival."""
    events = sg.distinct_song_events(_parsed(spark, root), "kafka_ts", "day", "song_id", "action")
    return (
        events.select(
            floor_to(F.col("kafka_ts"), batch_seconds).alias("batch_start"),
            "action",
            F.concat(F.date_format("day", "yyyyMMdd"), F.lit("_"), F.col("song_id")).alias("row_key"),
        )
        .groupBy("batch_start", "action", "row_key")
        .agg(F.count(F.lit(1)).alias("amount"))
    )


def _by_listener(spark: SparkSession, root: str, action: str | None = None) -> DataFrame:
    """Valid song events that name a listener."""
    events = _parsed(spark, root, action).where(F.col("error").isNull())
    return events.withColumn("listener", sg.listener(F.col("line"))).where(F.col("listener") != "")


def next_songs(spark: SparkSession, root: str, within_seconds: int = 30 * 60, n: int = 10) -> DataFrame:
    """For every song, the songs that listeners most often play next."""
    plays = distinct_messages(_by_listener(spark, root, "play").select(*MESSAGE_KEY, "listener", "ts", "song_id"))
    return sg.next_songs(plays, within_seconds, n)


def listener_reactions(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners of each song go on to like it or comment on it."""
    return sg.listener_reactions(_by_listener(spark, root))
