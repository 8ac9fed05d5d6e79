"""Batch jobs over text inputs: topic messages, text lines, agent events and keyed lines.

Per-batch results cut the input into epoch-aligned intervals of its arrival
time, which is how a micro-batch job with a fixed trigger sees it; the same
operators run inside the streaming jobs of ``eventloom.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import decode_utf8, floor_to
from eventloom.operators import text as tx
from eventloom.sources.tables import distinct_messages, read_messages, read_table
from eventloom.streaming.storage import run_dir, write_table

BATCH_SECONDS = 5

# Query a user runs on each batch's ``words`` view.
WORD_COUNT_SQL = "SELECT word, count(*) AS total FROM words GROUP BY word"


def _lines(spark: SparkSession, root: str, channel: str | None = None) -> DataFrame:
    lines = read_table(spark, root, "text_lines", ["channel", "arrived_ts", "value"])
    return lines.where(F.col("channel") == channel) if channel else lines


def topic_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topic messages as text lines; only the value is kept."""
    return tx.payloads(distinct_messages(read_messages(spark, root, "topic_messages")))


def agent_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Agent event bodies as trimmed text lines, re-delivered events included."""
    return tx.event_lines(read_table(spark, root, "agent_events", ["agent_name", "received_ts", "body"]))


def line_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence over all text lines."""
    return tx.line_words(_lines(spark, root), "channel", "arrived_ts")


def line_keys(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated lines keyed by their second field; lines without one flagged."""
    return tx.line_keys(read_table(spark, root, "keyed_lines", ["arrived_ts", "value"]))


def blocklist_filter(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Lines whose key is on no blocklist entry, passed on unchanged.

    Lines without a key are rejected, not kept: they are written with their
    reason to the rejects table at ``rejects_path`` (default: a fresh folder
    in the shared checkpoint folder).
    """
    keys = line_keys(spark, root)
    write_table(keys.where(F.col("error").isNotNull()), rejects_path or run_dir(spark, "blocklist_rejects"))
    blocked = read_table(spark, root, "blocked_keys", ["blocked_key"])
    return tx.drop_blocked(keys.where(F.col("error").isNull()), blocked).select("value")


def blocked_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines each distinct blocklist entry removed."""
    blocked = read_table(spark, root, "blocked_keys", ["blocked_key"])
    return tx.blocked_line_counts(line_keys(spark, root), blocked)


def socket_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second arrival batch of socket lines."""
    return tx.batch_word_counts(_lines(spark, root, "socket"), "arrived_ts", BATCH_SECONDS)


def file_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second arrival batch of lines from landed files."""
    return tx.batch_word_counts(_lines(spark, root, "file"), "arrived_ts", BATCH_SECONDS)


def agent_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second batch of agent events, by receipt time."""
    lines = tx.event_lines(read_table(spark, root, "agent_events", ["agent_name", "received_ts", "body"]))
    return tx.batch_word_counts(lines, "received_ts", BATCH_SECONDS)


def topic_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second arrival batch of distinct topic messages; NULL values give no words."""
    messages = distinct_messages(read_messages(spark, root, "topic_messages"))
    lines = messages.select("kafka_ts", decode_utf8(F.col("msg_value")).alias("value")).where(
        F.col("value").isNotNull()
    )
    return tx.batch_word_counts(lines, "kafka_ts", BATCH_SECONDS)


def sql_word_counts(spark: SparkSession, root: str, query: str = WORD_COUNT_SQL) -> DataFrame:
    """Result of a user's SQL on the words of each 5-second batch of socket lines.

    The query sees one batch at a time as the view ``words`` with the column ``word``.
    """
    lines = tx.with_batch_start(_lines(spark, root, "socket"), "arrived_ts", BATCH_SECONDS)
    return tx.sql_per_batch(tx.line_words(lines, "batch_start"), "words", query)


def running_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word totals over the whole socket stream."""
    return tx.word_totals(_lines(spark, root, "socket"))


def changed_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running socket word totals per batch, for the words that occur in that batch."""
    return tx.changed_word_totals(socket_word_counts(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Words making up at least 0.1% of all word occurrences, with their counts."""
    return tx.frequent_words(tx.word_totals(_lines(spark, root)), 1000)


def batch_preview(spark: SparkSession, root: str) -> DataFrame:
    """Up to 10 rows of each batch of socket word counts."""
    return tx.preview(socket_word_counts(spark, root), 10)


def publish_messages(spark: SparkSession, root: str, topic: str = "words_out") -> DataFrame:
    """Socket lines as the unkeyed messages a topic receives."""
    return tx.topic_records(_lines(spark, root, "socket"), topic)


def message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topic messages per 5-second arrival batch, before parsing."""
    messages = distinct_messages(read_messages(spark, root, "topic_messages").select(
        "topic", "kafka_partition", "msg_offset", "kafka_ts"
    ))
    return messages.groupBy(floor_to(F.col("kafka_ts"), BATCH_SECONDS).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("total")
    )


def song_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct song messages per topic and 5-second arrival batch, before parsing."""
    messages = distinct_messages(read_messages(spark, root, "song_messages").select(
        "topic", "kafka_partition", "msg_offset", "kafka_ts"
    ))
    return messages.groupBy(floor_to(F.col("kafka_ts"), BATCH_SECONDS).alias("batch_start"), "topic").agg(
        F.count(F.lit(1)).alias("total")
    )


# Start of batch numbering for relational word counts: 2024-03-01 00:00:00 UTC.
BATCH_ORIGIN_EPOCH = 1709251200


def relational_word_counts(spark: SparkSession, root: str, origin_epoch: int = BATCH_ORIGIN_EPOCH) -> DataFrame:
    """Socket word counts keyed as a relational table stores them: ``batch_id, word, word_count``.

    ``batch_id`` counts whole 5-second intervals from ``origin_epoch`` to the
    batch start.  ``eventloom.streaming.sinks.replace_jdbc_batch`` writes such
    rows to a database table, replacing a replayed batch; this returns the
    rows that table ends up holding.
    """
    counts = socket_word_counts(spark, root)
    batch_id = F.floor((F.unix_seconds("batch_start") - origin_epoch) / BATCH_SECONDS).cast("bigint")
    return counts.select(batch_id.alias("batch_id"), "word", F.col("total").alias("word_count"))


# SQL stating the result of each job above (DuckDB dialect, raw tables as views), used as a test oracle.
_WORDS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)
_BATCH = "to_timestamp(floor(epoch({0}) / 5) * 5)"

LINE_WORDS_SQL = f"SELECT channel, arrived_ts, unnest({_WORDS}) AS word FROM text_lines"

_KEYED = (
    "SELECT arrived_ts, value, string_split(rtrim(value, ','), ',') AS f FROM keyed_lines"
)

LINE_KEYS_SQL = f"""
SELECT arrived_ts, CASE WHEN len(f) >= 2 THEN f[2] END AS key, value,
       CASE WHEN len(f) < 2 THEN 'fields' END AS error
FROM ({_KEYED})
"""

BLOCKLIST_FILTER_SQL = f"""
SELECT value FROM ({LINE_KEYS_SQL}) k
WHERE k.error IS NULL AND NOT EXISTS (SELECT 1 FROM blocked_keys b WHERE b.blocked_key = k.key)
"""

BLOCKED_LINE_COUNTS_SQL = f"""
SELECT b.blocked_key, CAST(count(k.key) AS BIGINT) AS dropped
FROM (SELECT DISTINCT blocked_key FROM blocked_keys) b LEFT JOIN ({LINE_KEYS_SQL}) k ON k.key = b.blocked_key
GROUP BY b.blocked_key
"""


def _batch_words_sql(channel: str) -> str:
    return f"""
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS total FROM (
  SELECT {_BATCH.format('arrived_ts')} AS batch_start, unnest({_WORDS}) AS word
  FROM text_lines WHERE channel = '{channel}')
GROUP BY batch_start, word
"""


SOCKET_WORD_COUNTS_SQL = _batch_words_sql("socket")
FILE_WORD_COUNTS_SQL = _batch_words_sql("file")

RUNNING_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines WHERE channel = 'socket') GROUP BY word
"""

CHANGED_WORD_TOTALS_SQL = f"""
SELECT batch_start, word,
       CAST(sum(total) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS total
FROM ({SOCKET_WORD_COUNTS_SQL})
"""

APPROX_TOP_WORDS_SQL = f"""
WITH t AS (SELECT word, count(*) AS total FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word)
SELECT word, CAST(total AS BIGINT) AS est_count FROM t WHERE total * 1000 >= (SELECT sum(total) FROM t)
"""

RELATIONAL_WORD_COUNTS_SQL = f"""
SELECT CAST(floor((epoch(batch_start) - {BATCH_ORIGIN_EPOCH}) / 5) AS BIGINT) AS batch_id, word, total AS word_count
FROM ({SOCKET_WORD_COUNTS_SQL})
"""

MESSAGE_VOLUME_SQL = f"""
SELECT {_BATCH.format('kafka_ts')} AS batch_start, CAST(count(*) AS BIGINT) AS total
FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, kafka_ts FROM topic_messages) GROUP BY 1
"""

SONG_MESSAGE_VOLUME_SQL = f"""
SELECT {_BATCH.format('kafka_ts')} AS batch_start, topic, CAST(count(*) AS BIGINT) AS total
FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, kafka_ts FROM song_messages) GROUP BY 1, 2
"""
