"""The text jobs run over whole tables as streams, returning what they stored.

They give the same rows as the batch jobs of the same names in ``eventloom.plans.text``, and run the
code that serves live streams: micro-batches of bounded size, counts stored per batch, and a
checkpoint from which a run with the same ``store`` folder resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventloom.functions import decode_utf8
from eventloom.operators import text as tx
from eventloom.plans.streams import BATCH_BYTES, shuffle_width
from eventloom.sources.streams import message_files
from eventloom.streaming import jobs
from eventloom.streaming.storage import read_counts, read_newest_batch, run_dir

WORDS = StructType(
    [StructField("batch_start", TimestampType()), StructField("word", StringType()), StructField("total", LongType())]
)
TOTALS = StructType([StructField("word", StringType()), StructField("total", LongType())])
VOLUME = StructType([StructField("batch_start", TimestampType()), StructField("total", LongType())])


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return message_files(spark, root, table, max_bytes_per_trigger=BATCH_BYTES)


def _line_counts(spark: SparkSession, root: str, channel: str, store: str) -> DataFrame:
    jobs.word_count_job(
        _stream(spark, root, "text_lines").where(F.col("channel") == channel),
        f"{store}/checkpoint",
        sink=jobs.kept_and_shown(f"{store}/words"),
        available_now=True,
        partitions=shuffle_width(spark, root, "text_lines"),
    ).awaitTermination()
    return read_counts(spark, f"{store}/words", WORDS, ["batch_start", "word"], "total")


def socket_word_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Word counts per 5-second arrival batch of socket lines; up to 10 rows of each micro-batch are printed."""
    return _line_counts(spark, root, "socket", store or run_dir(spark, "socket_words"))


def file_word_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Word counts per 5-second arrival batch of lines from landed files."""
    return _line_counts(spark, root, "file", store or run_dir(spark, "file_words"))


def changed_word_totals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Running socket word totals per 5-second batch, for the words that occur in that batch."""
    return tx.changed_word_totals(socket_word_counts(spark, root, store))


def running_word_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Word totals over the whole socket stream, kept as checkpointed state."""
    store = store or run_dir(spark, "running_words")
    jobs.running_word_count_job(
        _stream(spark, root, "text_lines").where(F.col("channel") == "socket"),
        f"{store}/checkpoint",
        jobs.kept_and_shown(f"{store}/totals"),
        available_now=True,
        partitions=shuffle_width(spark, root, "text_lines"),
    ).awaitTermination()
    return read_newest_batch(spark, f"{store}/totals", TOTALS)


def _per_message(spark: SparkSession, root: str, store: str, work: Callable[[DataFrame, int], None]) -> None:
    jobs.start(
        _stream(spark, root, "topic_messages"),
        jobs.once_per_message(store, work),
        f"{store}/checkpoint",
        available_now=True,
        partitions=shuffle_width(spark, root, "topic_messages"),
    ).awaitTermination()


def topic_word_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Word counts per 5-second arrival batch of distinct topic messages; NULL values give no words."""
    store = store or run_dir(spark, "topic_words")
    keep = jobs.kept_and_shown(f"{store}/words")

    def work(messages: DataFrame, batch_id: int) -> None:
        lines = messages.select("kafka_ts", decode_utf8(F.col("msg_value")).alias("value")).where(F.col("value").isNotNull())
        keep(tx.batch_word_counts(lines, "kafka_ts"), batch_id)

    _per_message(spark, root, store, work)
    return read_counts(spark, f"{store}/words", WORDS, ["batch_start", "word"], "total")


def message_volume(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct topic messages per 5-second arrival batch; each micro-batch's number is printed."""
    store = store or run_dir(spark, "message_volume")
    _per_message(spark, root, store, jobs.message_count_batches(store))
    return read_counts(spark, f"{store}/volume", VOLUME, ["batch_start"], "total")
