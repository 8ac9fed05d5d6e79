"""Text streams: payload decoding, words, keyed lines, blocklists and word counts.

Words are split on single spaces with the rules of ``eventloom.functions.words``;
case, punctuation and Unicode form are kept, so 'Word', 'word' and 'word.'
are three words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import decode_utf8, fields, floor_to, trim_controls, words
from eventloom.sources.tables import MESSAGE_KEY


def message_count(messages: DataFrame) -> DataFrame:
    """Number of messages, before any parsing: one row ``total`` (0 for no messages)."""
    return messages.agg(F.count(F.lit(1)).alias("total"))


def payloads(messages: DataFrame) -> DataFrame:
    """Message values as text: invalid UTF-8 becomes U+FFFD, NULL stays NULL; the key is dropped."""
    return messages.select(*MESSAGE_KEY, decode_utf8(F.col("msg_value")).alias("value"))


def event_lines(events: DataFrame) -> DataFrame:
    """Agent event bodies as text lines, with U+0000 to U+0020 trimmed from both ends."""
    return events.select("agent_name", "received_ts", trim_controls(decode_utf8(F.col("body"))).alias("value"))


def line_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence of ``value``, carrying the columns ``keep``.

    A line of only spaces has no words and so no row.
    """
    return lines.select(*keep, F.explode(words(F.col("value"))).alias("word"))


def line_keys(lines: DataFrame, sep: str = ",", index: int = 1) -> DataFrame:
    """Key each line by its field ``index`` (after trailing separators are removed).

    The key is kept exactly as written.  Lines without that field get a NULL
    key and ``error`` 'fields'.
    """
    key = F.get(fields(F.col("value"), sep), index)
    return lines.select(
        "arrived_ts",
        key.alias("key"),
        "value",
        F.when(key.isNull(), F.lit("fields")).alias("error"),
    )


def drop_blocked(
    keyed: DataFrame, blocked: DataFrame, blocked_col: str = "blocked_key"
) -> DataFrame:
    """Keep keyed lines whose key is on no blocklist entry, duplicates included.

    Keys compare exactly: no trimming, case folding or Unicode folding.  Rows
    without a key must be removed first (``line_keys`` marks them).  Spark
    broadcasts a blocklist that is small in bytes, and splits the partition of a
    hot key when it has to shuffle.
    """
    keys = blocked.select(F.col(blocked_col).alias("key")).distinct()
    return keyed.join(keys, "key", "left_anti")


def blocked_line_counts(keyed: DataFrame, blocked: DataFrame, blocked_col: str = "blocked_key") -> DataFrame:
    """Lines removed by each distinct blocklist entry, 0 when none.

    Lines are counted per key first (a partial aggregate absorbs a hot key),
    so the join sees one row per distinct key.
    """
    per_key = keyed.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("dropped"))
    entries = blocked.select(F.col(blocked_col).alias("key")).distinct()
    return entries.join(per_key, "key", "left").select(
        F.col("key").alias(blocked_col), F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped")
    )


def with_batch_start(df: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Add ``batch_start``: the epoch-aligned interval of ``seconds`` holding ``time_col``."""
    return df.withColumn("batch_start", floor_to(F.col(time_col), seconds))


def batch_word_counts(lines: DataFrame, time_col: str = "arrived_ts", seconds: int = 5) -> DataFrame:
    """Word counts per batch, a batch being an epoch-aligned interval of ``time_col``."""
    batched = line_words(with_batch_start(lines, time_col, seconds), "batch_start")
    return batched.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("total"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of every word over all lines, as 64-bit counts."""
    return line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def changed_word_totals(batch_counts: DataFrame) -> DataFrame:
    """Running totals per batch, only for words that occur in that batch.

    Input: per-batch counts (``batch_start, word, total``).  The running sum
    runs over one pre-aggregated row per (word, batch), so a frequent word
    costs one row per batch it appears in, never one row per occurrence.
    """
    upto = Window.partitionBy("word").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return batch_counts.select("batch_start", "word", F.sum("total").over(upto).cast("bigint").alias("total"))


def frequent_words(totals: DataFrame, one_in: int = 1000) -> DataFrame:
    """Words that make up at least one in ``one_in`` of all word occurrences.

    Counts are exact, which is within any error bound a sketch would allow,
    and per-word state stays one counter.  The grand total is a scalar
    subquery over the per-word counts; the comparison is in integers.
    """
    n = totals.agg(F.sum("total")).scalar()
    return totals.where(F.col("total") * one_in >= n).select("word", F.col("total").alias("est_count"))


def preview(batch_counts: DataFrame, rows: int = 10, batch_col: str = "batch_start") -> DataFrame:
    """Up to ``rows`` rows of each batch, as a console sink shows them.

    ``row_number() <= rows`` lets Spark apply a partial per-group limit
    before the shuffle, so a huge batch sends at most ``rows`` rows per map
    partition.
    """
    order = Window.partitionBy(batch_col).orderBy(F.col("total").desc(), "word")
    return (
        batch_counts.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= rows)
        .drop("_rank")
    )


def topic_records(lines: DataFrame, topic: str) -> DataFrame:
    """Lines as unkeyed topic messages: ``topic, msg_key NULL, msg_value`` UTF-8 bytes."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
    )


def batch_sql(batch: DataFrame, view: str, query: str) -> DataFrame:
    """Expose ``batch`` as the temporary view ``view`` and run ``query`` on it.

    The query runs in the batch's own session, which is the one that can see
    a view registered from inside a streaming batch.
    """
    batch.createOrReplaceTempView(view)
    return batch.sparkSession.sql(query)


def sql_per_batch(batched: DataFrame, view: str, query: str, batch_col: str = "batch_start") -> DataFrame:
    """Run ``query`` on every batch of ``batched`` and return the results with their batch.

    For the query, ``view`` holds the rows of one batch, without the batch column.  Spark turns the lateral
    join into joins and groupings on ``batch_col``, so all batches run at once.  Batches
    for which the query gives no rows have none.
    """
    rows, batches = f"{view}_of_all_batches", f"batches_of_{view}"
    batched.createOrReplaceTempView(rows)
    batched.select(batch_col).distinct().createOrReplaceTempView(batches)
    columns = ", ".join(f"`{c}`" for c in batched.columns if c != batch_col)
    return batched.sparkSession.sql(
        f"SELECT b.`{batch_col}`, result.* FROM {batches} b, LATERAL ("
        f"WITH `{view}` AS (SELECT {columns} FROM {rows} r WHERE r.`{batch_col}` = b.`{batch_col}`) "
        f"SELECT * FROM ({query})) result"
    )
