"""Sinks for results: console previews, relational tables and message topics.

Parquet result tables live in ``eventloom.streaming.storage``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_preview(rows: int = 10, banner: bool = False) -> Callable[[DataFrame, int], None]:
    """Per-batch work that prints up to ``rows`` rows of each batch.

    With ``banner`` each batch is headed by its id, as a batch-time header.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if banner:
            print(f"-------- batch {batch_id} --------")
        batch.show(rows, truncate=False)

    return run


def to_console(stream: DataFrame, checkpoint: str, rows: int = 10, mode: str = "append", every: str | None = None):
    """Print up to ``rows`` rows of every micro-batch of ``stream``; returns the started query."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", str(rows))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(processingTime=every) if every else writer).start()


def batch_statements(table: str, batch_id: int, batch_col: str = "batch_id") -> tuple[str, str]:
    """The statements that clear one batch from a relational table: (delete, count of what is left)."""
    where = f"{batch_col} = {int(batch_id)}"
    return f"DELETE FROM {table} WHERE {where}", f"SELECT COUNT(*) AS n FROM {table} WHERE {where}"


def replace_jdbc_batch(
    batch: DataFrame,
    batch_id: int,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_col: str = "batch_id",
) -> None:
    """Append one batch's rows to a relational table, replacing an earlier write of that batch.

    The table must have a ``batch_col`` column.  The batch's old rows are
    deleted first, by a statement the JDBC source runs when it opens its
    session for a count of what is left; then the rows are appended.  A
    replayed batch therefore leaves exactly one copy.  Words and other
    strings travel as bound parameters, so quotes and backslashes need no
    escaping.  Connection details come from the caller.
    """
    props = dict(properties or {})
    delete, remaining = batch_statements(table, batch_id, batch_col)
    left = (
        batch.sparkSession.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("query", remaining)
        .option("sessionInitStatement", delete)
        .load()
        .first()[0]
    )
    if left:
        raise RuntimeError(f"{left} rows of batch {batch_id} remain in {table}")
    batch.withColumn(batch_col, F.lit(int(batch_id)).cast("bigint")).write.jdbc(url, table, "append", props)


def jdbc_batches(url: str, table: str, properties: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """Per-batch work that stores each batch in a relational table, replay-safe."""

    def run(batch: DataFrame, batch_id: int) -> None:
        replace_jdbc_batch(batch, batch_id, url, table, properties)

    return run


def kafka_write_options(brokers: str, topic: str) -> dict[str, str]:
    """Kafka sink options: each message acknowledged by the partition leader."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, "kafka.acks": "1"}


def to_kafka(records: DataFrame, brokers: str, topic: str) -> None:
    """Publish ``records`` (``msg_key``, ``msg_value``) to ``topic`` as a batch write."""
    (
        records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .options(**kafka_write_options(brokers, topic))
        .save()
    )


def stream_to_kafka(records: DataFrame, brokers: str, topic: str, checkpoint: str, available_now: bool = False):
    """Publish a stream of ``records`` to ``topic``; returns the started query.

    ``available_now`` publishes what is there now and stops.
    """
    writer = (
        records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .writeStream.format("kafka")
        .options(**kafka_write_options(brokers, topic))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
