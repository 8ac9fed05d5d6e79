"""Batch reads of the raw input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads name the
columns they need so that only those reach the scan (``ReadSchema``), and any
filter written after the read is pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Columns of a consumed message, as a Kafka source delivers them.
MESSAGE_COLUMNS = ("topic", "kafka_partition", "msg_offset", "kafka_ts", "msg_key", "msg_value")

# A message is identified by its topic, partition and offset; rows equal in
# these are re-deliveries of the same message.
MESSAGE_KEY = ("topic", "kafka_partition", "msg_offset")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a consumed-message table without the unused message key."""
    columns = ["topic", "kafka_partition", "msg_offset", "kafka_ts", "msg_value"]
    return read_table(spark, root, name, columns)


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep one row per message (topic, partition, offset).

    Re-delivered copies of a message are identical rows in every column, so
    removing repeated rows keeps exactly one row per message.  Spark runs this
    as a hash aggregate with a map-side partial step, so a message copied many
    times collapses to one row per map partition before the shuffle, and no
    sort is needed (a per-key ``first()`` over text or bytes would sort). 
    """
    return df.distinct()
