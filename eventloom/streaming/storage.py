"""Replay-safe result tables on Parquet, and the shared folder that holds them.

A streaming job writes each micro-batch's rows to its own partition
``batch_id=<n>`` of a table.  Writing a batch again (a retry, or a replay
after a restart) overwrites that partition, so it never counts twice, while
a new batch id adds a partition.  Readers fold the partitions:

* counters (``read_counts``) sum the per-batch increments;
* upserted rows (``read_latest``) keep the value from the greatest batch id.

``fold_counts`` and ``fold_latest`` fold old batches into a snapshot, so that a
reader meets one row per key and the batches after it.  A snapshot is a new
folder that counts only once its write has been committed: readers see the table
with it or without it, and an interrupted fold changes nothing.  The newest
batches stay open, since a restarted job may write them again.

Keep a table and the checkpoint of the one query that writes it under one
root: batch ids restart at 0 with a new checkpoint.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only in a local session that names none is a new local folder made and
    registered as the checkpoint folder; on a cluster that is an error, since
    executors don't see each other's disks.  The folder is
    also registered with the SparkContext so ``DataFrame.checkpoint`` uses it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="eventloom-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Use for a small intermediate result that several later steps read, so the
    input behind it is read and parsed only once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/eventloom/{name}/{uuid.uuid4().hex}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``, replacing any earlier write of it.

    The partition path is written directly, so even an empty batch replaces
    what an earlier attempt left there.
    """
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={int(batch_id)}")


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def write_snapshot(df: DataFrame, folder: str, number: int) -> None:
    """Write ``df`` as version ``number`` of ``folder``, in a folder of its own that replaces nothing."""
    name = f"{int(number):019d}-{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/{name}")


def newest_snapshot(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and path of the newest version of ``folder`` whose write was committed."""
    for name in sorted(folder_names(spark, folder), reverse=True):
        if "_SUCCESS" in folder_names(spark, f"{folder}/{name}"):
            return int(name.split("-")[0]), f"{folder}/{name}"
    return None


def batch_numbers(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches written to ``table``, in order."""
    names = folder_names(spark, table)
    return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of ``table`` with their ``batch_id``; an empty or missing table reads as no rows.

    Rows of folded batches come from the newest snapshot.
    """
    table = table.rstrip("/")
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    folded = newest_snapshot(spark, f"{table}_folded")
    after = folded[0] if folded else -1
    paths = [f"{table}/batch_id={n}" for n in batch_numbers(spark, table) if n > after]
    rows = spark.read.schema(full).option("basePath", table).parquet(*paths) if paths else None
    if folded:
        snapshot = spark.read.schema(full).parquet(folded[1])
        rows = rows.unionByName(snapshot) if rows else snapshot
    return rows or spark.createDataFrame([], full)


def read_newest_batch(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows of the batch of ``table`` written last, for jobs that store their whole result each time."""
    written = batch_numbers(spark, table)
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/batch_id={written[-1]}")


def _counts(batches: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return batches.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value), F.max("batch_id").alias("batch_id"))


def _latest(batches: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return batches.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value), F.max("batch_id").alias("batch_id"))


def read_counts(
    spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], value: str
) -> DataFrame:
    """Current counters: per-batch increments summed over batches."""
    return _counts(read_batches(spark, table, schema), keys, value).drop("batch_id")


def read_latest(
    spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], value: str
) -> DataFrame:
    """Current upserted values: per key, the value from the greatest batch id."""
    return _latest(read_batches(spark, table, schema), keys, value)


def _fold(spark, table, schema, keys, value, open_batches, combine) -> bool:
    if open_batches < 1:
        raise ValueError("the newest batch may be written again, so at least one stays open")
    closed = batch_numbers(spark, table)[:-open_batches]
    folded = newest_snapshot(spark, f"{table}_folded")
    if not closed or folded and folded[0] >= closed[-1]:
        return False
    rows = read_batches(spark, table, schema).where(F.col("batch_id") <= closed[-1])
    write_snapshot(combine(rows, keys, value).hint("rebalance"), f"{table}_folded", closed[-1])
    return True


def fold_counts(
    spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], value: str, open_batches: int = 10
) -> bool:
    """Fold all but the newest ``open_batches`` batches of a counter table into one row per key.

    ``read_counts`` gives the same counters before and after.  Returns whether
    there was anything to fold.  The folded batches' own files stay in place and
    are no longer read.
    """
    return _fold(spark, table, schema, keys, value, open_batches, _counts)


def fold_latest(
    spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], value: str, open_batches: int = 10
) -> bool:
    """The same for a table of upserted values, read by ``read_latest``."""
    return _fold(spark, table, schema, keys, value, open_batches, _latest)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``path`` (replacing it) and return the table as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_by_day(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``day``, replacing only the days it contains, and return the whole table.

    Dynamic partition overwrite leaves the other days of the table in place,
    so re-running a day's publish is safe.  Rows without a day go to the
    default partition.  Rows are gathered by day first, so that each day gets few
    files; Spark splits large days.
    """
    (
        df.hint("rebalance", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
