"""Counter and cell tables kept by streaming jobs, rebuilt from their write log.

Streaming jobs send two kinds of writes to the counter store: ``increment``
(add ``amount``) and ``put`` (replace the cell with ``cell_value``).  Each
write names its writer, micro-batch and attempt.  A re-run of a batch
replaces that batch, so only the rows of the greatest attempt of each
(writer, batch_id) are effective; this makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import parse_day_label

CELL = ["table_name", "row_key", "family", "qualifier"]
BATCH = ["writer", "batch_id"]


def latest_attempts(mutations: DataFrame) -> DataFrame:
    """Greatest attempt of each (writer, batch_id): one small row per batch."""
    return mutations.groupBy(*BATCH).agg(F.max("attempt").alias("attempt"))


def effective_mutations(mutations: DataFrame) -> DataFrame:
    """Rows written by the last attempt of their batch.

    The per-batch maximum is a partial aggregate (one row per batch), and the
    semi join on (writer, batch_id, attempt) lets adaptive execution broadcast
    that small side once its real size is known; otherwise it is a shuffled
    join whose skewed partitions adaptive execution splits.
    """
    return mutations.join(latest_attempts(mutations), [*BATCH, "attempt"], "left_semi")


def counter_totals(mutations: DataFrame) -> DataFrame:
    """Sum of effective increments per cell; a NULL amount adds 0."""
    increments = effective_mutations(mutations).where(F.col("op") == "increment")
    return increments.groupBy(*CELL).agg(F.sum(F.coalesce("amount", F.lit(0))).cast("bigint").alias("total"))


def latest_cells(mutations: DataFrame) -> DataFrame:
    """Value of each cell after all effective puts.

    The put with the greatest batch_id wins, ties going to the later
    ``written_ts``.  ``max`` over a struct is a partial aggregate, so a cell
    written in every batch costs one row per map partition in the shuffle.
    """
    puts = effective_mutations(mutations).where(F.col("op") == "put")
    best = F.max(F.struct("batch_id", "written_ts", "cell_value")).alias("w")
    return puts.groupBy(*CELL).agg(best).select(*CELL, "w.cell_value", "w.batch_id")


def lookup_counts(totals: DataFrame, requests: DataFrame, family: str = "info") -> DataFrame:
    """Answer counter reads: the requested (table_name, row_key) summed over qualifiers of ``family``.

    Counters are summed per key before the join, so each request matches at
    most one row; a missing counter reads as 0.  Keys compare exactly.
    """
    per_key = (
        totals.where(F.col("family") == family)
        .groupBy("table_name", "row_key")
        .agg(F.sum("total").alias("value"))
    )
    joined = requests.join(per_key, ["table_name", "row_key"], "left")
    return joined.select("request_id", "table_name", "row_key", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))


def folded_mutations(mutations: DataFrame, open_batches: int = 10) -> DataFrame:
    """The write log with each writer's old batches folded into one row per cell and kind of write.

    The ``open_batches`` greatest batch ids of each writer stay as they are
    (``state`` 'open'), so a re-run can still replace them.  Of the older ones ('folded')
    increments are added up, and the last put of a cell stays.  Counter totals and cell
    values are the same before and after; folding again changes nothing.
    """
    newest = Window.partitionBy("writer").orderBy(F.desc("batch_id"))
    opened = (
        mutations.select(*BATCH).distinct().withColumn("n", F.row_number().over(newest))
        .where(F.col("n") <= open_batches)
        .groupBy("writer").agg(F.min("batch_id").alias("first_open"))
    )
    placed = effective_mutations(mutations).join(opened, "writer")
    written = ["writer", "batch_id", *CELL, "op", "amount", "cell_value", "written_ts"]
    still_open = placed.where(F.col("batch_id") >= F.col("first_open")).select(F.lit("open").alias("state"), *written)
    last = F.max(F.struct("batch_id", "written_ts", "cell_value")).alias("last")
    added = F.sum(F.coalesce("amount", F.lit(0))).alias("added")
    is_put = F.col("op") == "put"
    folded = (
        placed.where(F.col("batch_id") < F.col("first_open"))
        .groupBy("writer", *CELL, "op").agg(last, added)
        .select(
            F.lit("folded").alias("state"), "writer", "last.batch_id", *CELL, "op",
            F.when(~is_put, F.col("added")).alias("amount"),
            F.when(is_put, F.col("last.cell_value")).alias("cell_value"), "last.written_ts",
        )
    )
    return still_open.unionByName(folded)


def reconciled(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Stored counters beside logged ones: ``table_name, row_key, stored_total, logged_total, difference``.

    Both inputs have ``table_name, row_key, total``.  Adding up the two sides' rows
    compares them in full without a join: a key on one side only has 0 on the other.
    """
    zero = F.lit(0).cast("bigint")
    sides = stored.select("table_name", "row_key", F.col("total").alias("stored"), zero.alias("logged")).unionByName(
        logged.select("table_name", "row_key", zero.alias("stored"), F.col("total").alias("logged"))
    )
    both = sides.groupBy("table_name", "row_key").agg(
        F.sum("stored").alias("stored_total"), F.sum("logged").alias("logged_total")
    )
    return both.withColumn("difference", F.col("stored_total") - F.col("logged_total"))


def publishable_counters(totals: DataFrame, family: str = "info") -> DataFrame:
    """Counter totals of ``family`` with the day their row key starts with (NULL if none)."""
    return totals.where(F.col("family") == family).select(
        parse_day_label(F.col("row_key")).alias("day"), "table_name", "row_key", "qualifier", "total"
    )


def replay_audit(mutations: DataFrame) -> DataFrame:
    """Per writer: batches, re-run batches, rows voided by re-runs and effective rows.

    Three aggregations over ever smaller inputs: rows per attempt, then per
    batch, then per writer.  No join and no per-row window is needed.
    """
    per_attempt = mutations.groupBy(*BATCH, "attempt").agg(F.count(F.lit(1)).alias("rows"))
    per_batch = per_attempt.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("rows", "attempt").alias("effective"),
        F.sum("rows").alias("rows"),
    )
    return per_batch.groupBy("writer").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("attempts") > 1).alias("rerun_batches"),
        F.sum(F.col("rows") - F.col("effective")).cast("bigint").alias("void_rows"),
        F.sum("effective").cast("bigint").alias("effective_rows"),
    )
