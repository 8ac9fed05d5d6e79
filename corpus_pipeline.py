"""From raw documents to packed training sequences.

``STAGES`` are applied in turn.  Each takes ``(spark, documents, folder_of_tables)``
and returns the documents it keeps, with the columns they came with; the last
returns the pieces of the packed sequences.  Every stage's result is written as
Parquet before the next one reads it, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import packing, quality, simhash, word_repeats
from eventloom.llm.queries import toxicity_model
from eventloom.llm.toxicity import toxicity
from eventloom.sources import read_table
from eventloom.streaming.storage import run_dir, write_table


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones scores as toxic."""
    model = toxicity_model(spark, docs, folder)
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repetitive, and those of hosts where most are."""
    whole = docs.select(F.struct("*").alias("document"), "source", "text")
    return quality.judged(whole, "source").where("kept").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, one without an id only if none has any.

    Ids may be missing or shared by different texts, so a document is known by its id and text.
    """
    key = [F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_id"), F.md5(F.coalesce("text", F.lit(""))).alias("_digest")]
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text", *key))
    first = groups.groupBy("group_id").agg(F.min(F.struct("_id", "_digest")).alias("first")).select("first.*")
    whole = docs.select(F.struct("*").alias("document"), *key)
    return whole.join(first, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]).select("document.*")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in an earlier document too; documents without a repeat keep their text as it is."""
    return word_repeats.cut_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 1,024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", not_toxic),
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{target}/{number}")
    return docs
