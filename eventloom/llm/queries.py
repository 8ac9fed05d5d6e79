"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder_of_tables)`` and returns one row per
document unless it says otherwise, with digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import (
    alignment,
    byte_repeats,
    filter_audit,
    languages,
    licenses,
    nearest,
    packing,
    pieces,
    quality,
    simhash,
    token_counts,
    toxicity,
    word_repeats,
)
from eventloom.sources import read_table

#: Documents of one remainder are held out of training.
FOLDS = 5


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_scan(read_table(spark, folder, "documents", ["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document in sequences of 1,024 tokens, one row per piece."""
    pieces_made = packing.pack(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return pieces_made.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document's label may not be learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labels that aren't held out."""
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out())
    return toxicity.train(documents, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model of the labels that aren't held out."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    score = toxicity.toxicity("text", toxicity_model(spark, documents, folder))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept; a document's source is its host."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return quality.judged(documents, "source").select("doc_id", "measures.*", "base_failed", "kept")


def byte_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 100-byte strings, as a digest."""
    kept = byte_repeats.without_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 20-word passages, as a digest."""
    kept = word_repeats.without_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return documents.select("doc_id", pieces.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products among all embeddings for every 20th id."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def token_totals(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and BPE tokens of every document, and whether it has over ``limit`` tokens."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model of three quarters of them; the others are held out."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = languages.train(documents.where(~apart))
    found = languages.language("text", model).alias("found")
    return documents.select("doc_id", apart.alias("held_out"), found).select("doc_id", "held_out", "found.*")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level BPE and SentencePiece tokens of every document lie on each other."""
    return alignment.align(read_table(spark, folder, "documents", ["doc_id", "text"]))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    return filter_audit.audit(documents, read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"]))
