"""What each of several filters removes, in every order in which they could be applied.

A document's failed filters are a mask.  For every mask, one wide integer has a field for each
step of each order, which is 1 where that step removes the document.  Adding these integers
up counts all steps at once.  Fields are as wide as the number of documents, so none overflows.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.text import raw_texts

FILTERS = "ABCDE"
#: Each order with its steps: field ``5 * order + step`` of the wide integers.
ORDERS = ["".join(order) for order in permutations(FILTERS)]
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Columns of the audit.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SCHEMA = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(c, pa.int64()) for c in COUNTS]])
#: Bytes of UTF-8 that don't start a character.
INNER = bytes(range(0x80, 0xC0))


def text_mask(text: bytes) -> int:
    """Filters A to D that a text fails, as bits 0 to 3."""
    words = text.split()
    few = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    capitals, characters = len(text) - len(text.translate(None, CAPITALS)), len(text.translate(None, INNER))
    shouting = 100 * capitals > 3 * characters
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return few | repetitive << 1 | shouting << 2 | symbols << 3


def text_masks(text: Column | str) -> Column:
    """``text_mask`` of each whole text; a null text counts as empty."""

    @F.arrow_udf("int")
    def found(column: pa.Array) -> pa.Array:
        return pa.array(map(text_mask, raw_texts(column)), pa.int32())

    return found(text)


def outcomes(mask: int, width: int) -> int:
    """The wide integer of a mask: 1 in the field of each step that removes its documents."""
    packed = 0
    for number, order in enumerate(ORDERS):
        step = next((s for s, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if step is not None:
            packed |= 1 << width * (5 * number + step)
    return packed


def unpacked(packed: int, width: int) -> list[int]:
    """The fields of a wide integer."""
    return [packed >> width * field & (1 << width) - 1 for field in range(5 * len(ORDERS))]


def failed_filters(documents: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang") -> DataFrame:
    """How many documents of each part failed which filters: ``part, mask, n, good, toxic``.

    A document fails the last filter (bit 4) if a smaller key has the same text.  A missing key is
    larger than any other.  Equal texts are first added up by key, then by part and labels, so that
    a text with many copies is a few rows before its smallest key is looked for.
    """
    alike = ["digest", "part", "mask"]
    by_key = (
        documents.select(
            F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), text_masks("text").alias("mask"),
            F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"),
        )
        .groupBy("key", *alike).agg(F.count(F.lit(1)).alias("n"))
    )
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    alike += ["good", "toxic"]
    texts = by_key.join(marks, "key", "left").groupBy(*alike).agg(
        F.min("key").alias("first"), F.min_by("n", "key").alias("n_first"), F.sum("n").alias("n")
    )
    smallest = F.min("first").over(Window.partitionBy("digest"))
    original = F.when(F.col("smallest").isNull(), F.col("n")).when(F.col("first") == F.col("smallest"), F.col("n_first")).otherwise(0)
    split = texts.withColumn("smallest", smallest).select(*alike, "n", original.alias("original")).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("mask", F.col("original").alias("n")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
        )),
    )

    def of(label: str) -> Column:
        return F.sum(F.when(F.col(label) == 1, F.col("n")).otherwise(0)).alias(label)

    return split.where("n > 0").groupBy("part", "mask").agg(F.sum("n").alias("n"), of("good"), of("toxic"))


def audit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang") -> DataFrame:
    """Outcome of every step of every order of five filters, per part of the corpus.

    ``documents`` has ``key``, ``text`` and the column ``part``, of which null and '' are one part; ``labels`` has
    ``key``, ``quality`` and ``toxic`` (0, 1 or null).  The filters drop texts with (A) under 200 words, (B) under
    half of their words distinct, (C) over 3 % capitals, (D) one of ``#$%&*|``, (E) an equal text under
    a smaller key; a null text counts as empty.  One row per part, order and step: documents ``kept`` after
    it, ``removed`` by it, ``redundant`` (failing it, but removed before), ``unique_fails`` (failing it only),
    ``good_lost``, ``toxic_lost``, and ``shapley``: what its filter removes in all orders together.  Rows repeated
    under one key all count and are no copies of each other.  Without documents there is no row.
    """

    def steps(rows: pa.Table) -> pa.Table:
        found = rows.to_pydict()  # one row for each mask, 32 at most
        name, total = found["part"][0], sum(found["n"])
        width = total.bit_length()
        removed, good, toxic = (
            unpacked(sum(n * outcomes(mask, width) for mask, n in zip(found["mask"], found[column])), width)
            for column in ("n", "good", "toxic")
        )
        shares = {f: sum(removed[5 * i + order.index(f)] for i, order in enumerate(ORDERS)) for f in FILTERS}
        alone = {order[4]: removed[5 * i + 4] for i, order in enumerate(ORDERS)}  # what a filter removes when it is last
        failed = {order[0]: removed[5 * i] for i, order in enumerate(ORDERS)}  # and when it is first
        out = []
        for i, order in enumerate(ORDERS):
            kept = total
            for step, f in enumerate(order):
                field = 5 * i + step
                kept -= removed[field]
                out.append((name, order, step + 1, kept, removed[field], failed[f] - removed[field], alone[f],
                            good[field], toxic[field], shares[f]))
        return pa.table([pa.array(column) for column in zip(*out)], names=SCHEMA.names).cast(SCHEMA)

    return failed_filters(documents, labels, key, part).groupBy("part").applyInArrow(
        steps, ", ".join(["part string", "filter_order string", "step int", *[f"{c} bigint" for c in COUNTS]])
    )
