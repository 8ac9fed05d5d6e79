"""Near-duplicate texts by SimHash fingerprints and pivot distances.

A fingerprint's distances to a fixed set of reference fingerprints (pivots) are
computed once.  Two fingerprints within ``LIMIT`` bits have distances that differ by at
most ``LIMIT`` for every pivot.  The pivots come in ``LIMIT + 1`` groups, each varying
its own bits of the fingerprint; two fingerprints that close agree on all bits of
at least one group, and therefore on how the distances to its pivots compare.  That
comparison is the key by which fingerprints meet; pairs that meet are discarded
by their greatest difference in distance, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventloom.llm.components import components
from eventloom.llm.text import raw_texts
from eventloom.streaming.storage import run_dir, write_table

SHINGLE = 3
LIMIT = 2
SEED = 42
#: Pivots in each group.
PIVOTS = 10
#: Fingerprints that meet under one key are compared in pairs up to this number.
SMALL = 48
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint_of(text: bytes) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(BITS[2 * ones > len(hashes)].sum(dtype=np.uint64).astype(np.int64))


def fingerprint(text: Column | str) -> Column:
    """64-bit SimHash of a text's three-word shingles, as a BIGINT; 0 for a text without words or null."""

    @F.arrow_udf("bigint")
    def prints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t) for t in raw_texts(column)], pa.int64())

    return prints(text)


def pivots() -> np.ndarray:
    """One row of pivots for each group; a group's pivots differ in its own bits only, the first having none set."""
    random = np.random.default_rng(7)
    groups = []
    for bits in np.array_split(BITS, LIMIT + 1):
        chosen = random.integers(0, 2, (PIVOTS, len(bits)), dtype=np.uint64)
        chosen[0] = 0
        groups.append((chosen * bits).sum(axis=1, dtype=np.uint64))
    return np.array(groups)


def distances(prints: np.ndarray) -> np.ndarray:
    """Bits in which each fingerprint differs from each pivot: one row per fingerprint."""
    return np.bitwise_count(prints[:, None] ^ pivots().reshape(1, -1)).astype(np.int8)


def meeting_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint once for each group, keyed by how its distances to the group's pivots compare."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        table = distances(prints.view(np.uint64)).reshape(len(prints), LIMIT + 1, PIVOTS).astype(np.int64)
        steps = table[:, :, 1:] - table[:, :, :1] + 32  # 0 to 64
        keys = (steps * 67 ** np.arange(PIVOTS - 1)).sum(axis=2)
        for group in range(LIMIT + 1):
            yield pd.DataFrame({"group": group, "key": keys[:, group], "fingerprint": prints})


def close_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the fingerprints that meet under one key in this partition.

    Many fingerprints under one key aren't compared in pairs.  Two of them are
    within two bits exactly if some fingerprint is within one bit of both, so each is
    listed under all fingerprints one bit away, and neighbours in those lists
    are linked; this keeps whatever is connected connected.
    """
    rows = pd.concat([pd.DataFrame({"group": [], "key": [], "fingerprint": []}, dtype=np.int64), *batches])
    rows = rows.sort_values(["group", "key", "fingerprint"])
    group, key = rows["group"].to_numpy(np.int64), rows["key"].to_numpy(np.int64)
    prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])][: len(key)])
    sizes = np.diff(np.r_[first, len(key)])
    place = np.repeat(np.arange(len(first)), sizes)

    def linked(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    small = np.flatnonzero(((sizes > 1) & (sizes <= SMALL))[place]) if len(first) else np.zeros(0, np.int64)
    few, where = prints[small], place[small]
    table = distances(few)
    for step in range(1, SMALL):
        i = np.flatnonzero(where[step:] == where[:-step])
        if not len(i):
            break
        near = i[np.abs(table[i] - table[i + step]).max(axis=1) <= LIMIT]
        near = near[np.bitwise_count(few[near] ^ few[near + step]) <= LIMIT]
        yield linked(few[near], few[near + step])
    for k in np.flatnonzero(sizes > SMALL):
        many = prints[first[k] : first[k] + sizes[k]]
        around = np.concatenate([many, (many[:, None] ^ BITS).ravel()])
        owner = np.concatenate([many, np.repeat(many, 64)])
        order = np.lexsort((owner, around))
        around, owner = around[order], owner[order]
        near = np.flatnonzero(around[1:] == around[:-1])
        yield linked(owner[near], owner[near + 1]).drop_duplicates()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without ``text``, with ``fingerprint``, ``component_id`` and ``group_id``.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest doc_id that can be reached over links.  Equal
    fingerprints are compared once, however many documents share them.  A null
    text counts as empty; a component of null doc_ids only has a null id.
    ``group_id`` names the component too and is never null: it is one of its fingerprints.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "fingerprints")
    prints = write_table(documents.withColumn("fingerprint", fingerprint("text")).drop("text"), folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = (
        distinct.select("fingerprint")
        .mapInPandas(meeting_keys, "group bigint, key bigint, fingerprint bigint")
        .repartition("group", "key")
        .mapInPandas(close_pairs, "a bigint, b bigint")
    )
    roots = components(links).select(F.col("node").alias("fingerprint"), F.col("root").alias("group_id"))
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    smallest = rooted.groupBy("group_id").agg(F.min("first").alias("component_id"))
    found = rooted.join(smallest, "group_id").select("fingerprint", "component_id", "group_id")
    return prints.join(found, "fingerprint")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``."""
    return near_duplicate_groups(documents.select("doc_id", "text")).select("doc_id", "fingerprint", "component_id")
