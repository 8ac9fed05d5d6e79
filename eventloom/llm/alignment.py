"""How the tokens of two tokenizers lie on each other.

A tokenizer's tokens tile a text's bytes, which is a matrix of tokens by bytes.  The
product of one such matrix with the other's transpose links the tokens that share
bytes.  Where tokens of both end at the same byte, the text falls into groups; products
of the matrices of groups by tokens link the tokens of one group.

How often two ids are linked is counted over the whole corpus.  Documents are handled in
blocks of bounded size, each of which then meets the counts of its own pairs only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventloom.llm.packing import encoding
from eventloom.llm.text import texts, tokenizer_file
from eventloom.streaming.storage import run_dir, write_table

#: Characters of text after which a block ends.
BLOCK = 1_000_000


class Rows(NamedTuple):
    """A sparse 0/1 matrix by rows: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, columns: np.ndarray) -> Rows:
        return cls(np.append(0, np.cumsum(lengths)), columns)


def row_product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry of ``left`` times ``right``, row by row.

    Each entry of a row of ``left`` adds the row of ``right`` that it names.  Entries met again must
    follow each other, as they do when every row of ``right`` names places in order.
    """
    added = np.diff(right.starts)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), added)
    first = np.repeat(right.starts[left.columns] - np.append(0, np.cumsum(added)[:-1]), added)
    column = right.columns[first + np.arange(len(row))]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    return row[new], column[new]


def product_size(left: Rows, right: Rows) -> np.ndarray:
    """How many entries each row of ``left`` times ``right`` adds up, without making them."""
    added = np.append(0, np.cumsum(np.diff(right.starts)[left.columns]))
    return added[left.starts[1:]] - added[left.starts[:-1]]


class Alignment:
    """Tokens, groups and links of texts in one block; ``a`` and ``b`` give each text's ids, ``a_bytes`` and ``b_bytes`` the ids' lengths."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_bytes: np.ndarray, b_bytes: np.ndarray):
        self.a, self.b = np.concatenate(a), np.concatenate(b)
        a_length, b_length = a_bytes[self.a], b_bytes[self.b]
        size = int(a_length.sum())
        # Bytes by tokens of b is the transpose of their matrix, as each byte is in one token.
        by_byte = Rows(np.arange(size + 1), np.repeat(np.arange(len(self.b)), b_length))
        self.links = row_product(Rows.of(a_length, np.arange(size)), by_byte)
        a_end, b_end = np.cumsum(a_length), np.cumsum(b_length)
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        self.a_group, self.b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        in_b = Rows.of(np.bincount(self.b_group, minlength=len(ends)), np.arange(len(self.b)))
        #: Tokens of b in the same group as each token of a.
        self.companions = product_size(Rows(np.arange(len(self.a) + 1), self.a_group), in_b)

    def written(self, a_sizes: list[int], b_sizes: list[int]) -> list[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2``."""
        a_last, b_last = np.diff(self.a_group, append=-1) != 0, np.diff(self.b_group, append=-1) != 0
        groups = self.a_group[-1] + 1 if len(self.a) else 0
        a_before = np.cumsum(np.bincount(self.a_group, minlength=groups))
        b_before = np.append(0, np.cumsum(np.bincount(self.b_group, minlength=groups)))
        marks = np.empty(len(self.a) + len(self.b), np.int64)
        marks[np.arange(len(self.a)) + b_before[self.a_group]] = self.a * 4 + a_last
        marks[np.arange(len(self.b)) + a_before[self.b_group]] = self.b * 4 + 2 + b_last
        used, place = np.unique(marks, return_inverse=True)
        words = [b"%d%c" % (mark >> 2, b",|,;"[mark & 3]) for mark in used.tolist()]
        words = list(map(words.__getitem__, place.tolist()))
        ends = np.cumsum(np.array(a_sizes) + np.array(b_sizes)).tolist()
        return [b"".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b), with the bytes that each id stands for."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = encoding(a_path), SentencePieceProcessor(model_file=b_path)
        a_tokens = dict(zip((self.a.encode_single_token(t) for t in self.a.token_byte_values()), self.a.token_byte_values()))
        self.a_bytes = np.array([len(a_tokens.get(i, b"")) for i in range(self.a.n_vocab)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_tokens = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_bytes = np.array(list(map(len, self.b_tokens)))

    def encode(self, block: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text in both; none if either doesn't spell the text with a space before it."""
        a_ids, b_ids = [], []
        for text, b in zip(block, self.b.encode(block, num_threads=1)):
            a, spelled = self.a.encode_ordinary(f" {text}") if text else [], f" {text}".encode()
            if self.a.decode_bytes(a) != spelled or b"".join(map(self.b_tokens.__getitem__, b)) != spelled:
                a, b = [], []
            a_ids.append(np.array(a, np.int64))
            b_ids.append(np.array(b, np.int64))
        return a_ids, b_ids


@lru_cache(maxsize=1)
def tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """Both tokenizers, read once in each Python worker."""
    return Tokenizers(a_path, b_path)


def _blocks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``BLOCK`` characters, of one row at least."""
    start, size = 0, 0
    for i, text in enumerate(texts(column)):
        if size and size + len(text) > BLOCK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(column):
        yield start, len(column)


def align(documents: DataFrame, key: str = "doc_id", a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Token alignment of each whole text, with how often its linked ids are linked in the corpus.

    ``documents`` has ``key`` and ``text``; other columns are ignored.  One row per document, repeated
    rows and rows without a key included: ``key``, tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens that share bytes), ``n_group_links`` (pairs in one group),
    ``n_best`` (links whose pair of ids is the most frequent of its b id, ties included),
    ``count_sum`` (the frequencies of all links' pairs) and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``.
    A text that is null or empty, or that a tokenizer doesn't spell as it is, has no
    tokens: zeros and ''.  Paths of tokenizer files default to those in the folder that TOKENIZER_DIR names.
    """
    key_type = documents.schema[key].dataType.simpleString()
    sums = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint"

    def tokenised(batches):
        both = tokenizers(a_path or tokenizer_file("byte_bpe_50k.json"), b_path or tokenizer_file("piece_bpe_32k.model"))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in _blocks(batch.column(1)):
                rows = batch.slice(start, end - start)
                yield _aligned(rows.column(0), both, texts(rows.column(1)), block)
                block += 1

    aligned = write_table(
        documents.select(F.col(key).alias("key"), "text").mapInArrow(
            tokenised, f"block bigint, key {key_type}, {sums}, groups_sha256 string, pairs array<bigint>, times array<int>"
        ),
        run_dir(documents.sparkSession, "alignment"),
    )
    used = (
        aligned.select("block", F.inline(F.arrays_zip("pairs", "times")))
        .groupBy("block", F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    )
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # at most one row for each id of a
    counts = used.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("best", F.col("count") == F.max("count").over(same_b))
    own = used.select("block", "pair").join(counts, "pair").select(F.col("block").alias("used_in"), "pair", "count", "best")

    def summed(rows: pa.Table, counted: pa.Table) -> pa.Table:
        pair, count, best = (counted[c].to_numpy() for c in ("pair", "count", "best"))
        order = np.argsort(pair)
        pairs, times = (rows[c].combine_chunks() for c in ("pairs", "times"))
        place = order[np.searchsorted(pair, pairs.flatten().to_numpy(), sorter=order)]
        n = times.flatten().to_numpy().astype(np.int64)
        starts = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        totals = [np.append(0, np.cumsum(value))[starts] for value in (n * best[place], n * count[place])]
        found = rows.drop_columns(["block", "pairs", "times"])
        return found.append_column("n_best", pa.array(np.diff(totals[0]))).append_column("count_sum", pa.array(np.diff(totals[1])))

    result = aligned.groupBy("block").cogroup(own.groupBy("used_in")).applyInArrow(
        summed, f"key {key_type}, {sums}, groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return result.withColumnRenamed("key", key)


def _aligned(keys: pa.Array, both: Tokenizers, block: list[str], number: int) -> pa.RecordBatch:
    """One row per text of a block: its sums and its distinct pairs of linked ids (a in the upper half, b in the lower)."""
    a, b = both.encode(block)
    a_sizes, b_sizes = list(map(len, a)), list(map(len, b))
    found = Alignment(a, b, both.a_bytes, both.b_bytes)
    texts_of_a = np.repeat(np.arange(len(block)), a_sizes)

    def per_text(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, values, len(block)).astype(np.int64)

    row, column = found.links
    codes, place = np.unique(found.a[row] << 32 | found.b[column], return_inverse=True)
    linked, times = np.unique(texts_of_a[row] * max(len(codes), 1) + place, return_counts=True)
    owner, pair = np.divmod(linked, max(len(codes), 1))
    starts = pa.array(np.searchsorted(owner, np.arange(len(block) + 1)), pa.int32())
    last = np.diff(found.a_group, append=-1) != 0
    digests = [hashlib.sha256(w).hexdigest() if w else "" for w in found.written(a_sizes, b_sizes)]
    ones = np.ones(len(row))
    return pa.RecordBatch.from_pydict({
        "block": pa.array([number] * len(block), pa.int64()),
        "key": keys,
        "n_a": pa.array(a_sizes, pa.int64()),
        "n_b": pa.array(b_sizes, pa.int64()),
        "n_groups": per_text(last, texts_of_a),
        "n_links": per_text(ones, texts_of_a[row]),
        "n_group_links": per_text(found.companions, texts_of_a),
        "groups_sha256": digests,
        "pairs": pa.ListArray.from_arrays(starts, codes[pair]),
        "times": pa.ListArray.from_arrays(starts, times.astype(np.int32)),
    })
