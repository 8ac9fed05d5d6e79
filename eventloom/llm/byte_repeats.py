"""Byte strings that repeat earlier ones, found with families of suffix arrays.

A match is 100 bytes.  Suffixes are compared within buckets: all suffixes whose
next 100 bytes have one minimiser meet in its bucket.  A bucket reads documents in
order, in batches.  A batch gets a suffix array, which is scanned against those of
earlier batches for matches of full length and then joins them; arrays of similar
size merge, so that there are only logarithmically many.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from eventloom.llm.repeats import MIX, Repeats, cut, removed

#: Suffixes in a batch.
BATCH = 1 << 17


class SuffixArrays:
    """Sorted suffixes, cut to the length of a match, in a family of arrays of geometric sizes."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each suffix of a new batch occurs in an earlier batch or earlier in this one."""
        level, first, inverse = np.unique(suffixes, return_index=True, return_inverse=True)
        old = np.zeros(len(level), bool)
        for other in self.levels:
            place = np.minimum(np.searchsorted(other, level), len(other) - 1)
            old |= other[place] == level
        again = np.ones(len(suffixes), bool)
        again[first] = False
        self.levels.append(level[~old])
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)
        self.levels = [x for x in self.levels if len(x)]
        return again | old[inverse]


class ByteRepeats(Repeats):
    window, gram = 100, 12

    def symbols(self, texts):
        joined = b"".join(texts)
        size = len(joined)
        words = np.frombuffer(joined + bytes(self.gram), np.uint8).astype(np.uint64)
        for step in (1, 2, 4):  # eight bytes from each on
            words = words[:-step] | (words[step:] << np.uint64(8 * step))
        hashes = (words[:size] ^ (words[:size] >> np.uint64(31))) * MIX
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX + words[self.gram - 8 :][:size] * np.uint64(0xC2B2AE3D27D4EB4F)
        return np.array([len(t) for t in texts]), hashes ^ (hashes >> np.uint64(32)), np.arange(size + 1), joined

    def sides(self, packed, at):
        after = packed[at : at + self.gram + self.side]
        before = packed[at - self.side : at + self.gram] if at >= self.side else b""
        return before, after if len(after) == self.gram + self.side else b""

    def repeated(self, packed):
        arrays, flags = SuffixArrays(), []
        counts = np.array([len(text) - self.window + 1 for text in packed])
        batch = np.cumsum(counts) // BATCH
        edges = np.flatnonzero(np.r_[True, batch[1:] != batch[:-1], True]).tolist()
        for a, b in zip(edges, edges[1:]):
            joined = np.frombuffer(b"".join(packed[a:b]), np.uint8)
            inside = np.arange(counts[a:b].sum()) + np.repeat(np.arange(b - a) * (self.window - 1), counts[a:b])
            suffixes = np.lib.stride_tricks.sliding_window_view(joined, self.window)[inside]
            flags += np.split(arrays.add(suffixes.view(f"S{self.window}").ravel()), np.cumsum(counts[a:b])[:-1])
        return flags


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the bytes in 100-byte strings that also start earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the other bytes joined (BINARY: a cut may fall inside a character),
    for each row of ``documents``.  Earlier means a smaller doc_id or an earlier place
    in the same document; matches may overlap.  A null text counts as empty.  Rows
    that share an id are ordered by a hash of their texts, and equal rows are
    treated alike.
    """

    def kept(text: bytes, stretches: list[dict] | None) -> tuple[int, int, int, bytes]:
        if not stretches:
            return len(text), 0, 0, text
        gone = removed(stretches, len(text))
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()

    found = ByteRepeats().stretches(documents.select("doc_id", "text"))
    kind = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return found.select("document.doc_id", cut(kept, kind).alias("cut")).select("doc_id", "cut.*")
