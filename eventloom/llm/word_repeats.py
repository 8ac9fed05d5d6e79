"""Passages of words that repeat earlier ones, found in buckets of super-k-mers.

A window is 20 words.  The windows that share a minimiser travel as one string of
words (a super-k-mer) to the minimiser's bucket, where sorting the windows of all
its strings brings equal ones together.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.repeats import MIX, Repeats, cut, removed
from eventloom.llm.text import word_hashes


class WordRepeats(Repeats):
    window, gram = 20, 3

    def symbols(self, texts):
        found = [t.split() for t in texts]
        words = [w for text in found for w in text]
        places = np.cumsum([0, *(len(w) + 1 for w in words)])
        codes = np.r_[word_hashes(words), np.zeros(self.gram, np.uint64)]
        hashes = codes[: len(words)]
        for i in range(1, self.gram):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX + codes[i : i + len(words)]
        return np.array([len(t) for t in found]), hashes, places, b" ".join([*words, b""])

    def sides(self, packed, at):
        words = packed.split()
        after = words[at : at + self.gram + self.side]
        before = words[at - self.side : at + self.gram] if at >= self.side else []
        return b" ".join(before), b" ".join(after) if len(after) == self.gram + self.side else b""

    def repeated(self, packed):
        windows, sizes = [], []
        for row, text in enumerate(packed):
            words = text.split()
            ends = np.cumsum([len(w) + 1 for w in words]).tolist()
            starts = [0, *ends]
            count = len(words) - self.window + 1
            sizes.append(count)
            windows += [(text[starts[i] : ends[i + self.window - 1] - 1], row, i) for i in range(count)]
        flags = [np.zeros(n, bool) for n in sizes]
        windows.sort()
        for (before, _, _), (window, row, i) in zip(windows, windows[1:]):
            if window == before:
                flags[row][i] = True
        return flags


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the words in 20-word windows that also start earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by single spaces, for each row of ``documents``.  Earlier means a smaller doc_id
    or an earlier place in the same document.  Words are runs of characters other
    than ASCII white space; a null text has none.  Rows that share an id are
    ordered by a hash of their texts, and equal rows are treated alike.
    """

    def kept(text: bytes, stretches: list[dict] | None) -> tuple[int, int, str]:
        words = text.split()
        gone = removed(stretches, len(words))
        left = [w for w, g in zip(words, gone.tolist()) if not g] if stretches else words
        return len(words), len(words) - len(left), b" ".join(left).decode()

    found = WordRepeats().stretches(documents.select("doc_id", "text"))
    return found.select("document.doc_id", cut(kept, "n_words bigint, n_removed bigint, kept string").alias("cut")).select("doc_id", "cut.*")


def cut_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated words cut from ``text``, each with the white space after it.

    Documents without a repeat keep their text as it is, and those of which no word
    is left are dropped.
    """

    def kept(text: bytes, stretches: list[dict] | None) -> tuple[str | None]:
        if not stretches:
            return (text.decode(),)
        words = re.findall(rb"[^ \t-\r]+[ \t-\r]*", text.lstrip())
        left = [w for w, gone in zip(words, removed(stretches, len(words)).tolist()) if not gone]
        return (b"".join(left).decode() if left else None,)

    found = WordRepeats().stretches(documents).withColumn("_kept", cut(kept, "kept string")["kept"])
    repeated = F.col("stretches").isNotNull()
    columns = [
        F.when(repeated, F.col("_kept")).otherwise(F.col("text")).alias("text") if c == "text" else F.col("document")[c].alias(c)
        for c in documents.columns
    ]
    return found.where(~repeated | F.col("_kept").isNotNull()).select(*columns)
