"""Small text helpers that run inside Python tasks."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

#: Entries a per-process memo holds before it starts afresh, and the longest key it keeps.
MEMO_ENTRIES = 800_000
MEMO_KEY = 64
#: Texts of a column that are Python objects at a time.
TEXTS = 256


class Memo(dict):
    """Results of ``work`` by word: invented and rare words repeat within a task.

    It lives as long as its Python worker and holds at most ``entries``
    short keys, so its memory is bounded whatever the corpus.
    """

    def __init__(self, work: Callable[[Any], Any], entries: int = MEMO_ENTRIES):
        self.work, self.entries = work, entries

    def __missing__(self, key):
        value = self.work(key)
        if isinstance(key, int) or len(key) <= MEMO_KEY:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


HASHES = Memo(xxh64_intdigest, 150_000)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def texts(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, with null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The same as UTF-8 bytes, few of them in memory at a time; the words of ``[^\\x20\\x09-\\x0D]+`` are then ``text.split()``."""
    column = column.cast(pa.binary())
    for start in range(0, len(column), TEXTS):
        yield from (t or b"" for t in column.slice(start, TEXTS).to_pylist())
    release_memory()


def release_memory() -> None:
    """Give memory that is free again back to the system: Python workers live on between tasks, beside Spark's own heap."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not in every C library
        trim(0)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
