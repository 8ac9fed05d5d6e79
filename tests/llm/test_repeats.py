"""Removal of repeated passages against a plain search for every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventloom.llm import byte_repeats, word_repeats


def documents(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, repeat themselves, or are missing."""
    random.seed(seed)
    word = lambda: random.choice("lorem ipsum dolor sit amet é ö 中 a b c d e f".split()) + str(random.randint(0, 30))
    passage = [[word() for _ in range(n)] for n in (19, 20, 21, 60)]
    made: list[tuple[int | None, str | None]] = []
    for i in range(60):
        parts = [w for _ in range(random.randint(0, 4)) for w in random.choice([*passage, [word() for _ in range(15)]])]
        made.append((i * 3, random.choice([" ", "\n", "  "]).join(parts)))
    return [*made, (1, None), (2, ""), (4, "x " * 400), (7, made[3][1]), (None, made[5][1]), (200, " ".join(passage[3]))]


def brute(rows, size, split):
    """Rows (id, symbols, flags of removed ones), windows being compared in order of id."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        symbols = split((text or "").encode())
        gone = [False] * len(symbols)
        for i in range(len(symbols) - size + 1):
            window = tuple(symbols[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out.append((key, symbols, gone))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_words(spark, seed):
    rows = documents(seed)
    got = word_repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    want = {(k, len(s), sum(g), b" ".join(w for w, x in zip(s, g) if not x).decode()) for k, s, g in brute(rows, 20, bytes.split)}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert any(r.n_removed for r in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes(spark, seed):
    rows = documents(seed)
    got = byte_repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    want = set()
    for key, symbols, gone in brute(rows, 100, list):
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        want.add((key, len(symbols), sum(gone), spans, bytes(b for b, g in zip(symbols, gone) if not g)))
    assert {(*r[:4], bytes(r.kept)) for r in got} == want and len(got) == len(rows)


def test_suffix_arrays_over_many_batches():
    random.seed(3)
    arrays, seen = byte_repeats.SuffixArrays(), set()
    for size in [1, 1, 5, 2, 40, 3, 3, 100]:
        batch = [bytes(random.choices(b"\x00a", k=7)) for _ in range(size)]
        found = arrays.add(byte_repeats.np.array(batch, "S7")).tolist()
        for text, flag in zip(batch, found):
            assert flag == (text in seen)
            seen.add(text)
    assert len(arrays.levels) <= 7


def test_equal_rows_and_extra_columns(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, long, "a", 1), (1, long, "b", 2), (2, "new words " + long + "\n end", None, 3), (3, long, "c", 4), (4, None, "d", 5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, stretches string, _id int")
    found = word_repeats.without_repeats(df)
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == [(1, 0), (1, 0), (2, 30), (3, 30), (4, 0)]
    cut = word_repeats.cut_texts(df)
    assert cut.columns == df.columns
    assert {tuple(r) for r in cut.collect()} == {*rows[:2], (2, "new words end", None, 3), rows[4]}
    assert word_repeats.cut_texts(df.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("kind", [word_repeats.WordRepeats, byte_repeats.ByteRepeats])
def test_phrases_of_every_document_do_not_fill_a_bucket(spark, monkeypatch, kind):
    random.seed(5)
    # Every text holds the same phrases, too short for a match, between words of its own; some texts are copied.
    own = lambda: " ".join(f"u{random.getrandbits(40)}" for _ in range(12))
    texts = [" ".join(f"{own()} the common phrase{i}" for i in range(12)) for _ in range(400)]
    rows = [(i, text) for i, text in enumerate([*texts, *texts[:50]])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    plain = df.select("doc_id", F.lit(0).alias("version"), "text")
    crowded = kind().crowded(plain, 16_000, 1.0)
    monkeypatch.setattr(kind, "crowded", lambda *_: crowded)
    found = kind().stretches(df)
    assert {r.document.doc_id for r in found.where("stretches IS NOT NULL").collect()} == set(range(400, 450))

    def largest(keys) -> int:
        """Bytes of different strings under one key at most."""
        documents = df.collect()
        ids = byte_repeats.np.array([r.doc_id for r in documents])
        runs = kind().runs(ids, 0 * ids, [r.text.encode() for r in documents], keys)
        sizes = Counter()
        for key, packed in set(zip(runs["key"].to_pylist(), runs["packed"].to_pylist())):
            sizes[key] += len(packed)
        return max(sizes.values())

    assert largest(crowded) <= 16_000 < largest(crowded[:0]) / 2
