"""Every column of the corpus queries against plain computations over a folder's whole documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from xxhash import xxh64_intdigest

from eventloom.llm import queries
from eventloom.llm.text import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Texts by id, in order of id."""
    found = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(found, key=lambda r: r.doc_id)}


@pytest.fixture(scope="module")
def bpe():
    return tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def _rows(df):
    found = {r.doc_id: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_packed_sequences(spark, folder, texts, bpe):
    ids = {i: [*bpe.encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}
    made, filled = defaultdict(int), defaultdict(list)
    for r in sorted(queries.packed_sequences(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == made[r.doc_id] and r.doc_tokens == len(ids[r.doc_id]) and len(piece) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        made[r.doc_id] += r.length
        filled[r.sequence_id].append((r.offset, r.length))
    assert made == {i: len(t) for i, t in ids.items()}
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]] and sum(n for _, n in pieces) <= 1024


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
        if group == before:
            break
    got = _rows(queries.near_duplicate_groups(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_toxicity_scores(spark, folder, texts):
    got = _rows(queries.toxicity_scores(spark, folder))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_quality_verdicts(spark, folder, texts):
    got = _rows(queries.quality_verdicts(spark, folder))
    for i, text in texts.items():
        words = words_of(text)
        places = defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        repeated = {k + n for found in places.values() if len(found) > 1 for k in found for n in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (r.kept and failed)


def _removed(sequences, size):
    """Which symbols lie in a window of ``size`` that also starts earlier."""
    seen = set()
    for i, symbols in sequences:
        gone = np.zeros(len(symbols), bool)
        for k in range(len(symbols) - size + 1):
            window = hash(tuple(symbols[k : k + size])) if isinstance(symbols, list) else symbols[k : k + size]
            if window in seen:
                gone[k : k + size] = True
            seen.add(window)
        yield i, symbols, gone


def test_byte_repeats_removed(spark, folder, texts):
    got = _rows(queries.byte_repeats_removed(spark, folder))
    for i, data, gone in _removed(((i, t.encode()) for i, t in texts.items()), 100):
        spans = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert tuple(got[i])[1:] == (len(data), int(gone.sum()), spans, sha(kept))


def test_word_repeats_removed(spark, folder, texts):
    got = _rows(queries.word_repeats_removed(spark, folder))
    for i, words, gone in _removed(((i, words_of(t)) for i, t in texts.items()), 20):
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert tuple(got[i])[1:] == (len(words), int(gone.sum()), sha(kept.encode()))


def test_piece_round_trip(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = _rows(queries.piece_round_trip(spark, folder))
    for i, text in texts.items():
        ids = model.encode(text, add_eos=True)
        assert tuple(got[i])[1:] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha(model.decode(ids).encode()))


def test_token_totals(spark, folder, texts, bpe):
    got = _rows(queries.token_totals(spark, folder))
    for i, text in texts.items():
        n = len(bpe.encode(text, add_special_tokens=False).ids)
        assert tuple(got[i])[1:] == (len(text.encode()), n, n > 512)


def test_license_scan(spark, folder, texts):
    got = _rows(queries.license_scan(spark, folder))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        found = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places, labels = [k for k, _ in found], {label for _, label in found}
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_nearest_vectors(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect() if r.embedding]
    ids = np.array([r.vec_id for r in rows])
    vectors = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int)
    want = {}
    for q in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[q]
        order = [k for k in np.lexsort((ids, -scores)) if k != q][:20]
        want |= {(ids[q], n): (ids[k], scores[k]) for n, k in enumerate(order, 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()} == want
