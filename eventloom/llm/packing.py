"""Packing of documents into training sequences with their lexical neighbours.

Terms are token ids with BM25 weights, for which the whole corpus is counted first.
Documents are then sorted by weighted min-hashes of their terms, so that those
that share rare terms stand together, and packed in shards of that order.  A
sequence starts with a seed document, and the unused documents of its shard most
like it fill the sequence greedily; the last one is cut where the sequence ends,
and its rest stays available.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import release_memory, texts, tokenizer_file
from eventloom.streaming.storage import run_dir, write_table

#: Tokens after which a shard is packed.
SHARD = 2_000_000
#: Shards in a range of sort keys, which one task packs, and documents sampled for each range.
SHARDS, SAMPLED = 2, 20
#: Documents that a task works on at a time, unless it packs them.
ROWS = 1024
#: Min-hashes by which documents are sorted.
HASHES = 4
#: Seeds scored together, and the scores held at most unless one seed has more.
SEEDS, SCORES = 32, 4_000_000
#: Terms in more than this share of a shard's documents are scored by a matrix product, the others by their lists.
COMMON = 1 / 16
K1, B = 1.2, 0.75
#: How byte-level BPE vocabularies of this family cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer's JSON file, whose ids are in merging order."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class Corpus:
    """How many documents have each term, and the documents' mean length."""

    def __init__(self, found: np.ndarray, size: int, mean: float):
        self.rarity, self.mean = np.log1p((size - found + 0.5) / (found + 0.5)), mean

    @classmethod
    def of(cls, documents: Sequence[np.ndarray]) -> Corpus:
        return cls(np.bincount(np.concatenate([np.unique(d) for d in documents])), len(documents), np.mean([len(d) for d in documents]))

    def weights(self, documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and BM25 weight of each term of each document, in this order."""
        lengths = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents)), lengths)
        pairs, counts = np.unique((owner << 32) | np.concatenate(documents), return_counts=True)
        owner, term = pairs >> 32, pairs & 0xFFFFFFFF
        return owner, term, self.rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[owner] / self.mean))

    def places(self, documents: Sequence[np.ndarray]) -> list[bytes]:
        """Sort keys: the more weight two documents share, the likelier they start alike."""
        owner, term, weight = self.weights(documents)
        first = np.searchsorted(owner, np.arange(len(documents)))
        chosen = np.zeros((len(documents), HASHES), ">u4")
        for n, draws in enumerate(np.random.default_rng(7).exponential(size=(HASHES, len(self.rarity)))):
            drawn = draws[term] / weight**2
            least = np.flatnonzero(drawn == np.minimum.reduceat(drawn, first)[owner])
            chosen[owner[least], n] = term[least]
        return [key.tobytes() for key in chosen]


class Index:
    """BM25 scores between a shard's documents, over all terms they share."""

    def __init__(self, documents: Sequence[np.ndarray], corpus: Corpus | None = None):
        self.size = len(documents)
        owner, term, weight = (corpus or Corpus.of(documents)).weights(documents)
        found = np.bincount(term)
        common = found > COMMON * self.size
        column, often = np.cumsum(common) - 1, common[term]
        self.common = np.zeros((self.size, common.sum()), np.float32)
        self.common[owner[often], column[term[often]]] = weight[often]
        owner, self.terms, weight = owner[~often], term[~often], weight[~often]
        self.first = np.searchsorted(owner, np.arange(self.size + 1))
        order = np.argsort(self.terms, kind="stable")
        self.owners, self.weights = owner[order], weight[order]
        self.lists = np.r_[0, np.cumsum(np.where(common, 0, found))]
        self.scored: dict[int, np.ndarray] = {}

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """Score of every document for each seed."""
        terms = np.concatenate([self.terms[self.first[s] : self.first[s + 1]] for s in seeds])
        row = np.repeat(np.arange(len(seeds)), self.first[seeds + 1] - self.first[seeds])
        sizes = self.lists[terms + 1] - self.lists[terms]
        entry = np.arange(sizes.sum()) + np.repeat(self.lists[terms] - np.cumsum(sizes) + sizes, sizes)
        rare = np.bincount(np.repeat(row * self.size, sizes) + self.owners[entry], self.weights[entry], len(seeds) * self.size)
        return (self.common[seeds] > 0).astype(np.float32) @ self.common.T + rare.reshape(len(seeds), -1).astype(np.float32)

    def neighbours(self, seed: int, left: np.ndarray | None = None) -> np.ndarray:
        """Documents that share a term with the seed, the most similar first; with ``left``, only those where it isn't 0."""
        if seed not in self.scored:  # the next seeds are scored along with it
            after = np.arange(seed, self.size) if left is None else np.r_[seed, seed + 1 + np.flatnonzero(left[seed + 1 :])]
            seeds = after[: max(1, min(SEEDS, SCORES // self.size))]
            self.scored = dict(zip(seeds.tolist(), self.scores(seeds)))
        scores = self.scored[seed]
        near = np.flatnonzero(scores if left is None else (scores > 0) & (left > 0))
        return near[np.argsort(-scores[near], kind="stable")]


def packed(documents: Sequence[np.ndarray], window: int, corpus: Corpus | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one shard; only the last sequence may have room left."""
    index = Index(documents, corpus)
    start = np.zeros(len(documents), np.int64)
    left = np.array([len(d) for d in documents])
    sequence, following = 0, 0

    def piece(document: int, room: int) -> tuple[int, int, int, int, int]:
        length = min(int(left[document]), room)
        found = (document, int(start[document]), length, sequence, window - room)
        start[document] += length
        left[document] -= length
        return found

    for seed in range(len(documents)):
        while left[seed]:
            room = window
            yield (made := piece(seed, room))
            room -= made[2]
            if room:
                for other in index.neighbours(seed, left).tolist():
                    yield (made := piece(other, room))
                    room -= made[2]
                    if not room:
                        break
            while room and following < len(documents):  # nothing similar is left
                if left[following]:
                    yield (made := piece(following, room))
                    room -= made[2]
                else:
                    following += 1
            sequence += 1


def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``; what their work leaves behind is released at the end."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)
    release_memory()


def pack(documents: DataFrame, window: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """The pieces of documents that make up sequences of ``window`` tokens.

    ``documents`` has ``doc_id`` and ``text``.  A document's tokens are those of the
    tokenizer's JSON file, special strings included, and a closing 0; a null or empty
    text has only that.  Returns ``doc_id``, ``start`` (tokens of the document before
    the piece), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place there).  Every token lies in one
    piece, and sequences are full but for the last of each shard.  Repeated rows are
    packed like others.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer or tokenizer_file("byte_bpe_50k.json")).encode_to_numpy
        for batch in few(batches):
            tokens = [np.append(encode(t, allowed_special="all"), np.uint32(0)) for t in texts(batch.column(1))]
            # Most vocabularies fit into 16 bits; the others' documents take twice the room.
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "wide": pa.array([bool(t.max() >> 16) for t in tokens]),
                "tokens": pa.array([t.astype("<u4" if t.max() >> 16 else "<u2").tobytes() for t in tokens], pa.binary()),
            })

    def decoded(batch: pa.RecordBatch) -> list[np.ndarray]:
        wide, tokens = (batch.column(c).to_pylist() for c in ("wide", "tokens"))
        return [np.frombuffer(t, "<u4" if w else "<u2").astype(np.int64) for w, t in zip(wide, tokens)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = total = np.zeros(0, np.int64)
        for batch in few(batches):
            documents = decoded(batch)
            size = max(len(found), 1 + max(int(d.max()) for d in documents))
            found, total = (np.pad(x, (0, size - len(x))) for x in (found, total))
            found += np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=size)
            total += np.bincount(np.concatenate(documents), minlength=size)
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": term, "found": found[term], "total": total[term]})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few(batches):
            yield pa.RecordBatch.from_pydict({"place": pa.array(corpus.places(decoded(batch)), pa.binary())})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in few(batches):
            found = corpus.places(decoded(batch))
            # The row's number deals out documents with equal keys, such as copies.
            rows = np.arange(row, row + len(batch))
            row += len(batch)
            # Copies of a key that fills several ranges are dealt out to all of them.
            first, last = (np.searchsorted(bounds, np.array(found, object), side) for side in ("left", "right"))
            part = pa.array(first + rows % (last - first + 1), pa.int64())
            yield pa.RecordBatch.from_arrays([part, pa.array(found, pa.binary()), pa.array(rows), *batch.columns], ["part", "place", "row", *batch.schema.names])

    def shard(ids: list[int | None], tokens: list[np.ndarray], sequence: int) -> pa.RecordBatch:
        rows = np.array(list(packed(tokens, window, corpus)), np.int64)
        document, start, length, place, offset = rows.T
        coded = [tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n in rows[:, :3].tolist()]
        sizes = np.array([len(t) for t in tokens])
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()).take(pa.array(document)), "start": start, "length": length, "ids": coded,
            "doc_tokens": sizes[document], "sequence_id": place + sequence, "offset": offset,
        })

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in few(batches):
            for doc_id, document in zip(batch.column("doc_id").to_pylist(), decoded(batch)):
                ids.append(doc_id)
                tokens.append(document)
                size += len(document)
                if size >= SHARD:
                    yield (made := shard(ids, tokens, sequence))
                    sequence = made["sequence_id"][-1].as_py() + 1
                    ids, tokens, size = [], [], 0
                    release_memory()
        if ids:
            yield shard(ids, tokens, sequence)

    columns = "doc_id bigint, wide boolean, tokens binary"
    folder = run_dir(documents.sparkSession, "tokens")
    coded = write_table(documents.select("doc_id", "text").mapInArrow(encoded, columns), folder)
    counts = coded.mapInArrow(counted, "term bigint, found bigint, total bigint").groupBy("term").agg(F.sum("found"), F.sum("total"))
    term, found, total = np.array([tuple(r) for r in counts.collect()], np.int64).reshape(-1, 3).T
    size = int(found.max(initial=0))  # every document has the closing 0
    corpus = Corpus(np.bincount(term, found), size, total.sum() / max(size, 1))
    # Ranges of sort keys, from a sample of documents: it only evens out the tasks' load.
    parts = 1 + int(total.sum()) // (SHARDS * SHARD)
    sampled = coded.sample(min(1.0, SAMPLED * parts / max(size, 1)), 7).mapInArrow(places, "place binary").collect()
    keys = sorted(bytes(r.place) for r in sampled)
    bounds = np.array([keys[i * len(keys) // parts] for i in range(1, parts)] if keys else [], object)
    return (
        coded.mapInArrow(placed, f"part bigint, place binary, row bigint, {columns}")
        .repartition("part").sortWithinPartitions("part", "place", "row").select("doc_id", "wide", "tokens")
        .mapInArrow(shards, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    )
