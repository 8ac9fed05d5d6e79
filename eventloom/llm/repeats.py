"""Windows of symbols that occur more than once in a corpus.

A text is a row of symbols (words or bytes), and a window is a fixed number of
them.  Each window has a minimiser, the short run of symbols inside it with the
smallest hash.  Equal windows have equal minimisers, and neighbouring windows
mostly share one, so they travel together as one packed string to the bucket of
their minimiser.  There each operator compares windows in its own way.  Where so
many different strings share a minimiser that they would fill a bucket, each
window travels alone, to a bucket that its whole text chooses.

Documents are ordered by id, rows that share an id by a hash of their text; a
null id comes first.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventloom.llm.text import raw_texts, release_memory

#: Bytes of text whose windows are found at once, and of packed strings sent at once.
READ, SEND = 1 << 18, 24 << 20
#: Bytes of text for each bucket at most, and the share of documents sampled to find crowded minimisers.
BUCKET, SAMPLED = 16 << 20, 1 / 64
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64((1 << 32) - 1)
RUN = pa.schema([("at", pa.int8()), ("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int64()),
                 ("count", pa.int32()), ("packed", pa.binary())])
ORDER = [("doc_id", "ascending"), ("version", "ascending"), ("start", "ascending")]


def in_order(runs: pa.Table) -> pa.Table:
    """Runs from the earliest on, those of equal rows (one id and text) once."""
    runs = runs.sort_by(ORDER)
    own = np.stack([runs[column].to_numpy() for column, _ in ORDER])
    return runs.filter(pa.array(np.r_[True, (own[:, 1:] != own[:, :-1]).any(axis=0)][: len(runs)]))


def several(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once; 0 stands for no key."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts[inverse] > 1) & (keys != 0)


def seen_before(packed: pa.ChunkedArray) -> np.ndarray:
    """Whether each string equals an earlier one."""
    again = several(np.fromiter(map(hash, packed.to_pylist()), np.int64, len(packed)))
    rows = np.flatnonzero(again)
    codes = packed.take(pa.array(rows)).combine_chunks().dictionary_encode().indices.to_numpy()
    again[rows[np.unique(codes, return_index=True)[1]]] = False
    return again


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


class Repeats(ABC):
    """How texts are cut into symbols and how their windows are compared."""

    window: int  #: symbols in a window
    gram: int  #: symbols in a minimiser

    @abstractmethod
    def symbols(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
        """The number of symbols of each text, a hash of the ``gram`` symbols from each on, where each
        symbol starts in the joined texts (and where one after the last would), and the joined texts."""

    @abstractmethod
    def sides(self, packed: bytes, at: int) -> tuple[bytes, bytes]:
        """The minimiser, the symbol ``at`` of a packed string, with ``side`` symbols before it, and with
        as many after it; empty where the string has fewer."""

    @abstractmethod
    def repeated(self, packed: list[bytes]) -> list[np.ndarray]:
        """For each packed string, whether each of its windows occurs earlier in the list or in the string."""

    @property
    def side(self) -> int:
        """Every window has so many symbols before its minimiser, or so many after it."""
        return (self.window - self.gram + 1) // 2

    def runs(self, doc_ids: np.ndarray, versions: np.ndarray, texts: list[bytes], crowded: np.ndarray) -> pa.Table:
        """The runs of windows with one minimiser, as rows of ``RUN`` with the ``key`` that chooses their bucket.

        Windows whose minimiser's key is one of ``crowded`` (sorted) are runs of their own.
        """
        sizes, hashes, places, joined = self.symbols(texts)
        windows = np.maximum(sizes - self.window + 1, 0)
        total = int(windows.sum())
        if not total:
            return RUN.append(pa.field("key", pa.uint64())).empty_table()
        first = np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(texts)), windows)
        at = np.arange(total) + (first - np.cumsum(windows) + windows)[text]
        order = ((hashes * MIX) & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
        where = (least(order, self.window - self.gram + 1)[at] & LOW).astype(np.int64)
        keys = hashes[where] >> np.uint64(32)
        alone = np.isin(keys, crowded)
        new = np.flatnonzero(np.r_[True, (where[1:] != where[:-1]) | alone[1:]])
        count = np.diff(np.r_[new, total])
        start, text = at[new], text[new]
        ends = places[start + count + self.window - 1].tolist()
        packed = [joined[a:b] for a, b in zip(places[start].tolist(), ends)]
        keys, alone = keys[new], np.flatnonzero(alone[new])
        keys[alone] = [xxh64_intdigest(packed[i]) >> 32 for i in alone]
        columns = [(where[new] - start).astype(np.int8), doc_ids[text], versions[text], start - first[text], count.astype(np.int32), packed]
        return pa.table(columns, schema=RUN).append_column("key", pa.array(keys))

    def found(self, batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.Table]:
        """The runs of documents (``doc_id``, ``version``, ``text``), of few at a time."""
        for batch in batches:
            doc_ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            texts = list(raw_texts(batch.column(2)))
            part = np.cumsum([len(t) for t in texts]) // READ
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for a, b in zip(edges[:-1], edges[1:]):
                yield self.runs(doc_ids[a:b], versions[a:b], texts[a:b], crowded)

    def crowded(self, rows: DataFrame, size: int = BUCKET, share: float = SAMPLED) -> np.ndarray:
        """Keys of the minimisers whose different strings take over ``size`` bytes, judged by ``share`` of the documents.

        The sample only evens out the buckets: windows are compared whatever it holds.  As strings take
        a few times the room of the text, there are at most a few such keys for each bucket.
        """

        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for runs in self.found(batches, np.zeros(0, np.uint64)):
                yield from runs.select(["key", "packed"]).cast(pa.schema([("key", pa.int64()), ("packed", pa.binary())])).to_batches()

        different = (
            rows.sample(share, 7)
            .mapInArrow(strings, "key bigint, packed binary")
            .select("key", F.xxhash64("packed").alias("digest"), F.octet_length("packed").alias("size"))
            .distinct()
        )
        full = different.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > size * share)
        return np.array(sorted(r.key for r in full.collect()), np.uint64)

    def sent(self, buckets: int, crowded: np.ndarray):
        """The task that packs a corpus's runs by bucket."""

        def packets(waiting: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            runs = in_order(pa.concat_tables(waiting))
            # Of equal strings only the first travels whole: the others are known to be repeats.
            known = seen_before(runs["packed"])
            runs = runs.set_column(5, "packed", pc.if_else(pa.array(known), None, runs["packed"]))
            spread = np.where(known, runs["version"].to_numpy().view(np.uint32), runs["key"].to_numpy())
            bucket = ((spread * MIX) >> np.uint64(33)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            runs, bucket = runs.select(RUN.names).take(pa.array(order)), bucket[order]
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
            for a, b in zip(edges[:-1], edges[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, RUN, options=options) as writer:
                    writer.write_table(runs.slice(a, b - a).combine_chunks())
                yield pa.RecordBatch.from_pydict({"bucket": [bucket[a]], "runs": [sink.getvalue().to_pybytes()]})

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0
            for runs in self.found(batches, crowded):
                waiting.append(runs)
                size += runs.nbytes
                if size >= SEND:
                    yield from packets(waiting)
                    waiting, size = [], 0
            if size:
                yield from packets(waiting)
            waiting = []
            release_memory()

        return send

    def compared(self, packets: pa.Table) -> pa.Table:
        """Stretches of repeated windows in one bucket."""
        runs = pa.concat_tables(pa.ipc.open_stream(p).read_all() for p in packets["runs"].to_pylist())
        known = runs["packed"].is_null()
        stretches = [runs.filter(known).select(["doc_id", "version", "start", "count"])]
        runs = runs.filter(pc.invert(known))
        # Equal windows share a minimiser and what stands on one side of it.
        sides = (self.sides(p, a) for p, a in zip(runs["packed"].to_pylist(), runs["at"].to_pylist()))
        before, after = np.fromiter((hash(s) if s else 0 for pair in sides for s in pair), np.int64).reshape(-1, 2).T
        runs = in_order(runs.filter(pa.array(several(before) | several(after))))
        if len(runs):
            again = seen_before(runs["packed"])
            stretches.append(runs.filter(pa.array(again)).select(["doc_id", "version", "start", "count"]))
            runs = runs.filter(pa.array(~again))
            found = self.repeated(runs["packed"].to_pylist())
            sizes = [len(f) for f in found]
            flags = np.concatenate(found)
            row = np.repeat(np.arange(len(runs)), sizes)
            place = np.arange(len(flags)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            edge = np.r_[True, (row[1:] != row[:-1]) | (flags[1:] != flags[:-1])]
            begin = np.flatnonzero(edge)
            count = np.diff(np.r_[begin, len(flags)])
            begin, count = begin[flags[begin]], count[flags[begin]]
            ids, versions, starts = (runs[c].to_numpy()[row[begin]] for c in ("doc_id", "version", "start"))
            stretches.append(pa.table([ids, versions, starts + place[begin], count.astype(np.int32)], ["doc_id", "version", "start", "count"]))
        found = pa.concat_tables(stretches)
        end = pc.add(pc.add(found["start"], found["count"].cast(pa.int64())), self.window - 1)
        return pa.table([found["doc_id"], found["version"], found["start"], end], ["doc_id", "version", "begin", "end"])

    def stretches(self, documents: DataFrame) -> DataFrame:
        """For each row of ``documents``, its columns as a struct ``document``, its ``text``, and ``stretches``.

        Stretches are the symbols (``begin``, ``end``) in windows that occur earlier; they
        may overlap, and are null where there are none.  Rows of one id and text
        count as one document.
        """
        spark = documents.sparkSession
        first = F.lit(-(2**63)).cast("bigint")
        rows = documents.select(
            F.struct("*").alias("document"), "text", F.coalesce("doc_id", first).alias("_id"), F.hash("text").alias("_version")
        )

        def compared(packets: pa.Table) -> pa.Table:
            found = self.compared(packets)
            release_memory()
            return found

        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET)
        texts = rows.select("_id", "_version", "text")
        found = (
            texts.mapInArrow(self.sent(buckets, self.crowded(texts)), "bucket bigint, runs binary")
            .groupBy("bucket")
            .applyInArrow(compared, "doc_id bigint, version int, begin bigint, end bigint")
            .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
            .agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))
        )
        return rows.join(found, ["_id", "_version"], "left").select("document", "text", "stretches")


def removed(stretches: list[dict] | None, size: int) -> np.ndarray:
    """For each of ``size`` symbols, whether a stretch holds it."""
    edges = np.zeros(size + 1, np.int64)
    for stretch in stretches or ():
        edges[stretch["begin"]] += 1
        edges[stretch["end"]] -= 1
    return np.cumsum(edges[:size]) > 0


def cut(work, kind: str, text: Column | str = "text", stretches: Column | str = "stretches") -> Column:
    """``work(text, stretches)`` for each document, as a struct of type ``kind``."""

    @F.arrow_udf(kind)
    def each(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        names = [field.strip().split(" ")[0] for field in kind.split(",")]
        rows = [work(t, s) for t, s in zip(raw_texts(texts), stretches.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], names) if rows else pa.array([], pa.struct([]))

    return each(text, stretches)
