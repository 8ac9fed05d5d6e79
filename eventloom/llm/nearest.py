"""Exact top-k inner products with Fagin's threshold algorithm.

A block of vectors keeps, for each dimension, its rows sorted by that
component.  A query reads all lists from their better ends at once.  No row
further down can score more than the query's product with the components last
read, so reading stops when the k-th best score so far is above that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and of queries.
BLOCK = 8192
#: Entries of each list read before the bound is first computed.
FIRST_READ = 8
#: Queries scored at once against a whole block.
TOGETHER = 256


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as BIGINT; null where a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, vector) packed into rows of up to ``BLOCK`` vectors of one length."""
    waiting: dict[int, list] = {}

    def packed(rows: list, width: int) -> pa.RecordBatch:
        ids, vectors = zip(*rows)
        matrix = np.array(vectors, np.int64).reshape(len(rows), width)
        return pa.RecordBatch.from_pydict({"ids": [np.array(ids, np.int64).tobytes()], "width": pa.array([width], pa.int32()),
                                           "matrix": [matrix.tobytes()]})

    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = waiting.setdefault(len(row[1]), [])
            rows.append(row)
            if len(rows) == BLOCK:
                yield packed(waiting.pop(len(row[1])), len(row[1]))
    for width, rows in waiting.items():
        yield packed(rows, width)


class SortedLists:
    """A block of vectors with its sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(float)
        rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.lists = np.concatenate([rising[::-1], rising], axis=1)  # largest first, then smallest first
        self.values = np.take_along_axis(np.tile(self.vectors, 2), self.lists, axis=0)

    def best(self, rows: np.ndarray, scores: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best of ``rows`` other than the query's own; equal scores go to smaller ids."""
        others = self.ids[rows] != query_id
        rows, scores = rows[others], scores[others]
        if len(rows) > k:
            near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[near], scores[near]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]

    def read(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The k best rows if reading the lists finds them within a quarter of the block's entries, else None."""
        n, width = self.vectors.shape
        used = np.flatnonzero(query)
        lists = np.where(query[used] > 0, used, used + width)
        depth = min(FIRST_READ, n)
        while len(used) and depth * len(used) <= n / 4:
            rows = np.unique(self.lists[:depth, lists])
            ids, scores = self.best(rows, self.vectors[rows] @ query, query_id, k)
            if len(ids) == k and self.values[depth - 1, lists] @ query[used] < scores[-1]:
                return ids, scores
            depth = min(4 * depth, n)
        return None

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each query's k best rows.  Queries whose lists can't be left early are scored together against all rows."""
        found = [self.read(i, q, k) for i, q in zip(query_ids, queries)]
        late = [n for n, result in enumerate(found) if result is None]
        every = np.arange(len(self.ids))
        for start in range(0, len(late), TOGETHER):
            some = late[start : start + TOGETHER]
            for n, scores in zip(some, queries[some] @ self.vectors.T):
                found[n] = self.best(every, scores, query_ids[n], k)
        return found


def searched(k: int):
    """The task that finds each query's k best rows of a block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                if row["ids"] != last:
                    last = row["ids"]
                    lists = SortedLists(np.frombuffer(last, np.int64), np.frombuffer(row["matrix"], np.int64).reshape(-1, width))
                queries = np.frombuffer(row["q_matrix"], np.int64).reshape(-1, width).astype(float)
                query_ids = np.frombuffer(row["q_ids"], np.int64)
                found = lists.top(query_ids, queries, k)
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query_ids, [len(ids) for ids, _ in found]),
                    "vec_id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]).astype(np.int64),
                })

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of the highest integer inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    floor(``scale`` * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties going to the smaller vec_id.  Rows without an id or with null or
    non-finite components take no part, repeated rows count once, and vectors of
    different lengths aren't compared.  Scores are exact up to 2**53.  All rows are
    searched in blocks, each for a block of queries at a time.
    """
    rows = vectors.select("vec_id", whole(F.col("embedding"), scale).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).distinct()
    schema = "ids binary, width int, matrix binary"
    # Blocks of queries and of candidates meet, not single rows.  Candidates are dealt out to as many
    # parts as they fill blocks, and the queries go to each part, so no task gets all blocks of one width.
    parts = vectors.count() // BLOCK + 1
    asked = rows.where("asks").select("vec_id", "vector").mapInArrow(blocks, schema)
    asked = asked.select(F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("matrix").alias("q_matrix"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("q_part"))
    dealt = (
        rows.select("vec_id", "vector").repartition(parts).mapInArrow(blocks, schema)
        .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(parts)))
    )
    met = dealt.join(asked, (F.col("width") == F.col("q_width")) & (F.col("part") == F.col("q_part")))
    best = met.mapInArrow(searched(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
