"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame, keep: list[str], *cols: Column) -> DataFrame:
    """Project ``cols`` through a generator that yields exactly one row per input row.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into the filter.  For a parse built in several steps that
    copies the whole parse into the filter: it is evaluated twice and grows
    too large for whole-stage code generation.  A filter cannot move below a
    generator when it reads generated columns, so the parse stays computed
    once, inside generated code, and filters run on its result.  Columns
    named in ``keep`` pass through unchanged, which also keeps any
    partitioning on them.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))


def in_chunks(df: DataFrame, ts: str, chunk_seconds: int, before: int = 0, after: int = 0) -> DataFrame:
    """Cut rows into ``chunk``s of time, each with the rows of ``before`` seconds before it and ``after`` seconds after it.

    A window function over a key and ``chunk`` then sees all that lies so close to a row, but never a busy
    key's whole history.  Every row is ``own`` in one chunk; its copies in others only serve as neighbours.
    """
    micros, length = F.unix_micros(ts), chunk_seconds * 1_000_000

    def chunk(at: Column) -> Column:
        return F.floor(at / length)

    first, last = chunk(micros - after * 1_000_000), chunk(micros + before * 1_000_000)
    placed = df.withColumn("chunk", F.explode(F.sequence(first, last)))
    return placed.withColumn("own", F.col("chunk") == chunk(micros))
