"""Quality rules for texts, and verdicts on the hosts they come from.

A text fails for being too short or repeating itself.  Failures are added up by
host, and each host's failure rate is drawn towards the rate of all hosts by a
beta prior fitted to them, so that a few bad texts don't condemn a small host.
Texts of a host whose rate stays above the limit are not kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import raw_texts
from eventloom.streaming.storage import run_dir, write_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of ``WINDOW`` words that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    known: dict[bytes, int] = {}
    one = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    size, length = len(known), 1
    run = one
    while length < WINDOW:  # number the distinct runs of one word more
        _, run = np.unique(run[:-1] * size + one[length:], return_inverse=True)
        length += 1
    repeated = np.flatnonzero(np.bincount(run)[run] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measured(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_measures(text: Column | str) -> Column:
    """A struct of ``MEASURES`` (BIGINT) for each whole text; all 0 for a null text.

    Words are runs of characters other than ASCII white space.  A repeated line
    counts once for each earlier equal line's later copy.
    """

    @F.arrow_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def measure(column: pa.Array) -> pa.Array:
        rows = np.array([measured(t) for t in raw_texts(column)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], list(MEASURES))

    return measure(text)


def fails(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text has under 10 words, or over 20 % of them in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def rejected_hosts(documents: DataFrame, host: str, max_rate: float = 0.5) -> DataFrame:
    """Hosts whose failure rate, drawn towards that of all hosts, is over ``max_rate``.

    Documents without a host belong to none.  The prior's weight comes from how
    far the hosts' rates lie apart; hosts that hardly differ all get the mean rate.
    """
    measures = text_measures("text").alias("m")
    hosts = (
        documents.select(F.col(host).alias("host"), "text").where(F.col("host").isNotNull())
        .select("host", measures)
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if(fails(F.col("m.n_words"), F.col("m.n_repeat_words"))).alias("failed"))
    )
    hosts = write_table(hosts, run_dir(documents.sparkSession, "hosts"))
    # Moments of the rates, without the scatter that counting n texts adds to each.
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n")).alias("noise")
    ).first()
    mean = spread["mean"] or 0.0
    chance = mean * (1 - mean)
    var = max((spread["var"] or 0.0) - chance * (spread["noise"] or 0.0), chance / 10_000)
    weight = max(chance / var - 1, 0.0) if chance else 1.0
    shrunk = (F.col("failed") + weight * mean) / (F.col("n") + weight)
    return hosts.where(shrunk > max_rate).select("host")


def judged(documents: DataFrame, host: str, max_rate: float = 0.5) -> DataFrame:
    """``documents`` with ``measures``, ``base_failed`` and ``kept`` added.

    ``kept`` is false where the text fails or its host is rejected.  Columns of
    these names in ``documents`` are replaced.
    """
    rejected = rejected_hosts(documents, host, max_rate).withColumnRenamed("host", "_rejected_host")
    tested = documents.withColumn("measures", text_measures("text"))
    tested = tested.withColumn("base_failed", fails(F.col("measures.n_words"), F.col("measures.n_repeat_words")))
    return (
        tested.join(rejected, F.col(host) == F.col("_rejected_host"), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("_rejected_host").isNull())
        .drop("_rejected_host")
    )
