"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.streaming.storage import run_dir, write_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with a link.

    ``links`` has two columns of one orderable type.  Links are rewired in turns:
    each node hands its larger neighbours (then its smaller ones) to the smallest
    node next to it, until only stars are left.  The number of turns grows with the
    logarithm of the longest path, no node's neighbours are ever gathered in one
    row, and every turn is written to the shared folder, so a lost executor costs
    no earlier turn.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "links")

    def rewired(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has v <= u, a star's root pointing to itself."""
        both = edges.select("u", "v")
        if larger:
            both = both.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        moved = both.join(least, "u").where(F.col("v") > F.col("u") if larger else F.lit(True))
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        if not larger:  # a node also stays with its own smallest neighbour
            out = out.union(least.select("u", F.col("m").alias("v")))
        return out.where("u != v").distinct()

    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges = write_table(edges, f"{folder}/0")
    turn, state = 0, None
    while True:
        turn += 1
        edges = write_table(rewired(rewired(edges, True), False), f"{folder}/{turn}")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
