"""License statements in texts.

Short phrases are found word for word.  Longer notices are found by a set
similarity join: a block of words matches a template when it holds at least
``share`` of the template's distinct words, in any order.  Words are ordered by
how often they occur in the corpus, rarest first.  A block can only match if it
shares one of the template's rarest words (prefix filter), has enough words
(length filter), and has enough words left behind the first shared one (position
filter); only what passes is compared in full.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common license notices.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance "
                "with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
}

#: Blocks are at least this long and start every half of it, so a notice of up to half a block lies within one.
BLOCK = 64
#: ASCII characters other than digits and letters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text in lower case: runs of digits, letters and characters beyond ASCII; none for null."""
    spaced = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD, " ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def phrase_places(found: Column, phrase: str) -> Column:
    """Places in the word array ``found``, counted from 0, where ``phrase`` starts."""
    parts = phrase.split(" ")
    starts = F.sequence(F.lit(0), F.size(found) - len(parts))
    here = F.filter(starts, lambda i: F.slice(found, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
    possible = (F.size(found) >= len(parts)) & F.array_contains(found, max(parts, key=len))
    return F.when(possible, here).otherwise(F.array().cast("array<int>"))


def notice_matches(documents: DataFrame, keys: list[str], notices: Mapping[str, str], share: float) -> DataFrame:
    """Per document that holds a notice: ``keys``, the ``notice_labels`` found and their greatest share, ``overlap``.

    Notices may be of any length: each is looked for in blocks of at least twice its words.
    """
    by_block: dict[int, dict[str, str]] = {}
    for label, notice in notices.items():
        block = BLOCK
        while block < 2 * len(notice.split(" ")):
            block *= 2
        by_block.setdefault(block, {})[label] = notice
    found = [matches_in_blocks(documents, keys, some, share, block) for block, some in by_block.items()]
    if len(found) == 1:
        return found[0]
    return reduce(DataFrame.unionByName, found).groupBy(*keys).agg(
        F.flatten(F.collect_list("notice_labels")).alias("notice_labels"), F.max("overlap").alias("overlap")
    )


def matches_in_blocks(documents: DataFrame, keys: list[str], notices: Mapping[str, str], share: float, size: int) -> DataFrame:
    """The same for notices that are looked for in blocks of ``size`` words."""
    wanted = {label: set(notice.split(" ")) for label, notice in notices.items()}
    vocabulary = sorted(set().union(*wanted.values()))
    texts = documents.select(*keys, words(F.col("text")).alias("words"))
    spark = documents.sparkSession
    known = spark.createDataFrame([(w,) for w in vocabulary], "word string")
    counts = {  # one row for each word of the notices
        r.word: r["count"]
        for r in texts.select(F.explode("words").alias("word")).join(F.broadcast(known), "word").groupBy("word").count().collect()
    }
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    # A template's rarest words, each with the number of template words from it on.
    least = {label: ceil(share * len(notice)) for label, notice in wanted.items()}
    heads = [
        (label, rank[w], len(notice) - i, least[label], [rank[x] for x in notice])
        for label, notice in wanted.items()
        for i, w in enumerate(sorted(notice, key=rank.get)[: len(notice) - least[label] + 1])
    ]
    templates = spark.createDataFrame(heads, "label string, head int, behind int, least int, template array<int>")
    rare = F.array(*(F.lit(order[i]) for i in sorted({h[1] for h in heads})))
    ranks = F.create_map(*(F.lit(x) for w, i in rank.items() for x in (w, i)))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size // 2 - 1, F.lit(0)), F.lit(size // 2))
    blocks = (
        texts.where(F.arrays_overlap("words", rare))
        .select(*keys, "words", F.explode(starts).alias("start"))
        .select(*keys, F.array_distinct(F.slice("words", F.col("start") + 1, size)).alias("block"))
        .where(F.arrays_overlap("block", rare))
        .select(*keys, F.array_sort(F.filter(F.transform("block", lambda w: ranks[w]), lambda i: i.isNotNull())).alias("block"))
        .select(*keys, "block", F.posexplode("block").alias("place", "head"))
    )
    overlap = F.size(F.array_intersect("block", "template"))
    return (
        blocks.join(F.broadcast(templates), "head")
        .where((F.size("block") >= F.col("least")) & (F.least(F.size("block") - F.col("place"), F.col("behind")) >= F.col("least")))
        .where(overlap >= F.col("least"))
        .groupBy(*keys)
        .agg(F.collect_set("label").alias("notice_labels"), F.max(overlap / F.size("template")).alias("overlap"))
    )


def license_scan(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                 share: float = 0.8) -> DataFrame:
    """The license statements of each document: one row for each row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (phrases found), ``first_word`` and
    ``last_word`` (where the first and last of them start, or null), ``base_labels``,
    ``labels`` (with those of notices; comma-joined, sorted) and ``score`` (1 for a
    phrase, else the greatest share of a notice found, else 0).  A null text counts
    as empty.  Rows that share a doc_id are told apart by their texts.
    """
    keys = [F.col("doc_id"), F.xxhash64("text").alias("version")]
    found = documents.select(*keys, words(F.col("text")).alias("words")).select(
        "doc_id", "version", F.size("words").alias("n_words"),
        F.array(*(F.struct(F.lit(label).alias("label"), phrase_places(F.col("words"), phrase).alias("places"))
                  for phrase, label in phrases.items())).alias("found"),
    )
    found = found.withColumns({
        "places": F.flatten(F.col("found.places")),
        "base": F.array_distinct(F.filter("found", lambda f: F.size(f["places"]) > 0)["label"]),
    })
    matches = notice_matches(
        documents.select(*keys, "text"), ["doc_id", "version"], notices, share
    ).withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version"))
    none = F.array().cast("array<string>")
    return found.join(matches, same, "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("notice_labels", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("overlap", F.lit(0.0))).alias("score"),
    )
