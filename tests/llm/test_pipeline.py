"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from eventloom.streaming.storage import write_table


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    random.seed(1)
    text = lambda n: " ".join(f"w{random.randint(0, 5000)}" for _ in range(n))
    passage = text(40)
    copy = text(200)
    rows = [(i, text(60), f"s{i % 5}") for i in range(300)]
    rows = [(i, t + " blorg" if i % 4 == 0 else t, s) for i, t, s in rows]  # a made-up insult
    rows += [(1001, copy, "s1"), (1002, copy, "s2"), (1003, "short", "s1"), (1005, f"{text(50)}\n{passage}", "s1"),
             (1006, f"{text(50)} {passage} {text(9)}", None), (1007, None, "s1"), (1001, copy, "s1")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, source string, kept int, document string")
    folder = str(tmp_path)
    write_table(docs, f"{folder}/documents.parquet")
    write_table(spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int"), f"{folder}/labels.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        ids[name] = sorted(r.doc_id for r in docs.select("doc_id").distinct().collect())
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "source", "kept", "document"]
            last = {r.doc_id: r.text for r in docs.collect()}
            count = docs.count()
    clean = [i for i in range(300) if i % 4]
    assert ids["toxicity"] == [*clean, 1001, 1002, 1003, 1005, 1006, 1007]
    assert ids["quality rules"] == [*clean, 1001, 1002, 1005, 1006]
    assert ids["near-duplicates"] == ids["repeated passages"] == ids["packing"] == [*clean, 1001, 1005, 1006] and count == len(clean) + 3
    assert passage in last[1005] and passage.split()[5] not in last[1006].split()[40:60] and len(last[1006].split()) == 59


def test_near_duplicates_are_told_apart_without_ids(spark, tmp_path):
    random.seed(2)
    a, b, c, d, e = (" ".join(f"w{random.randint(0, 5000)}" for _ in range(200)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, d), (None, e), (9, e), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (9, e), (None, None)], key=str)
