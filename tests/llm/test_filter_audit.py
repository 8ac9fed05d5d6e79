"""The filter audit against filters applied one after another to every document."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from helpers import rows

from eventloom.llm import filter_audit, queries


def _failed(docs):
    """Names of the filters that each (id, text, ...) fails."""
    owners = defaultdict(list)
    for key, text, *_ in docs:
        if key is not None:
            owners[text or ""].append(key)
    out = []
    for key, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": any(key is None or other < key for other in owners[text]),
        }.items() if fails})
    return out


def _audit(docs, labels):
    failed = _failed(docs)
    out = Counter()
    for part in {d[2] or "" for d in docs}:
        mine = [(f, labels.get(d[0], (None, None))) for f, d in zip(failed, docs) if (d[2] or "") == part]
        shapley, lines = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(removed)
                lines.append((part, order, step, len(left), len(removed), sum(name in f for f, _ in mine) - len(removed),
                              sum(f == {name} for f, _ in mine), sum(m[0] == 1 for _, m in removed), sum(m[1] == 1 for _, m in removed)))
        out.update((*line, shapley[line[1][line[2] - 1]]) for line in lines)
    return out


def test_audit_of_whole_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert rows(queries.filter_interactions(spark, folder)) == _audit(docs, labels)


def test_audit_of_odd_rows(spark):
    # Documents made up for the test: ids missing and repeated, empty and very long texts, equal texts in several parts.
    long = " ".join(f"w{i}" for i in range(90_000))
    docs = [(5, "Same text", "en"), (2, "Same text", None), (2, "Same text", ""), (None, "Same text", "en"), (None, None, "en"),
            (None, "", "fr"), (7, long, "en"), (8, long + " #", "en"), (9, "é " * 300, "fr"), (9, None, "fr"), (1, "A b\x1cc\x85d", "en")]
    labels = [(5, 1, 0), (2, None, 1), (2, 1, None), (None, 1, 1), (9, 0, 1), (77, 1, 1)]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, lang string, part int").drop("part")
    marks = spark.createDataFrame(labels, "doc_id int, quality int, toxic int")
    known = {5: (1, 0), 2: (1, 1), 9: (0, 1)}
    assert rows(filter_audit.audit(df, marks)) == _audit(docs, known)
    clashing = df.withColumnsRenamed({"doc_id": "digest", "lang": "mask"})
    assert rows(filter_audit.audit(clashing, marks.withColumnRenamed("doc_id", "digest"), "digest", "mask")) == _audit(docs, known)
    assert filter_audit.audit(df.limit(0), marks).count() == 0
    assert rows(filter_audit.audit(df, marks.limit(0))) == _audit(docs, {})


def test_wide_counters_do_not_overflow():
    width = (1000).bit_length()
    packed = sum(filter_audit.outcomes(0b10001, width) for _ in range(1000))
    fields = filter_audit.unpacked(packed, width)
    assert set(fields) == {0, 1000} and sum(fields) == 120 * 1000
