"""Language identification by held-out accuracy and on odd rows."""

from __future__ import annotations

import numpy as np

from eventloom.llm import languages, queries


def test_held_out_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = queries.predicted_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    scored = found.collect()
    assert sorted(r.doc_id for r in scored) == sorted(truth)
    apart = [r for r in scored if r.held_out and truth[r.doc_id]]
    right = [r.lang_pred == truth[r.doc_id] for r in apart]
    assert len(apart) > 100 and np.mean(right) > 0.98
    assert all(0 <= r.score <= 1 for r in scored)
    assert abs(np.mean([r.score for r in apart]) - np.mean(right)) < 0.03


# Sentences made up for the test.
SPOKEN = {"aa": "tala mira sono bela ", "bb": "krzk brrt dzvk plsh "}


def _rows(n):
    return [(i, SPOKEN[lang] * (1 + i % 3) + str(i), lang, 0) for i, lang in enumerate(["aa", "bb"] * n)]


def test_odd_rows(spark):
    schema = "doc_id int, text string, lang string, place int"
    odd = [(None, "tala", "cc", 0), (3, None, "aa", 0), (4, "12 !?", "bb", 0), (5, "krzk", None, 0), *[(6, "mira tala", "aa", 0)] * 30]
    model = languages.train(spark.createDataFrame(_rows(40) + odd, schema))
    asked = [None, "", "123 ... \n", "sono bela mira", "DZVK", "brrt " * 80_000, "\U0001f600"]
    df = spark.createDataFrame([(t,) for t in asked], "text string")
    got = [r.found for r in df.select(languages.language("text", model).alias("found")).collect()]
    assert [r.lang_pred for r in got] == ["und", "und", "und", "aa", "bb", "bb", "und"]
    assert [r.score == 0 for r in got] == [True, True, True, False, False, False, True]
    assert len(model.buckets) < languages.BUCKETS / 10


def test_nothing_to_learn(spark):
    schema = "doc_id int, text string, lang string"
    asked = spark.createDataFrame([("tala",)], "text string")
    for docs in ([], [(1, "tala", None)], [(1, None, "aa")]):
        model = languages.train(spark.createDataFrame(docs, schema))
        assert tuple(asked.select(languages.language("text", model).alias("f")).first().f) == ("und", 0.0)
    model = languages.train(spark.createDataFrame([(1, "tala", "aa")], schema))
    assert tuple(asked.select(languages.language("text", model).alias("f")).first().f) == ("aa", 1.0)
    model = languages.train(spark.createDataFrame([(1, "1", "aa"), (2, "--", "bb")], schema))
    assert asked.select(languages.language("text", model).alias("f")).first().f.lang_pred in ("aa", "bb")


def test_temperature_makes_sure_scores_milder_when_they_are_wrong():
    logits = np.array([[9.0, 0.0]] * 10)
    assert languages.fit_temperature(logits, np.array([0] * 6 + [1] * 4)) > 5
    assert languages.fit_temperature(logits[:0], np.zeros(0, int)) == 1
