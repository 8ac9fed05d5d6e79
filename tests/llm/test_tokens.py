"""Token counts and SentencePiece ids against the libraries that define them."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
import sentencepiece
import tokenizers

from eventloom.llm import packing
from eventloom.llm.pieces import PieceModel, round_trip
from eventloom.llm.text import tokenizer_file
from eventloom.llm.token_counts import Counter, token_count

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "\x1c", "é", "é", "中文", "😀", "'s", "'ll", "12", "_", "!",
         "<|endoftext|>", "<s>", "▁", "?!", "\x00", "　", "\U000323b0", " x", "hello", "ﬁ", "re"]


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    random.seed(5)
    made = ["".join(random.choices(PARTS, k=random.randint(0, 14))) for _ in range(4000)]
    return made + [" " * n + "the" for n in range(40)] + ["", " ", "ab" * 3000, "word " * 5000]


def test_counts_match_the_library(odd_texts):
    path = tokenizer_file("byte_bpe_50k.json")
    count = Counter(path)
    want = tokenizers.Tokenizer.from_file(path).encode_batch(odd_texts, add_special_tokens=False)
    assert [count(t) for t in odd_texts] == [len(w.ids) for w in want]


def test_packing_ids_match_the_library(odd_texts):
    path = tokenizer_file("byte_bpe_50k.json")
    encode = packing.encoding(path).encode
    want = tokenizers.Tokenizer.from_file(path).encode_batch(odd_texts, add_special_tokens=False)
    assert [encode(t, allowed_special="all") for t in odd_texts] == [w.ids for w in want]


def test_pieces_match_the_library(odd_texts):
    path = tokenizer_file("piece_bpe_32k.model")
    model, library = PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [memoryview(model.encode(t)).cast("i").tolist() for t in odd_texts]
    assert ids == library.encode(odd_texts)
    assert [model.decode(i) for i in ids] == [library.decode(i) for i in ids]


def test_columns_take_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(None,), ("",), ("hello world",)], "text string")
    both = rows.select(token_count("text").alias("n"), round_trip("text").alias("coded"))
    assert [(r.n, len(r.coded.ids), r.coded.decoded) for r in both.collect()] == [(0, 1, ""), (0, 1, ""), (2, 4, "hello world")]
    assert both.where("false").count() == 0
    assert rows.limit(0).select(token_count("text")).count() == 0


def test_another_kind_of_tokenizer_is_refused():
    with pytest.raises(ValueError):
        Counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_stay_apart_exactly_when_merging_leaves_them():
    model = PieceModel(tokenizer_file("piece_bpe_32k.model"))
    for word in ("▁unbelievable", "▁Donaudampfschiff", "▁aaaaaaaa", "ational", "▁çréenaux"):
        for start, cut, end in combinations(range(len(word) + 1), 3):
            pair = [model.ids.get(word[start:cut]), model.ids.get(word[cut:end])]
            if all(p is not None and (model.merged(w) == [p]) for p, w in zip(pair, (word[start:cut], word[cut:end]))):
                assert model.apart(*pair) == (model.merged(word[start:end]) == pair)
