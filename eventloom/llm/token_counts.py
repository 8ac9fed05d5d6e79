"""Token counts of byte-level BPE vocabularies, without making token ids.

A token count is the number of a text's bytes less the merges that byte-pair
merging makes, so no identifier is looked up.  Texts are cut where no token can
reach across: at single spaces between words and around longer white space.
Counts of the pieces are remembered by each Python worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm.merging import WIDE, merge
from eventloom.llm.text import Memo, texts, tokenizer_file

#: Characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space other than one plain space between words.
GAP = re.compile(f"([{SPACE}]{{2,}}|[{SPACE.replace(' ', '')}]|^ | $)")
#: How these tokenizers cut a printable ASCII word, with Ġ for a space before it.
ASCII_WORDS = re.compile("'(?:s|t|re|ve|m|ll|d)|Ġ?[A-Za-z]+|Ġ?[0-9]+|Ġ?[^A-Za-z0-9Ġ]+|Ġ")


class Counter:
    """Counts tokens as the library does for the tokenizer file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        if model["normalizer"] or model["pre_tokenizer"]["type"] != "ByteLevel" or model["model"]["type"] != "BPE":
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        pairs = [tuple(p) if isinstance(p, list) else tuple(p.split(" ")) for p in model["model"]["merges"]]
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.numbers = {c: i for i, c in enumerate({c for a, b in pairs for c in a + b})}
        numbers = dict(self.numbers)
        for a, b in pairs:
            numbers.setdefault(a + b, len(numbers))
        codes = [numbers[a] * WIDE + numbers[b] for a, b in pairs]
        self.ranks = {code: rank for rank, code in enumerate(codes)}
        self.joined = {code: numbers[a + b] for code, (a, b) in zip(codes, pairs)}
        special = [t["content"] for t in model["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.parts = Memo(self.merged)
        self.bare = Memo(self.counted)
        self.spaced = Memo(lambda word: self.counted(f" {word}"))

    def merged(self, word: str) -> int:
        """Tokens of one word, given as one character for each of its bytes."""
        return len(word) - merge([self.numbers.get(c, -1) for c in word], self.ranks, self.joined)[1]

    def counted(self, piece: str) -> int:
        if piece.isascii() and piece.isprintable():
            return sum(map(self.parts.__getitem__, ASCII_WORDS.findall(piece.replace(" ", "Ġ"))))
        return sum(self.parts[word] for word, _ in self.split(piece))

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        total, parts = 0, GAP.split(text)
        for i in range(0, len(parts), 2):
            head, *words = parts[i].split(" ")
            gap = parts[i - 1] if i else ""
            if head:
                if gap.endswith(" "):  # the last space of a gap belongs to the word after it
                    total, gap = total + self.spaced[head], gap[:-1]
                else:
                    total += self.bare[head]
                    if len(gap) > 1:  # other white space before a word stands alone
                        total, gap = total + self.bare[gap[-1]], gap[:-1]
            if gap:
                total += self.bare[gap]
            total += sum(map(self.spaced.__getitem__, words))
        return total

    def __call__(self, text: str) -> int:
        if not self.special:
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The counter for the file at ``path``, made once in each Python worker."""
    return Counter(path)


def token_count(text: Column | str, tokenizer: str | None = None) -> Column:
    """Tokens of each whole text, as a BIGINT; a null or empty text has none.

    Special strings inside a text count as one token each, and no begin or end
    token is added.  ``tokenizer`` is the path of a tokenizer's JSON file on
    every worker.
    """

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        tokens = counter(tokenizer or tokenizer_file("byte_bpe_50k.json"))
        return pa.array(map(tokens, texts(column)), pa.int64())

    return count(text)
