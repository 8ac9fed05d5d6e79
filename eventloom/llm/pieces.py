"""SentencePiece BPE encoding with a table of prefixes, and decoding.

Every prefix of a text has exactly one possible last piece: the one that may
follow the last piece of the shorter prefix before it.  The table of last pieces
is filled from left to right with the matches of an automaton over the
vocabulary, and the ids are read from it backwards.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventloom.llm.merging import WIDE, merge
from eventloom.llm.text import Memo, texts, tokenizer_file

SPACE = "▁"
RUNS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceModel:
    """Encodes and decodes as the library does for the BPE model file at ``path``.

    The model must keep texts as they are, put a space before a text and spell
    characters outside the vocabulary in bytes.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" a  b ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}" or model.piece_to_id("<0x00>") == model.unk_id():
            raise ValueError(f"not a byte-fallback model that keeps texts as they are: {path}")
        size, self.end = model.vocab_size(), model.eos_id()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        inner = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in inner}
        order = {score: rank for rank, score in enumerate(sorted({-model.get_score(i) for i in inner}))}
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"a piece of this model reaches into another word or line: {path}")
        self.spelled = [b""] * size  # what each id stands for
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.ranks, self.joined = {}, {}
        self.made = [-1] * size  # when merging makes each piece; characters are there from the start
        self.halves: dict[int, tuple[int, int]] = {}  # the last merge that makes a piece
        self.matches = ahocorasick.Automaton()
        real = {i for piece, i in self.ids.items() if len(piece) == 1}  # others may never come out of merging
        for piece, i in sorted(self.ids.items(), key=lambda item: -model.get_score(item[1])):
            rank = order[-model.get_score(i)]
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    self.ranks[a * WIDE + b], self.joined[a * WIDE + b], self.made[i] = rank, i, rank
                    if a in real and b in real and self.apart(a, b, rank):
                        self.halves[i] = a, b
                        real.add(i)
            if i in real and not piece.startswith(SPACE * 2):
                self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.fits = Memo(lambda pair: self.apart(*divmod(pair, WIDE)))
        self.bare = Memo(self.encode_word)
        self.spaced = Memo(lambda word: self.encode_word(SPACE + word))
        self.line_end = self.spell("\n")

    def apart(self, a: int, b: int, until: float = inf) -> bool:
        """Whether pieces ``a`` and ``b`` stay two when their joint text is merged up to rank ``until``.

        The merges that made them are undone from the last on; in between, the symbols
        at the border must not have joined.
        """
        made, rank = self.made, self.ranks.get
        while rank(a * WIDE + b, inf) >= until:
            if made[a] > made[b]:
                until, a = made[a], self.halves[a][1]
            elif made[b] >= 0:  # of equal merges the left one comes first
                until, b = made[b] + 1, self.halves[b][0]
            else:
                return True
        return False

    def merged(self, text: str) -> list[int | str]:
        """A text's pieces by merging alone: ids, and characters outside the vocabulary as they are."""
        parts, _ = merge([self.ids.get(c, -1) for c in text], self.ranks, self.joined)
        return [char if part == -1 else part for char, part in zip(text, parts) if part != -2]

    def spell(self, char: str) -> bytes:
        return array("i", [self.bytes[b] for b in char.encode()]).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a word with the spaces before it, as native 32-bit integers."""
        if word.startswith(SPACE * 2):  # runs of spaces share one score, so their order of merging matters
            pieces = self.merged(word)
        else:
            last = [-1] * (len(word) + 1)  # last[n]: the last piece of the first n characters
            sizes, fits = [1] * (len(word) + 1), self.fits
            for end, (piece, size) in self.matches.iter(word):  # longest first at each end
                end += 1
                if last[end] < 0 and ((before := last[end - size]) < 0 or fits[before * WIDE + piece]):
                    last[end], sizes[end] = piece, size
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end] if last[end] >= 0 else word[end - 1])
                end -= sizes[end]
            pieces.reverse()
        return b"".join(self.spell(p) if isinstance(p, str) else array("i", [p]).tobytes() for p in pieces)

    def encode(self, text: str) -> bytes:
        """Ids of a text without an end id."""
        if not text:
            return b""
        lines = []
        for line in f" {text}".replace(SPACE, " ").split("\n"):
            if "  " in line:
                lines.append(b"".join(map(self.bare.__getitem__, RUNS.findall(line.replace(" ", SPACE)))))
            else:
                head, *words = line.split(" ")
                lines.append((self.bare[head] if head else b"") + b"".join(map(self.spaced.__getitem__, words)))
        return self.line_end.join(lines)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once in each Python worker."""
    return PieceModel(path)


def round_trip(text: Column | str, model: str | None = None) -> Column:
    """Encode each whole text with an end id, and decode it again.

    Returns a struct of ``ids`` (array of INT) and ``decoded`` (STRING).  A null
    or empty text has the end id only and decodes to the empty text.  ``model`` is
    the path of a model file on every worker.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def both(column: pa.Array) -> pa.Array:
        pieces = piece_model(model or tokenizer_file("piece_bpe_32k.model"))
        end = array("i", [pieces.end]).tobytes()
        coded = [pieces.encode(t) + end for t in texts(column)]
        offsets = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
        decoded = pa.array([pieces.decode(memoryview(c).cast("i").tolist()) for c in coded], pa.string())
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text)
