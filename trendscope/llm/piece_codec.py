"""Encode texts to the ids of a byte-pair SentencePiece model, and decode them again.

The encoder gives exactly what merging pairs by score gives, but finds it by
backtracking. From each position it takes the longest piece (an Aho-Corasick
automaton finds it), checks that merging the last two pieces' characters anew
would lead to the same two pieces, and otherwise tries the next shorter piece.
A position from which no piece works is marked in a bitfield and never tried
again, so the work stays linear in the text. Neighbouring pieces that are
compatible pair by pair are the result of merging the whole text.

No piece of such a model has a space after another character, so no merge
crosses a word's start: words are encoded one by one and the frequent ones are
remembered. The vocabulary is read on the driver and sent with the tasks.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendscope.llm.columns import without

SPACE = "▁"
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 400_000
ROWS_AT_ONCE = 256


def read_vocabulary(path: str) -> tuple[tuple[str, float, str], ...]:
    """``(piece, score, kind)`` for each id; kind is ``text``, ``byte``, ``unknown`` or ``control``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def kind(i: int) -> str:
        if model.is_byte(i):
            return "byte"
        if model.is_unknown(i):
            return "unknown"
        return "control" if model.is_control(i) or model.is_unused(i) else "text"

    return tuple((model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size()))


class PieceCodec:
    """Encoder and decoder for one vocabulary with byte fallback and an added leading space."""

    def __init__(self, vocabulary: tuple[tuple[str, float, str], ...]):
        self.scores = {p: s for p, s, kind in vocabulary if kind == "text"}
        self.ids = {p: i for i, (p, _, kind) in enumerate(vocabulary) if kind == "text"}
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(vocabulary) if kind == "byte"}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte fallback")
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("the model has pieces that span words")
        # A piece that merging its own characters does not give never comes out.
        merged = {p: self._merge(p) for p in self.scores}
        self.usable = {p for p, (parts, _, _) in merged.items() if parts == [p]}
        self.lasts = {p: merged[p][1] for p in self.usable}
        self.firsts = {p: merged[p][2] for p in self.usable}
        self.automaton = ahocorasick.Automaton()
        # A node's branches are searched in the order of insertion: frequent pieces have small ids.
        for p in sorted(self.usable, key=self.ids.__getitem__):
            self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.usable), None) for p in self.usable}
        self.words = self._cut_where_no_piece_goes()
        self.remembered: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        # Bytes above 127 stand as lone surrogates until a whole run of them can be read as UTF-8.
        surface = {"byte": lambda p: bytes([int(p[3:5], 16)]).decode("ascii", "surrogateescape"), "unknown": lambda p: " ⁇ "}
        self.surface = [surface.get(kind, lambda p: p if kind == "text" else "")(p) for p, _, kind in vocabulary]

    def _cut_where_no_piece_goes(self) -> re.Pattern:
        """Split a text into words, and words from marks such as full stops.

        Letters part from marks except for those that some piece joins with a
        mark; what holds one of them stays whole up to the next space.
        """
        joined = {pair for p in self.scores for pair in pairwise(p) if pair[0].isalnum() != pair[1].isalnum() and pair[0] != SPACE}
        joining = re.escape("".join(sorted({c for pair in joined for c in pair if c.isalnum()})) + "_")
        return re.compile(rf"{SPACE}*+(?:[^\W{joining}]++|[^\w{SPACE}]++)(?![{joining}])|{SPACE}*+[^{SPACE}]++|{SPACE}++")

    def _merge(self, text: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """Merge the best-scored pair, the leftmost of equals, until no pair is a piece.

        Also returns what stood last and what stood first in the text over
        time, each with the lowest score of any merge up to the one that
        absorbed it.
        """
        parts, scores, lowest = list(text), self.scores, inf
        lasts, firsts = [], []
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            lowest = min(lowest, best)
            if at == 0:
                firsts.append((parts[0], lowest))
            if at == len(parts) - 2:
                lasts.append((parts[-1], lowest))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts, [*lasts, (parts[-1], -inf)], [*firsts, (parts[0], -inf)]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces gives these pieces again.

        It does unless a pair across the border is merged first. Such a pair
        must stand at the same time and score higher than the merges that would
        absorb either side; of equal scores the leftmost goes first.
        """
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self._stay_apart(self.lasts.get(left) or [(left, -inf)], self.firsts.get(right) or [(right, -inf)])
        return known

    def _stay_apart(self, lasts: list[tuple[str, float]], firsts: list[tuple[str, float]]) -> bool:
        i = j = 0
        while True:
            (last, until_last), (first, until_first) = lasts[i], firsts[j]
            score = self.scores.get(last + first)
            if score is not None and score > until_last and score >= until_first:
                return False
            if until_last == until_first == -inf:
                return True
            if until_last >= until_first:
                i += 1
            else:
                j += 1

    def _longest(self, word: str, at: int) -> str:
        """The longest piece at a position, or its one character where there is none."""
        for end, piece in self.automaton.iter_long(word, at):
            if end - len(piece) + 1 == at:
                return piece
            break
        return word[at]

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; a character outside the vocabulary stands alone."""
        found = [piece for _, piece in self.automaton.iter_long(word)]
        if sum(map(len, found)) != len(word):
            found = []
        compatible, known = self._compatible, self.pairs.get
        # The longest pieces stand as far as they are compatible.
        out, at = found[:1], len(found[0]) if found else 0
        for piece in found[1:]:
            fits = known((out[-1], piece))
            if not (compatible(out[-1], piece) if fits is None else fits):
                break
            out.append(piece)
            at += len(piece)
        size = len(word)
        if at == size:
            return out
        open_at = bytearray(b"\1") * (size + 1)
        piece = self._longest(word, at)
        while at < size:
            end = at + len(piece)
            if open_at[end]:
                fits = known((out[-1], piece)) if out else True
                if compatible(out[-1], piece) if fits is None else fits:
                    out.append(piece)
                    at = end
                    piece = self._longest(word, at) if at < size else ""
                    continue
            shorter = self.shorter.get(piece)
            if shorter is None:
                open_at[at] = 0
                piece = out.pop()
                at -= len(piece)
            else:
                piece = shorter
        return out

    def _word(self, word: str) -> bytes:
        """The ids of a word as 32-bit integers. The words of the last two rounds are remembered."""
        ids = self.before.get(word)
        if ids is None:
            numbers: list[int] = []
            for piece in self.pieces(word):
                known = self.ids.get(piece)
                if known is None:
                    numbers.extend(self.bytes[b] for b in piece.encode())
                else:
                    numbers.append(known)
            ids = array("i", numbers).tobytes()
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.before, self.remembered = self.remembered, {}
        self.remembered[word] = ids
        return ids

    def encode(self, text: str) -> array:
        """The ids of a whole text, without begin or end ids."""
        if not text:
            return array("i")
        known, new = self.remembered.get, self._word
        found = []
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            ids = known(word)
            if ids is None:
                ids = new(word)
                known = self.remembered.get
            found.append(ids)
        return array("i", b"".join(found))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are not UTF-8 become replacement characters."""
        text = "".join(map(self.surface.__getitem__, ids))
        if text.startswith(SPACE):
            text = text[1:]
        text = text.replace(SPACE, " ")
        return text if text.isascii() else text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(vocabulary: tuple[tuple[str, float, str], ...]) -> PieceCodec:
    return PieceCodec(vocabulary)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _row(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _encode(vocabulary: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in _in_parts(batches):
            ids, ends = array("i"), [0]
            for text in batch.column("text"):
                ids += codec.encode(text.as_py() or "")
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            yield _row(batch, "ids", lists)

    return run


def _decode(vocabulary: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in _in_parts(batches):
            texts = [codec.decode(x.values.drop_null().to_numpy().tolist()) if x.is_valid else None for x in batch.column("ids")]
            yield _row(batch, "decoded", pa.array(texts, pa.string()))

    return run


def _with(df: DataFrame, extra: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), extra])


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the ids of each whole ``text`` (an array of ints); a null or empty text has none.

    ``docs`` keeps its other columns; one named ``ids`` is replaced.
    """
    docs = without(docs, ["ids"])
    return docs.mapInArrow(_encode(read_vocabulary(model_path)), _with(docs, "ids array<int>"))


def decode_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of each ``ids`` array; a null array gives null, a null id nothing.

    A column named ``decoded`` is replaced.
    """
    docs = without(docs, ["decoded"])
    return docs.mapInArrow(_decode(read_vocabulary(model_path)), _with(docs, "decoded string"))
