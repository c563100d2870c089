"""Phrases whose words occur together more often than their parts would by chance.

Counts come in three passes over the texts: of words, of pairs of frequent
words, and of longer phrases made of frequent pairs. Every part of a frequent
phrase is at least as frequent, so nothing else can belong to one. Tasks learn
which words and pairs are frequent from a bitmap of bounded size. It may let rare
ones through, whose counts then decide, but never holds back a frequent one.

The frequent phrases are kept as streams of counts in two orders: by their first
words, and by their last words. Sorted that way, a phrase stands next to its
parts and its extensions, and merge joins over the sorted streams find the
counts of both parts of every cut and of the phrases one word longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.stored import stored
from trendscope.llm.words import mix, short_batches, text_bytes, word_hashes

#: Bits of a bitmap for each entry, and the most bits that one has.
BITS, MOST_BITS = 16, 1 << 28

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD[list(b" \t")] = True
_ENDS_WORD |= _ENDS_PIECE


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of all texts, the index of every word in order, and how many words follow it in its piece."""
    data, bounds = text_bytes(texts)
    inside = ~_ENDS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    letters = np.cumsum(inside) - inside  # where a byte comes to lie without the separators
    offsets = np.append(letters[starts], inside.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]]))
    coded = words.dictionary_encode()
    # A piece is named by the ends of pieces before it and by its text.
    piece = np.cumsum(_ENDS_PIECE[data])[starts] + np.searchsorted(bounds, starts, "right")
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
    following = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts))
    return coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64), following


def _hash(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases in one language, from the hashes of their first, second, ... words."""
    total = np.full(len(words[0]), word_hashes(pa.array([lang]))[0].sum(dtype=np.uint64))
    for hashes in words:
        total = mix(total ^ hashes)
    return total


def _phrase_hashes(langs: pa.Array, phrases: pa.Array) -> np.ndarray:
    hashes, at = word_hashes(phrases)
    width = int(at[1] - at[0]) if len(phrases) else 1
    names = langs.dictionary_encode()
    out, hashes = np.zeros(len(phrases), np.uint64), hashes.reshape(-1, width)
    for i, lang in enumerate(names.dictionary.to_pylist()):
        own = names.indices.to_numpy() == i
        out[own] = _hash(lang, list(hashes[own].T))
    return out


def _bits_set(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (_phrase_hashes(batch.column("lang"), batch.column("phrase")) % np.uint64(size)).astype(np.int64)
            yield pa.record_batch([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], ["cell", "bits"])

    return run


def _bitmap(frequent: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the frequent phrases, all of one number of words."""
    size = min(MOST_BITS, max(64, 1 << (BITS * frequent.count()).bit_length()))
    cells = frequent.select("lang", "phrase").mapInArrow(_bits_set(size), "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(size // 64, np.int64)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(bitmap)


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = (hashes % np.uint64(len(bitmap) * 64)).astype(np.int64)
    return (bitmap[bits >> 6] >> (bits & 63)) & 1 == 1


def _counted(lang: str, words: pa.Array, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Count equal phrases, given by the indices of their first, second, ... words."""
    code = columns[0]
    for column in columns[1:]:
        code = np.unique(code, return_inverse=True)[1] * len(words) + column
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    phrases = words.take(pa.array(columns[0][first]))
    for column in columns[1:]:
        phrases = pc.binary_join_element_wise(phrases, words.take(pa.array(column[first])), " ")
    return pa.record_batch([pa.array([lang] * len(first), pa.string()), phrases, pa.array(counts)], ["lang", "phrase", "count"])


def _counts(widths: range, known: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the phrases of ``widths`` words whose parts, words or pairs of them, are ``known`` as frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                words, index, following = _words(batch.column("text").filter(pc.equal(langs.indices, i)))
                if known is None:
                    yield _counted(lang, words, [index])
                    continue
                hashes = word_hashes(words)[0]
                if widths.start == 2:
                    frequent = _holds(known.value, _hash(lang, [hashes]))[index]
                    at = np.flatnonzero((following[:-1] > 0) & frequent[:-1] & frequent[1:])
                    yield _counted(lang, words, [index[at], index[at + 1]])
                    continue
                pairs = np.flatnonzero(following > 0)
                distinct, code = np.unique(index[pairs] * len(words) + index[pairs + 1], return_inverse=True)
                frequent = _holds(known.value, _hash(lang, [hashes[distinct // len(words)], hashes[distinct % len(words)]]))
                joined = np.zeros(len(index) + 1, dtype=bool)
                joined[pairs] = frequent[code]
                at = np.flatnonzero(joined)
                for width in widths:
                    at = at[joined[at + width - 2]]
                    yield _counted(lang, words, [index[at + k] for k in range(width)])

    return run


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more, and the number of words of each language.

    ``docs`` has ``lang``, without nulls, and ``text``. Returns (lang, phrase,
    width, count) and (lang, n).
    """

    def count(widths: range, known: Broadcast | None) -> DataFrame:
        rows = docs.mapInArrow(_counts(widths, known), "lang string, phrase string, count bigint")
        return rows.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))

    words = stored(count(range(1, 2), None), "collocations")
    often = F.col("count") >= least
    levels = [words.where(often)]
    for widths in (range(2, 3), range(3, longest + 1)):
        if len(widths):
            levels.append(stored(count(widths, _bitmap(levels[-1])).where(often), "collocations"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    width = F.size(F.split("phrase", " "))
    return phrases.select("lang", "phrase", width.alias("width"), "count"), words.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int | None = None) -> DataFrame:
    """Score the phrases of 2 to ``longest`` words that occur at least ``least`` times, in each language.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null has no
    words). A-Z count as a-z. Texts are cut into pieces at ``. , ; : ! ?`` and
    line breaks, and a phrase lies within a piece. A phrase cut after its first k
    words scores ``floor(1000 * a * n / (l * r))``, where a, l and r count the
    phrase and its two parts and n all words of the language. The cut with the
    lowest score counts, the first one of several. A phrase that never occurs
    outside a longer one is left out.

    Returns ``lang``, ``rank`` (by score, count and phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``; with ``top``, only the first so many of
    each language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases, sizes = frequent_phrases(docs, least, longest)
    words = F.split("phrase", " ")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    candidates = phrases.where("width > 1").withColumn("words", words)
    cut = F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "words", "width", F.col("count").alias("a"), cut)
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("width") - F.col("k")).alias("right"))
    # Streams sorted by first words, then by last words; each is merged with the counts in its order.
    by_left = phrases.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")).hint("merge")
    by_right = phrases.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")).hint("merge")
    # Counts are multiplied as decimals of up to 38 digits.
    score = F.expr("(1000BD * a * n) div (cast(l as decimal(19)) * r)")
    scored = (
        cuts.join(by_left, ["lang", "left"])
        .join(by_right, ["lang", "right"])
        .join(sizes, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest"))
    )
    shorter = F.explode(F.array(part(1, F.col("width") - 1), part(2, F.col("width") - 1))).alias("phrase")
    extended = candidates.where("width > 2").select("lang", shorter, F.col("count").alias("a")).distinct().hint("merge")
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = scored.join(extended, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
