"""Passages that occur more than once in a corpus, found in partitioned suffix trees.

Only nodes at the depth of a whole window matter: two suffixes that share one
begin with the same ``window`` words. A suffix tree of all positions would need
those words for each of them, so the suffixes are dealt out by a prefix that
neighbouring ones have in common: of the runs of ``window // 2`` words within a
window, the one with the smallest hash. Equal windows have equal prefixes, and
consecutive windows mostly share theirs and travel as one stretch of text.

1. Prefixes are counted. Most occur once, and nothing that begins there repeats.
2. The stretches of the other prefixes go to their subtrees. A subtree is built
   by sorting its windows; neighbours with equal words hang under one deep
   internal node, which is a repeated window.
3. Where a prefix has too many stretches for one task, it is lengthened to the
   whole window, and Spark groups the windows themselves.

Hashes only decide where windows meet. The words decide whether they are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trendscope.llm.bitmaps import broadcast_bitmap, holds
from trendscope.llm.columns import packed, without
from trendscope.llm.stored import stored
from trendscope.llm.words import short_batches, sliding_hashes, whole_groups, word_hashes

#: Stretches of one prefix that a task takes; beyond that, the prefix is lengthened.
SUBTREE_STRETCHES = 1 << 16

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TEXT = ["text_a", "text_b"]


def _stretches(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common prefix: its hash, the text, the first window's word in the text, and the windows."""
    words, at = word_hashes(texts)
    width = max(1, window // 2)
    runs = sliding_hashes(words, width)
    n = len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    lowest, place = runs[:n].copy(), np.arange(n)
    for k in range(1, window - width + 1):
        lower = runs[k : k + n] < lowest
        lowest[lower] = runs[k : k + n][lower]
        place[lower] = np.flatnonzero(lower) + k
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    starts = np.flatnonzero(np.arange(n) + window <= at[1:][text])
    begins = np.flatnonzero(np.diff(place[starts], prepend=-1) | np.diff(text[starts], prepend=-1))
    first = starts[begins]
    return lowest[first], text[first], first - at[text[first]], np.diff(np.append(begins, len(starts)))


def _prefixes(window: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            found, counts = np.unique(_stretches(batch.column("text"), window)[0], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "stretches"])

    return run


def _sent(window: int, shared: Broadcast, large: Broadcast, alone: bool) -> Batches:
    """The words of all stretches whose prefix occurs again: those of large subtrees, each window ``alone``, or the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            prefix, text, start, windows = _stretches(batch.column("text"), window)
            kept = holds(shared.value, prefix) & (holds(large.value, prefix) == alone)
            prefix, text, start, windows = prefix[kept], text[kept], start[kept], windows[kept]
            if alone:
                step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                prefix, text, start = np.repeat(prefix, windows), np.repeat(text, windows), np.repeat(start, windows) + step
                windows = np.ones(len(start), np.int64)
            passages, current, words = [], -1, []
            for i, a, n in zip(text.tolist(), start.tolist(), windows.tolist(), strict=True):
                if i != current:
                    current, words = i, batch.column("text")[i].as_buffer().to_pybytes().split()
                passages.append(b" ".join(words[a : a + n + window - 1]))
            ids = [batch.column(c).take(pa.array(text)) for c in TEXT]
            yield pa.record_batch(
                [pa.array(prefix.view(np.int64)), *ids, pa.array(start), pa.array(windows), pa.array(passages, pa.binary()).cast(pa.string())],
                ["prefix", *TEXT, "start", "windows", "words"],
            )

    return run


def equal_runs(words: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A number for each window that starts at one of ``at``, the same for windows of equal ``words`` only."""
    hashes = sliding_hashes(words.astype(np.uint64), window)[at]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    one, other = at[order][1:][same], at[order][:-1][same]
    if all((words[one + k] == words[other + k]).all() for k in range(window)):
        out = np.zeros(len(at), np.int64)
        out[order] = np.cumsum(np.append(0, ~same))[: len(at)]
        return out
    # Some windows only have a hash in common: number the runs of 1, 2, 3, ... words exactly.
    number = words[at]
    for k in range(1, window):
        number = np.unique(number * (int(words.max()) + 1) + words[at + k], return_inverse=True)[1]
    return number


def _repeated(window: int, keep_first: bool) -> Batches:
    """Windows of each subtree that occur more than once, as stretches of words to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["prefix"]):
            split = pc.split_pattern(table.column("words").combine_chunks(), " ")
            words = split.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
            windows = table.column("windows").to_numpy()
            begins = np.cumsum(split.value_lengths().to_numpy()) - split.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(windows)), windows)
            step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            number = equal_runs(words, begins[row] + step, window)
            removed = np.bincount(number)[number] > 1
            start = table.column("start").to_numpy()[row] + step
            if keep_first:
                order = np.lexsort((start, *[table.column(c).to_numpy()[row] for c in reversed(TEXT)]))
                removed[order[np.unique(number[order], return_index=True)[1]]] = False
            hit = np.flatnonzero(removed)
            first = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
            ids = [table.column(c).combine_chunks().take(pa.array(row[hit[first]])) for c in TEXT]
            yield pa.record_batch([*ids, pa.array(start[hit[first]]), pa.array(np.diff(np.append(first, len(hit))))], [*TEXT, "start", "windows"])

    return run


def _remove(window: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, marks in zip(batch.column("text"), batch.column("marks").to_pylist(), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(words))
                if marks:
                    left = np.ones(len(words), dtype=bool)
                    for mark in marks:
                        left[mark["start"] : mark["start"] + mark["windows"] + window - 1] = False
                    words = [words[i] for i in np.flatnonzero(left).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            found = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.record_batch([batch.column("row"), *found], ["row", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, keep_first: bool = False) -> DataFrame:
    """Find the words of each text that belong to a passage found elsewhere too.

    A window is ``window`` consecutive words of one text. A word is removed if
    any window that covers it also starts somewhere else, in another text or in
    the same one. All windows are judged on the input texts. With
    ``keep_first``, one copy of each window stays; rows with the same text then
    keep the same words.

    Returns ``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the
    words left over joined by single spaces; input columns of these names are
    replaced. A null text has no words, a text shorter than a window keeps all
    of its words, and every copy of a repeated row loses its windows.
    """
    docs = packed(
        without(docs, ["n_words", "n_removed", "kept_text"]), "text", F.xxhash64("text").alias(TEXT[0]), F.xxhash64(F.lit(1), "text").alias(TEXT[1])
    )
    texts = docs.select("text", *TEXT)
    if keep_first:
        texts = texts.dropDuplicates(TEXT)
    counts = texts.select("text").mapInArrow(_prefixes(window), "hash bigint, stretches bigint").groupBy("hash").agg(F.sum("stretches").alias("n"))
    shared = stored(counts.where("n > 1"), "repeated_passages")
    large = shared.where(F.col("n") > SUBTREE_STRETCHES).select("hash")
    bitmaps = broadcast_bitmap(shared.select("hash")), broadcast_bitmap(large)
    place = f"{TEXT[0]} bigint, {TEXT[1]} bigint, start bigint, windows bigint"

    def sent(alone: bool) -> DataFrame:
        return texts.where("text is not null").mapInArrow(_sent(window, *bitmaps, alone), f"prefix bigint, {place}, words string")

    marks = sent(False).repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_repeated(window, keep_first), place)
    if not large.isEmpty():
        single = stored(sent(True), "repeated_passages")
        where = F.struct(*TEXT, "start")
        nodes = single.groupBy("words").agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("first")).where("n > 1")
        # Written first, so that Spark can split the join where one window has very many copies.
        found = single.join(stored(nodes, "repeated_passages"), "words").where((where != F.col("first")) | F.lit(not keep_first))
        marks = marks.union(found.select(*TEXT, "start", "windows"))
    marks = marks.groupBy(*TEXT).agg(F.collect_set(F.struct("start", "windows")).alias("marks"))
    schema = StructType(
        [docs.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    )
    cut = docs.join(marks, TEXT, "left").select("row", "text", "marks").mapInArrow(_remove(window), schema)
    return cut.select("row.*", "n_words", "n_removed", "kept_text")
