"""Near-duplicate documents: MinHash bands propose, odd sketches filter, full shingle sets decide.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form components. The job never
lists all pairs of a group of copies. It works in five steps:

1. Each text becomes a set of shingle hashes, a MinHash value per band row and
   an odd sketch: a bitmap in which every MinHash sample flips one bit, so the
   population count of two bitmaps' XOR estimates how many samples differ.
   Texts with equal sets are one class and go on as one.
2. Classes that share a band are compared by their sketches. Each bucket gives
   a spanning forest of the pairs that look similar enough, with a margin of
   several standard errors, so no true link leaves a cluster.
3. The clusters are the components of these forests.
4. In each cluster the full sets are compared, again for a spanning forest, now
   of exact links.
5. The components of the exact links are the result.

A bucket or cluster of any size is dealt in chunks; each pair of chunks is one
bounded piece of work, and every link lies within some pair of chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.llm.stored import stored
from trendscope.llm.words import mix, sliding_hashes, whole_groups, word_hashes
from trendscope.operators.graphs import component_links

#: MinHash samples: two sets of similarity 0.8 share none of the bands once in a million times.
BANDS, ROWS = 36, 5
SKETCH_BITS = 512
#: How far below the threshold a sketch's estimate may lie for a pair to stay in the running.
MARGIN = 0.18
#: Members and bytes of a group that one chunk holds on average.
CHUNK, CHUNK_BYTES = 4096, 1 << 26

_FACTORS = mix(np.arange(BANDS * ROWS) + 1000) | np.uint64(1)
_TERMS = mix(np.arange(BANDS * ROWS) + 5000)


#: Makes the test that tells which other members of a group member i is linked with.
GroupTest = Callable[[list[bytes], float], Callable[[int, np.ndarray], np.ndarray]]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and their offsets.

    A text with fewer words than ``width`` has all of them as its one shingle;
    a text without words has none.
    """
    words, at = word_hashes(texts, lower=True)
    windows = sliding_hashes(words, width)
    sets, sizes = [], np.zeros(len(at), np.int64)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        if b - a >= width:
            sets.append(np.unique(windows[a : b - width + 1]))
        elif b > a:
            sets.append(mix(sliding_hashes(words[a:b], b - a) + np.uint64(b - a)))
        else:
            continue
        sizes[i + 1] = len(sets[-1])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def set_ids(shingles: np.ndarray, at: np.ndarray) -> list[bytes | None]:
    """A 128-bit digest of each set, whatever its order; null for an empty set."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
    halves = np.stack([mix(s[at[1:]] - s[at[:-1]]) for s in sums], axis=1)
    return [halves[i].tobytes() if at[i + 1] > at[i] else None for i in range(len(at) - 1)]


def _min_hashes(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over each non-empty set; a row for each set."""
    full = np.flatnonzero(np.diff(at))
    out = np.zeros((len(at) - 1, BANDS * ROWS), np.uint64)
    i = 0
    while i < len(full):
        j = max(i + 1, int(np.searchsorted(at[full], at[full[i]] + 30_000)))
        part = shingles[at[full[i]] : at[full[j - 1] + 1]]
        starts = at[full[i:j]] - at[full[i]]
        for k in range(BANDS * ROWS):
            out[full[i:j], k] = np.minimum.reduceat(part * _FACTORS[k] + _TERMS[k], starts)
        i = j
    return out


def _signatures(width: int, band_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, at = shingle_sets(batch.column("text"), width)
            low = _min_hashes(shingles, at)
            rows = mix(low + np.arange(low.shape[1], dtype=np.uint64))
            bands = mix(rows.reshape(len(low), BANDS * ROWS // band_rows, band_rows).sum(axis=2, dtype=np.uint64))
            bits = np.zeros((len(low), SKETCH_BITS), np.uint8)
            where = (rows % np.uint64(SKETCH_BITS)).astype(np.int64)
            np.bitwise_xor.at(bits, (np.arange(len(low))[:, None], where), 1)
            sketches = np.packbits(bits, axis=1)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(at)),
                    pa.array(set_ids(shingles, at), pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
            )

    return run


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """A spanning forest of the graph on 0..n-1 in which ``linked(i, others)`` tells i's neighbours.

    Members already reached are never compared with each other, so a dense
    group costs about its size.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            found = rest[hit]
            rest = rest[~hit]
            for j in found.tolist():
                yield i, j
            queue.extend(found.tolist())


def _looks_similar(sketches: list[bytes], percent: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Test on sketches alone: lets all similar sets and some others through."""
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    # Each differing sample flips two bits: the expected share of ones for the lowest estimate kept.
    differing = (1 - percent / 100 + MARGIN) * BANDS * ROWS
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return lambda i, others: np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= most


def _is_similar(shingles: list[bytes], percent: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact test on full sets: 100 * intersection >= percent * union."""
    sets = [np.frombuffer(s, np.uint64) for s in shingles]
    sizes = np.array([len(s) for s in sets])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        close = (100 * np.minimum(sizes[others], sizes[i])) >= percent * np.maximum(sizes[others], sizes[i])
        out = np.zeros(len(others), dtype=bool)
        near = others[close]
        if len(near):
            values = np.concatenate([sets[j] for j in near])
            spot = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
            same = np.add.reduceat(sets[i][spot] == values, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            out[close] = 100 * same >= percent * (sizes[i] + sizes[near] - same)
        return out

    return linked


def _forests(column: str, test: GroupTest, percent: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spanning links of each sorted group, by ``test`` on its values of ``column``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["bucket", "pair"]):
            ids = table.column("set_id").to_pylist()
            values = table.column(column).to_pylist()
            src, dst = [], []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                for i, j in spanning_links(b - a, test(values[a:b], percent)):
                    src.append(ids[a + i])
                    dst.append(ids[a + j])
            yield pa.record_batch([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])

    return run


def linked_in_groups(members: DataFrame, column: str, test: GroupTest, percent: float) -> DataFrame:
    """Links within the groups of ``members`` (bucket, set_id, ``column``), each pair of chunks on its own.

    ``test(values, percent)`` gets a group's values of the binary ``column`` and
    returns a function as :func:`spanning_links` takes it.
    """
    chunks = F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK, F.sum(F.octet_length(column)) / CHUNK_BYTES))
    sizes = members.groupBy("bucket").agg(chunks.alias("chunks"), F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("set_id"), F.col("chunks"))
    dealt = (
        members.join(sizes.where("n > 1"), "bucket")
        .select("bucket", "set_id", column, "chunks", own.alias("own"), F.explode(F.expr("sequence(0L, chunks - 1)")).alias("other"))
        .select(
            "bucket",
            (F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")).alias("pair"),
            "set_id",
            column,
        )
    )
    return (
        dealt.repartition("bucket", "pair")
        .sortWithinPartitions("bucket", "pair", "set_id")
        .mapInArrow(_forests(column, test, percent), "src binary, dst binary")
        .distinct()
    )


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, at = shingle_sets(batch.column("text"), width)
            ids = set_ids(shingles, at)
            sets = [shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            # A repeated doc_id may bring other texts along; only the one with the expected set counts.
            keep = pa.array([i is not None and i == e for i, e in zip(ids, batch.column("set_id").to_pylist(), strict=True)])
            out = pa.record_batch([batch.column("bucket"), batch.column("set_id"), pa.array(sets, pa.binary())], ["bucket", "set_id", "shingles"])
            yield out.filter(keep)

    return run


def exact_components(docs: DataFrame, classes: DataFrame, loose: DataFrame, width: int, percent: float) -> DataFrame:
    """Components of the exact links among documents that ``loose`` links connect.

    ``classes`` names a document for each distinct set (set_id, doc_id), and
    ``loose`` (src, dst) holds enough pairs of set ids to connect every two
    similar sets. Returns ``set_id`` with ``component_id``, the smallest
    ``doc_id`` of its component.
    """
    clusters = component_links(loose, keys=[])
    clusters = clusters.select(F.col("child").alias("set_id"), F.col("parent").alias("top")).union(
        clusters.select("parent", "parent").distinct()
    )
    wanted = clusters.join(classes, "set_id").select("doc_id", "set_id", F.xxhash64("top").alias("bucket"))
    sets = stored(
        docs.join(wanted, "doc_id")
        .select("bucket", "set_id", "text")
        .mapInArrow(_full_sets(width), "bucket bigint, set_id binary, shingles binary")
        .dropDuplicates(["bucket", "set_id"]),
        "near_duplicates",
    )
    links = component_links(linked_in_groups(sets, "shingles", _is_similar, percent), keys=[])
    tops = links.select(F.col("child").alias("set_id"), F.col("parent").alias("top"))
    labelled = classes.join(tops, "set_id", "left").withColumn("top", F.coalesce("top", "set_id"))
    smallest = labelled.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "top").select("set_id", "component_id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: float = 80, band_rows: int = ROWS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (an integer or a string) and ``text``; other columns
    are not read. Lower thresholds need fewer ``band_rows``, a divisor of the
    number of samples: with 3, a pair at 0.6 shares no band about once in two
    million times. Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (whether that is the row's own). A null or blank text is linked with
    nothing. A null ``doc_id`` is linked with nothing, has no component and is
    kept. Repeated rows share a component, and an empty table gives an empty
    result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        docs.mapInArrow(
            _signatures(width, band_rows), f"doc_id {kind}, n_shingles bigint, set_id binary, bands array<bigint>, sketch binary"
        ),
        "near_duplicates",
    )
    linkable = signed.where("doc_id is not null and set_id is not null")
    classes = linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    shared = (
        linkable.select("set_id", "doc_id", F.explode("bands").alias("bucket"))
        .join(classes, ["set_id", "doc_id"], "left_semi")
        .distinct()
    )
    crowded = shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = stored(shared.join(crowded, "bucket").select("bucket", "set_id", "doc_id"), "near_duplicates")
    sketches = (
        linkable.select("set_id", "doc_id", "sketch")
        .join(members.select("set_id", "doc_id").distinct(), ["set_id", "doc_id"])
        .groupBy("set_id")
        .agg(F.min("sketch").alias("sketch"))
    )
    loose = linked_in_groups(members.select("bucket", "set_id").join(sketches, "set_id"), "sketch", _looks_similar, percent)
    components = exact_components(docs, classes, loose, width, percent)
    return signed.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
