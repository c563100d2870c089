"""Similarity join of texts by their word shingles, with PartEnum signatures.

Two sets with a Jaccard similarity of at least ``percent`` / 100 have sizes in
the same band or in neighbouring ones, and the band bounds how many shingles
they can differ in. The shingle domain is dealt over so many partitions that in
one of them at least the two sets differ by one shingle or none. Each partition
has three parts, and every choice of two parts gives a signature: the shingles a
set has there. One of the three choices leaves the difference out, so similar
sets always share a signature.

Signatures of fewer than two shingles would bring together texts that have
little more than a common phrase. There are some spare partitions for them: a
set leaves such signatures out unless more partitions have one than there are
spares, so two similar sets still share another signature or emit these too.

Sets that share signatures are compared by bitmaps and then as a whole. Documents
with equal sets are one class, and components come from spanning links, so copies
are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.llm.near_duplicates import exact_components, linked_in_groups, set_ids, shingle_sets
from trendscope.llm.stored import stored
from trendscope.llm.words import mix, short_batches

#: Parts of a partition, of which a signature leaves one out.
PARTS = 3
#: Share of partitions added as spares, and the fewest shingles of a signature that needs none.
SPARE, LEAST = 0.05, 2
BITMAP = 512
#: Signatures have so many times more values than there are shingles that few agree by chance.
SPREAD = 1 << 16


def most_differing(sizes: np.ndarray, percent: float) -> np.ndarray:
    """How many shingles two similar sets can differ in, by the sum of their sizes."""
    return (sizes * (100 - percent) / (100 + percent) + 1e-9).astype(np.int64)


def size_bands(largest: int, percent: float) -> np.ndarray:
    """Largest size of each band, up to the band after that of ``largest``; similar sets are at most one band apart."""
    tops = [0]
    while len(tops) < 3 or tops[-2] < largest:
        tops.append(int((tops[-1] + 1) * 100 / percent + 1e-9))
    return np.array(tops)


def partition_signatures(shingles: np.ndarray, at: np.ndarray, percent: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, for its own size band and the next, and the set each one is of.

    Two sets of one band meet in the next one's partitions, so those of a band
    need to hold only what it and the band before it can differ in.
    """
    sizes = np.diff(at)
    tops = size_bands(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(tops, sizes)
    of = np.repeat(np.arange(len(sizes)), sizes)
    own = np.maximum(own, 1)
    place, part, value = mix(shingles ^ np.uint64(3)), mix(shingles ^ np.uint64(4)) % np.uint64(PARTS), mix(shingles)
    found, sets = [], []
    for band in (own, own + 1):
        differing = most_differing(tops[band - 1] + tops[band], percent)
        spare = np.ceil(SPARE * (differing // 2)).astype(np.int64)
        # Distinct sets that may not differ are never similar and need no partition.
        partitions = np.where((differing > 0) & (sizes > 0), differing // 2 + 1 + spare, 0)
        start = np.cumsum(partitions) - partitions
        used = partitions[of] > 0
        cell = (start[of[used]] + (place[used] % partitions[of[used]].astype(np.uint64)).astype(np.int64)) * PARTS + part[used].astype(np.int64)
        counts = np.bincount(cell, minlength=int(partitions.sum()) * PARTS).reshape(-1, PARTS)
        sums = np.zeros(counts.size, np.uint64)
        np.add.at(sums, cell, value[used])
        sums = sums.reshape(-1, PARTS)
        weak = counts.sum(axis=1, keepdims=True) - counts < LEAST
        owner = np.repeat(np.arange(len(sizes)), partitions)
        needs_weak = np.bincount(owner, weak.any(axis=1), minlength=len(sizes)) > spare
        emitted = ~weak | needs_weak[owner][:, None]
        number = (np.arange(len(owner)) - start[owner])[:, None] * PARTS + np.arange(PARTS)
        name = mix((band[owner][:, None] << 40) + number)
        found.append(mix(sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums + name)[emitted])
        sets.append(np.broadcast_to(owner[:, None], emitted.shape)[emitted])
    return np.concatenate(found), np.concatenate(sets)


def _bitmaps(shingles: np.ndarray, at: np.ndarray) -> list[bytes]:
    """Each set's size and a bit for every slice of the domain: the parity of the smallest shingle there."""
    out = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        slices = (shingles[a:b] >> np.uint64(64 - BITMAP.bit_length() + 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(slices, prepend=-1))
        bits = np.zeros(BITMAP, np.uint8)
        bits[slices[first]] = shingles[a:b][first] & np.uint64(1)
        out.append(np.int64(b - a).tobytes() + np.packbits(bits).tobytes())
    return out


def _may_be_similar(bitmaps: list[bytes], percent: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Test on bitmaps: lets all similar sets and some others through.

    Bitmaps differ in no more bits than the sets in shingles. Of long sets a
    slice's smallest shingle differs with a chance of 1 - similarity, and its
    parity half as often; seven standard errors are allowed.
    """
    rows = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)
    sizes, bits = rows[:, 0].astype(np.int64), rows[:, 1:]
    share = (1 - percent / 100) / 2
    most = BITMAP * share + 7 * np.sqrt(BITMAP * share * (1 - share))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        bound = np.minimum(most_differing(sizes[others] + sizes[i], percent), most)
        close = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        return close & (np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= bound)

    return linked


def _keys(ids: list[bytes | None]) -> np.ndarray:
    """Half of each set's digest, which stands for the set next to a signature."""
    return np.array([0 if i is None else int.from_bytes(i[:8], "little", signed=True) for i in ids], np.int64)


def _described(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            shingles, at = shingle_sets(batch.column("text"), width)
            ids = set_ids(shingles, at)
            columns = [np.diff(at), pa.array(ids, pa.binary()), _keys(ids), pa.array(_bitmaps(shingles, at), pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_shingles", "set_id", "key", "bitmap"])

    return run


def _signed(width: int, percent: float, values: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for every signature of every distinct set of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            shingles, at = shingle_sets(batch.column("text"), width)
            keys = _keys(set_ids(shingles, at))
            signatures, sets = partition_signatures(shingles, at, percent)
            first = np.zeros(len(keys), dtype=bool)
            first[np.unique(keys, return_index=True)[1]] = True
            once = first[sets]
            signatures = (signatures[once] % np.uint64(values)).view(np.int64)
            yield pa.record_batch([pa.array(signatures), pa.array(keys[sets[once]])], ["signature", "key"])

    return run


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted signatures: every set that shares one, with the first set that has it."""
    signature, leader = None, 0
    for batch in batches:
        if len(batch) == 0:
            continue
        signatures, keys = batch.column("signature").to_numpy(), batch.column("key").to_numpy()
        starts = np.append(signatures[0] != signature, signatures[1:] != signatures[:-1])
        start = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), -1))
        leaders = np.where(start < 0, leader, keys[start])
        signature, leader = signatures[-1], leaders[-1]
        shared = leaders != keys
        yield pa.record_batch([pa.array(leaders[shared]), pa.array(keys[shared])], ["leader", "key"])


def similar_texts(docs: DataFrame, width: int = 5, percent: float = 80) -> DataFrame:
    """Join the documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (an integer or a string) and ``text``; other columns
    are not read. A-Z count as a-z. A text with fewer words than ``width`` has
    them all as its one shingle. Returns a row for each input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links. A null or blank text is linked with nothing, and so is a null
    ``doc_id``, which has no component. Repeated rows share a component, and an
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(
        docs.mapInArrow(_described(width), f"doc_id {kind}, n_shingles bigint, set_id binary, key bigint, bitmap binary"), "similar_texts"
    )
    linkable = described.where("doc_id is not null and set_id is not null")
    classes = linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    values = min(1 << 63, SPREAD << (linkable.agg(F.sum("n_shingles")).first()[0] or 0).bit_length())
    shared = (
        docs.where("doc_id is not null")
        .mapInArrow(_signed(width, percent, values), "signature bigint, key bigint")
        .repartition("signature")
        .sortWithinPartitions("signature", "key")
        .mapInArrow(_sharing, "leader bigint, key bigint")
        .distinct()
    )
    shared = stored(shared, "similar_texts")
    groups = shared.union(shared.select("leader", "leader").distinct())
    bitmaps = linkable.groupBy("set_id").agg(F.min("key").alias("key"), F.min("bitmap").alias("bitmap"))
    members = groups.join(bitmaps, "key").select(F.col("leader").alias("bucket"), "set_id", "bitmap")
    loose = linked_in_groups(members, "bitmap", _may_be_similar, percent)
    components = exact_components(docs, classes, loose, width, percent)
    return described.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
