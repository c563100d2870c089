"""Nearest neighbours by inner product, from one small-world graph per shard.

Vectors fall into bands of like length, and by their hash into shards within
each band. A walk through a graph takes little longer in a large one, so large
tables get larger shards and not only more of them. Each shard holds a
hierarchical navigable small-world graph: nodes are sorted by level, so the
graph of each level is one flat array of neighbour numbers over the first so
many nodes. Searches walk down the levels and then keep a beam of the best
nodes; the walks of many queries advance together. A query goes to every shard
and the shards' best results are merged.

Equal vectors are one node. To search by inner product, each vector gets one
more component that brings all of a shard's vectors to the same length. As
lengths within a shard are alike, that component never outweighs the others.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.stored import stored
from trendscope.llm.words import mix

SHARD_VECTORS = 8192  # a table of so many vectors has one shard
SHARD_BYTES = 1 << 26  # most that the vectors of one shard take
LINKS = 16  # neighbours a new node takes; a node holds twice as many
BUILD_BEAM = 80
SEARCH_BEAM = 300
STEP = 16  # nodes of one walk that are expanded together
BATCH = 512
WALKS = 256  # queries whose walks advance together
QUERY_BLOCK = 32768


def beam_search(
    vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, step: int = STEP
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes found for each query, best first, with their similarities; -1 marks free places."""
    n, size = len(queries), len(neighbours)
    ids = np.full((n, width), -1, np.int32)
    near = np.full((n, width), -np.inf, np.float32)
    done = np.ones((n, width), dtype=bool)
    ids[:, 0], done[:, 0] = entries, False
    near[:, 0] = np.einsum("ij,ij->i", vectors[entries], queries)
    seen = np.zeros(n * size, dtype=bool)
    seen[np.arange(n) * size + entries] = True
    active = np.arange(n)
    while len(active):
        # The best nodes that have not been expanded, for every query that still has some.
        free = ~done[active]
        at, place = np.nonzero(free & (np.cumsum(free, axis=1, dtype=np.int32) <= step))
        done[active[at], place] = True
        found = neighbours[ids[active[at], place]]
        places = ((active[at] * size)[:, None] + found)[found >= 0]
        places = np.sort(places[~seen[places]])
        places = places[np.diff(places, prepend=-1) > 0]
        seen[places] = True
        bounds = np.searchsorted(places, np.arange(n + 1) * size)
        query = np.repeat(np.arange(n), np.diff(bounds))
        node = places - query * size
        score = np.empty(len(node), np.float32)
        for q in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(bounds[q], bounds[q + 1])
            score[own] = vectors.take(node[own], axis=0) @ queries[q]

        better = score > near[query, -1]
        query, node, score = query[better], node[better], score[better]
        count = np.bincount(query, minlength=n)
        changed = np.flatnonzero(count)
        if len(changed):
            row = np.repeat(np.arange(len(changed)), count[changed])
            column = width + np.arange(len(query)) - (np.cumsum(count) - count)[query]
            shape = (len(changed), width + count.max())
            all_near, all_ids, all_done = np.full(shape, -np.inf, np.float32), np.full(shape, -1, np.int32), np.ones(shape, dtype=bool)
            all_near[:, :width], all_ids[:, :width], all_done[:, :width] = near[changed], ids[changed], done[changed]
            all_near[row, column], all_ids[row, column], all_done[row, column] = score, node, False
            order = np.argsort(-all_near, axis=1)[:, :width]
            near[changed] = np.take_along_axis(all_near, order, axis=1)
            ids[changed] = np.take_along_axis(all_ids, order, axis=1)
            done[changed] = np.take_along_axis(all_done, order, axis=1)
        active = active[~done[active].all(axis=1)]
    return ids, near


def _spread_out(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Per row of candidates (best first, -1 for none), those nearer to the node than to any taken before, then the best of the rest."""
    candidates = vectors[ids]
    between = candidates @ candidates.transpose(0, 2, 1)
    nearest_taken = np.full(ids.shape, -np.inf, np.float32)
    taken = np.zeros(ids.shape, dtype=bool)
    for i in range(ids.shape[1]):
        rows = np.flatnonzero((ids[:, i] >= 0) & (nearest_taken[:, i] < near[:, i]) & (taken.sum(axis=1) < most))
        taken[rows, i] = True
        nearest_taken[rows] = np.maximum(nearest_taken[rows], between[rows, i])
    order = np.argsort(np.where(ids < 0, 2, ~taken), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, axis=1)


def _best(ids: np.ndarray, near: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-near, axis=1, kind="stable")[:, :most]
    near = np.take_along_axis(near, order, axis=1)
    return np.where(np.isfinite(near), np.take_along_axis(ids, order, axis=1), -1), near


def build_levels(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order the vectors by level and build each level's graph, from the top down.

    Returns the order and the neighbour arrays, the widest level first. The
    upper levels' nodes come first in every level, so a walk that ends there
    can go on below.
    """
    heights = -np.log((mix(np.arange(len(vectors))) >> np.uint64(11)).astype(np.float64) / 2**53 + 1e-300) / np.log(LINKS)
    levels = heights.astype(int)
    order = np.argsort(-levels, kind="stable")
    vectors, levels = vectors[order], levels[order]
    graphs: list[np.ndarray] = []
    for level in range(levels[0], -1, -1):
        size = int((levels >= level).sum())
        graph = np.full((size, 2 * LINKS), -1, np.int32)
        for a in range(0, size, BATCH):
            new = np.arange(a, min(a + BATCH, size))
            near = vectors[new] @ vectors[new].T
            np.fill_diagonal(near, -np.inf)
            ids = np.broadcast_to(new.astype(np.int32), near.shape)
            if a:
                # A walk that ends above at a node without links on this level yet starts from the first node.
                entries = _descend(vectors, graphs, vectors[new])
                found, score = beam_search(vectors, graph[:a], vectors[new], np.where(entries < a, entries, 0), BUILD_BEAM)
                ids, near = np.concatenate([found, ids], axis=1), np.concatenate([score, near], axis=1)
            chosen = _spread_out(vectors, *_best(ids, near, BUILD_BEAM), LINKS)
            at, place = np.nonzero(chosen >= 0)
            nodes, others = new[at], chosen[at, place]
            _link(vectors, graph, np.concatenate([nodes, others]), np.concatenate([others, nodes]))
        graphs.insert(0, graph)
    return order, graphs


def _link(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> None:
    """Give each of ``nodes`` its neighbour in ``others``; nodes that overflow keep three quarters of their places."""
    if not len(nodes):
        return
    nodes, others = np.divmod(np.unique(nodes.astype(np.int64) * len(graph) + others), len(graph))
    owners, first, row, count = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
    column = np.arange(len(nodes)) - first[row]
    held = (graph[owners] >= 0).sum(axis=1)
    full = held + count > graph.shape[1]
    room = ~full[row]
    graph[nodes[room], (held[row] + column)[room]] = others[room]
    if full.any():
        added = np.full((len(owners), count.max()), -1, np.int32)
        added[row, column] = others
        owners = owners[full]
        ids = np.concatenate([graph[owners], added[full]], axis=1)
        near = np.where(ids < 0, -np.inf, np.einsum("ijk,ik->ij", vectors[ids], vectors[owners]))
        kept = _spread_out(vectors, *_best(ids, near, 3 * LINKS), graph.shape[1] * 3 // 4)
        graph[owners] = -1
        graph[owners, : kept.shape[1]] = kept


def _descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the level below ``upper`` (the widest of them first)."""
    entries = np.zeros(len(queries), np.int64)
    for graph in reversed(upper):
        entries = beam_search(vectors, graph, queries, entries, 4, 1)[0][:, 0].astype(np.int64)
    return entries


def search_levels(vectors: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best nodes found for each query, best first; -1 marks free places."""
    parts = [queries[a : a + WALKS] for a in range(0, len(queries), WALKS)]
    return np.concatenate([beam_search(vectors, graphs[0], part, _descend(vectors, graphs[1:], part), width)[0] for part in parts])


def shard_count(vectors: int, dimensions: int) -> int:
    """Shards for so many vectors: their number and their size both grow with the square root, up to the bytes a shard may take."""
    return max(isqrt(vectors // SHARD_VECTORS) + 1, vectors * dimensions * 8 // SHARD_BYTES + 1)


def _same_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled together, so that single precision holds them, with the component that evens out their lengths."""
    vectors = vectors / np.abs(vectors).max()
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _lists(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _build(nodes: pa.Table) -> pa.Table:
    vectors = _lists(nodes.column("vector"))
    order, graphs = build_levels(_same_length(vectors))
    return pa.table(
        {
            "shard": nodes.column("shard")[:1],
            "dimensions": nodes.column("dimensions")[:1],
            "vectors": pa.array([vectors[order].tobytes()], pa.binary()),
            "members": pa.array([nodes.column("members").take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "neighbours": pa.array([[g.tobytes() for g in graphs]], pa.list_(pa.binary())),
        }
    )


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            row = index.slice(0, 1).to_pylist()[0]
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dimensions"])
            graphs = [np.frombuffer(g, np.int32).reshape(-1, 2 * LINKS) for g in row["neighbours"]]
            flat, wanted = _same_length(vectors), _lists(queries.column("vector"))
            scaled = wanted / np.abs(wanted).max(axis=1, keepdims=True)
            padded = np.column_stack([scaled, np.zeros(len(wanted))]).astype(np.float32)
            found = search_levels(flat, graphs, padded, SEARCH_BEAM)
            for query, vector, nodes in zip(queries.column("query_id").to_pylist(), wanted, found, strict=True):
                nodes = nodes[nodes >= 0]
                scores = (vectors[nodes] * vector).sum(axis=1)
                best = sorted(
                    (-s, m) for s, i in zip(scores.tolist(), nodes.tolist(), strict=True) for m in row["members"][i] if m != query
                )[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += [m for _, m in best]
                out["score"] += [-s for s, _ in best]
        return pa.table(out, pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}))

    return run


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, no null and no infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _band(vector: Column) -> Column:
    """The exponent of the power of two nearest to a vector's length."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    return F.round(F.log2(F.greatest(F.least(squares, F.lit(1e300)), F.lit(1e-300))) / 2).cast("int")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, among all rows but its own.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries. Every row is indexed, and vectors of different lengths are never
    compared. Rows with a null id or an unusable vector take no part, and
    repeated rows count once. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go by ``vec_id``. The search is approximate; the
    scores are exact.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    ).distinct()
    lengths = rows.groupBy(_band(F.col("vector")).alias("band")).agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("most")).collect()
    bands = {r["band"]: shard_count(r["n"], r["most"]) for r in lengths} or {0: 1}
    shards = sum(bands.values())
    firsts = dict(zip(bands, accumulate(bands.values(), initial=0)))
    place = F.create_map(*[x for b, n in bands.items() for x in (F.lit(b), F.struct(F.lit(firsts[b]).alias("first"), F.lit(n).alias("shards")))])
    dimensions = F.size("vector").alias("dimensions")

    # Of equal vectors, the k smallest ids and one for the query's own are all that any result can show.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = (
        rows.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
        .withColumn("band", place[_band(F.col("vector"))])
        .select((F.col("band.first") + F.pmod(F.xxhash64("vector"), F.col("band.shards"))).alias("shard"), dimensions, "vector", "members")
    )
    schema = "shard bigint, dimensions int, vectors binary, members array<array<bigint>>, neighbours array<binary>"
    # Groups are few and heavy: with many more partitions than groups, hardly any two share a task.
    dealt = nodes.repartition(16 * shards, "shard")
    index = stored(dealt.groupBy("shard", "dimensions").applyInArrow(_build, schema), "vector_graphs")

    # Queries meet the shards in blocks of bounded size. Each block takes a copy of every shard, so there are few.
    wanted = rows.where("is_query")
    blocks = wanted.count() // QUERY_BLOCK + 4
    sent = wanted.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        dimensions,
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["shard", "dimensions", "block"]
    spread, sent = (side.repartition(8 * shards * blocks, *keys) for side in (spread, sent))
    found = (
        spread.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
