"""Iterative graph algorithms written as DataFrame joins and aggregates.

Each round is a join of the edges with the current values and a grouped
aggregate. The values of every round are written as a Parquet table in a
folder of this run under the session's checkpoint folder and read back: the
next round starts from a plain scan, so the lineage and the plan do not grow
with the number of rounds, size estimates come from real file sizes (a
``checkpoint()`` would carry the estimate of the plan it cut, and join
estimates multiply from round to round), and a lost executor only repeats
the current round. Each round carries its own convergence measure as a
column; the driver reads back one aggregate number per round.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.sources.workspace import run_folder


class _RoundTables:
    """Writes the tables of one iterative run and removes the rounds it no longer needs."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = run_folder(spark, purpose)
        self.written: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, name)
        df.write.mode("overwrite").parquet(path)
        self.written.append(path)
        return self.spark.read.parquet(path)

    def drop(self, path: str) -> None:
        """Remove a round table written earlier in this run."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def round(self, df: DataFrame, i: int) -> DataFrame:
        out = self.write(df, f"round={i:05d}")
        rounds = [p for p in self.written if os.path.basename(p).startswith("round=")]
        for old in rounds[:-2]:
            self.drop(old)
            self.written.remove(old)
        return out


def _to_smallest_neighbour(links: DataFrame, keys: list[str]) -> DataFrame:
    """Large star: every node links its larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select(*keys, F.col("parent").alias("child"), F.col("child").alias("parent")))
    smallest = both.groupBy(*keys, "child").agg(F.min("parent").alias("_min"))
    return (
        both.where(F.col("parent") > F.col("child"))
        .join(smallest, [*keys, "child"])
        .select(*keys, F.col("parent").alias("child"), F.least("child", "_min").alias("parent"))
        .distinct()
    )


def _to_smallest_parent(links: DataFrame, keys: list[str]) -> DataFrame:
    """Small star: every node links itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(*keys, "child").agg(F.min("parent").alias("_min"))
    moved = links.join(smallest, [*keys, "child"]).select(*keys, F.col("parent").alias("child"), F.col("_min").alias("parent"))
    own = smallest.select(*keys, "child", F.col("_min").alias("parent"))
    return moved.where(F.col("child") != F.col("parent")).union(own).distinct()


def component_links(edges: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Link every node that has an edge to the smallest node of its component.

    ``edges`` is ``(*keys, src, dst)`` in either direction. Alternating large
    and small stars: each round keeps the components and flattens their
    trees, so a chain of n nodes takes a number of rounds that grows with
    log n. It runs until a round changes nothing. Returns ``(*keys, child,
    parent)`` with one row per node other than the smallest.
    """
    keys = list(keys)
    tables = _RoundTables(edges.sparkSession, "connected_components")
    links = edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent")
    )
    links = tables.round(links.distinct(), 0)
    before, i = None, 0
    while True:
        i += 1
        links = tables.round(_to_smallest_parent(_to_smallest_neighbour(links, keys), keys), i)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*keys, "child", "parent"))).first()
        if now == before or not now[0]:
            return links
        before = now


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` is ``(dataset, node)``; ``edges`` is ``(dataset, src, dst)`` in
    either direction. Returns ``(dataset, node, component)``.
    """
    links = component_links(edges).select("dataset", F.col("child").alias("node"), F.col("parent").alias("_parent"))
    return nodes.select("dataset", "node").distinct().join(links, ["dataset", "node"], "left").select(
        "dataset", "node", F.coalesce("_parent", "node").alias("component")
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Weighted PageRank per dataset over an undirected graph, iterated to the fixed point.

    ``nodes`` is ``(dataset, node)``; ``edges`` is ``(dataset, src, dst,
    weight)``, each undirected edge once. A node passes rank to neighbours in
    proportion to edge weight; nodes without edges spread theirs evenly over
    all nodes; teleport is uniform. Ranks of a dataset sum to 1. Iteration
    stops when no rank moves by more than the share ``tolerance`` of itself. Returns
    ``(dataset, node, rank)``.
    """
    directed = edges.select("dataset", "src", "dst", "weight").union(
        edges.select("dataset", F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_weight = directed.groupBy("dataset", "src").agg(F.sum("weight").alias("_out"))
    tables = _RoundTables(nodes.sparkSession, "pagerank")
    transitions = tables.write(
        directed.join(out_weight, ["dataset", "src"]).select(
            "dataset", "src", "dst", (F.col("weight") / F.col("_out")).alias("share")
        ),
        "transitions",
    )
    node_list = nodes.select("dataset", "node").distinct()
    sizes = node_list.groupBy("dataset").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    has_edges = out_weight.select("dataset", F.col("src").alias("node"), F.lit(False).alias("_dangling"))
    base = tables.write(
        node_list.join(sizes, ["dataset"])
        .join(has_edges, ["dataset", "node"], "left")
        .select("dataset", "node", "_n", F.coalesce("_dangling", F.lit(True)).alias("_dangling")),
        "nodes",
    )
    ranks = base.select("dataset", "node", (F.lit(1.0) / F.col("_n")).alias("rank"))
    for i in count():
        dangling_mass = (
            ranks.join(base.where("_dangling").select("dataset", "node"), ["dataset", "node"])
            .groupBy("dataset")
            .agg(F.sum("rank").alias("_dm"))
        )
        incoming = (
            transitions.join(ranks.select("dataset", F.col("node").alias("src"), "rank"), ["dataset", "src"])
            .groupBy("dataset", F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        )
        new_rank = F.lit(1.0 - damping) / F.col("_n") + F.lit(damping) * (
            F.coalesce("_in", F.lit(0.0)) + F.coalesce("_dm", F.lit(0.0)) / F.col("_n")
        )
        ranks = tables.round(
            base.join(incoming, ["dataset", "node"], "left")
            .join(dangling_mass, ["dataset"], "left")
            .join(ranks.select("dataset", "node", F.col("rank").alias("_before")), ["dataset", "node"])
            .select("dataset", "node", new_rank.alias("rank"), F.abs(new_rank / F.col("_before") - 1).alias("_delta")),
            i,
        )
        delta = ranks.agg(F.max("_delta").alias("d")).first()["d"]
        ranks = ranks.drop("_delta")
        if delta is None or delta < tolerance:
            break
    return ranks


def clique_pagerank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """PageRank of the graph in which every group is a clique, without building its edges.

    ``members`` is ``(dataset, group, node)``, distinct. Two nodes are linked
    with weight = the number of groups holding both, so a node's out-weight
    is ``W(u) = sum over its groups of (size - 1)``, and the rank flowing into
    ``v`` is ``sum over v's groups of S(g) - deg(v) * r(v) / W(v)`` with
    ``S(g) = sum over g's members of r(u) / W(u)``. Each round is two
    aggregates over the memberships, so a group with many members costs its
    size, not its size squared. Nodes with no links spread their rank evenly;
    teleport is uniform; ranks of a dataset sum to 1. Returns
    ``(dataset, node, rank)``, equal to :func:`pagerank` on the expanded edges.
    """
    tables = _RoundTables(members.sparkSession, "clique_pagerank")

    # Every round sends all memberships twice, so they hold numbers instead of names.
    def numbered(name: str) -> DataFrame:
        return tables.write(members.select("dataset", name).distinct().withColumn(f"_{name}", F.monotonically_increasing_id()), f"{name}_numbers")

    names, groups = numbered("node"), numbered("group")
    links = members.join(names, ["dataset", "node"]).join(groups, ["dataset", "group"]).select("_group", "_node")
    links = tables.write(links, "members")
    sizes = links.groupBy("_group").agg(F.count(F.lit(1)).alias("_k"))
    nodes = links.join(sizes, "_group").groupBy("_node").agg(
        F.sum(F.col("_k") - F.lit(1)).cast("double").alias("_w"), F.count(F.lit(1)).cast("double").alias("_deg")
    )
    counts = names.groupBy("dataset").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    base = tables.write(nodes.join(names.select("dataset", "_node"), "_node").join(counts, ["dataset"]), "nodes")
    ranks = base.select("_node", (F.lit(1.0) / F.col("_n")).alias("rank"))
    for i in count():
        share = ranks.join(base, "_node").select(
            "dataset", "_node", "rank", "_w", "_deg", "_n",
            F.when(F.col("_w") > 0, F.col("rank") / F.col("_w")).otherwise(F.lit(0.0)).alias("_x"),
        )
        group_sums = links.join(share.select("_node", "_x"), "_node").groupBy("_group").agg(F.sum("_x").alias("_s"))
        into = links.join(group_sums, "_group").groupBy("_node").agg(F.sum("_s").alias("_in_groups"))
        dangling = share.where(F.col("_w") == 0).groupBy("dataset").agg(F.sum("rank").alias("_dm"))
        incoming = F.coalesce(F.col("_in_groups"), F.lit(0.0)) - F.col("_deg") * F.col("_x")
        new_rank = F.lit(1.0 - damping) / F.col("_n") + F.lit(damping) * (
            incoming + F.coalesce(F.col("_dm"), F.lit(0.0)) / F.col("_n")
        )
        ranks = tables.round(
            share.join(into, "_node", "left")
            .join(dangling, ["dataset"], "left")
            .select("_node", new_rank.alias("rank"), F.abs(new_rank / F.col("rank") - 1).alias("_delta")),
            i,
        )
        delta = ranks.agg(F.max("_delta").alias("d")).first()["d"]
        ranks = ranks.drop("_delta")
        if delta is None or delta < tolerance:
            break
    return ranks.join(names, "_node").select("dataset", "node", "rank")
