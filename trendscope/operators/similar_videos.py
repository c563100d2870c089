"""Clusters of near-duplicate videos by an exact join of their title words and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.functions.tags import tag_pieces
from trendscope.operators.graphs import component_links
from trendscope.operators.quality import PLACEHOLDER_ID
from trendscope.operators.videos import VIDEO, latest_video_attributes


def video_token_sets(snapshots: DataFrame) -> DataFrame:
    """Per video (newest row): lowercased title words and whole tags, distinct: ``(node, dataset, video_id, tokens)``."""
    newest = latest_video_attributes(snapshots.where(F.col("video_id") != F.lit(PLACEHOLDER_ID)))
    words = F.split(F.lower(F.coalesce("title", F.lit(""))), "[^\\p{L}\\p{N}]+")
    tags = F.transform(F.coalesce(tag_pieces("tags"), F.array().cast("array<string>")), lambda t: F.concat(F.lit("#"), F.lower(F.trim(t))))
    tokens = F.array_sort(F.array_distinct(F.filter(F.concat(words, tags), lambda x: (x != "") & (x != "#"))))
    return newest.select(F.concat_ws("/", "dataset", "video_id").alias("node"), *VIDEO, tokens.alias("tokens"))


def rare_token_pairs(sets: DataFrame, percent: float) -> DataFrame:
    """What every set is looked up under: ``(node, size, bits, two)``, ``two`` being a hash of two of its rarest tokens.

    Sets with a similarity of ``percent`` / 100 agree in one ``two`` at least,
    as it is taken from as many of the rarest tokens as a set could lack and
    still be similar, and two more. A null after the last token stands for
    the second one where a single token in common is enough. Every token
    flips one of ``bits``, so two sets differ in no fewer tokens than bits.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = F.transform(F.array_sort(F.collect_list(F.struct("n", "token"))), lambda t: t["token"])
    ordered = tokens.join(counts, "token").groupBy("node").agg(rarest_first.alias("ordered"))

    def flipped(bits: Column, token: Column) -> Column:
        place = F.pmod(F.xxhash64(token), F.lit(64)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    size = F.size("ordered")
    rare = F.slice(F.array_append("ordered", F.lit(None)), F.lit(1), (size - F.ceil(size * percent / 100 - 1e-9) + 2).cast("int"))
    sketched = ordered.select("node", size.alias("size"), F.aggregate("ordered", F.lit(0).cast("long"), flipped).alias("bits"), rare.alias("rare"))
    twos = F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: F.xxhash64(x, y)))
    return sketched.select("node", "size", "bits", F.explode(F.flatten(twos)).alias("two"))


def similar_set_links(sets: DataFrame, percent: float) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct ``sets`` (node, tokens) with a Jaccard similarity of at least ``percent`` / 100.

    As a table grows, more and more sets share a single token, but hardly any
    share two rare ones by chance. Of the sets that do, bitmaps rule out most
    that differ in too many tokens, and whole sets decide on the others.
    """
    keyed = rare_token_pairs(sets, percent)
    a, b = keyed.alias("a"), keyed.alias("b")
    smaller, larger = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    differing = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    near = (
        (F.col("a.two") == F.col("b.two"))
        & (F.col("a.node") < F.col("b.node"))
        & (100 * smaller >= percent * larger)
        & (differing * (100 + percent) <= (smaller + larger) * (100 - percent) + 1e-6)
    )
    pairs = a.join(b, near).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()
    whole = pairs.join(sets.select(F.col("node").alias("src"), F.col("tokens").alias("left")), "src").join(
        sets.select(F.col("node").alias("dst"), F.col("tokens").alias("right")), "dst"
    )
    common = F.size(F.array_intersect("left", "right"))
    return whole.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("src", "dst")


def similar_video_clusters(snapshots: DataFrame, max_distance: float = 0.4) -> DataFrame:
    """Clusters of near-duplicate videos by title words and tags, across channels and datasets.

    Videos are linked when the Jaccard distance of their token sets is at most
    ``max_distance``; clusters are the connected components of all links.
    ``cluster`` names the cluster's smallest ``dataset/video_id``. Videos with
    equal sets are joined as one. A video without any word or tag is a cluster
    of its own.
    """
    videos = video_token_sets(snapshots)
    sets = videos.where(F.size("tokens") > 0).groupBy("tokens").agg(F.min("node").alias("node"))
    links = component_links(similar_set_links(sets, round(100 * (1 - max_distance), 6)), keys=[])
    tops = sets.join(links.select(F.col("child").alias("node"), F.col("parent").alias("top")), "node", "left")
    clustered = videos.join(tops.select("tokens", F.coalesce("top", "node").alias("top")), "tokens", "left").select(
        *VIDEO, F.coalesce("top", "node").alias("cluster")
    )
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster").select(*VIDEO, "cluster", "cluster_size")
