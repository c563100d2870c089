"""Graph queries: tag co-occurrence, tag PageRank and channel identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.operators.cooccurrence import tag_cooccurrence_pairs as cooccurring
from trendscope.operators.cooccurrence import video_tag_sets
from trendscope.operators.graphs import clique_pagerank, connected_components
from trendscope.operators.quality import PLACEHOLDER_ID
from trendscope.plans import inputs


def tag_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs that two or more videos carry together."""
    return cooccurring(inputs.snapshots(spark, data_dir))


def tag_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of tags in each dataset's co-occurrence graph (damping 0.85).

    The graph is the union of one clique per video (edge weight = videos
    holding both tags), so the ranks are iterated over video-tag memberships
    and no tag pair is ever built: a video with a huge tag set costs its
    size, not its size squared.
    """
    video_tags = video_tag_sets(inputs.snapshots(spark, data_dir))
    members = video_tags.select("dataset", F.col("video_id").alias("group"), F.col("tag").alias("node"))
    return clique_pagerank(members).select("dataset", F.col("node").alias("tag"), F.col("rank").alias("rank_score"))


def channel_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel titles grouped into channels, linked through videos that trended under both titles.

    A video links each of its titles to its smallest title (a star, not all
    pairs); the placeholder id ``#NAME?`` links nothing.
    """
    rows = inputs.snapshots(spark, data_dir).where(F.col("channel_title").isNotNull())
    nodes = rows.select("dataset", F.col("channel_title").alias("node")).distinct()
    titles = rows.where(F.col("video_id") != F.lit(PLACEHOLDER_ID)).select("dataset", "video_id", "channel_title").distinct()
    hubs = titles.groupBy("dataset", "video_id").agg(F.min("channel_title").alias("dst"))
    edges = titles.join(hubs, ["dataset", "video_id"]).select(
        "dataset", F.col("channel_title").alias("src"), "dst"
    ).where(F.col("src") != F.col("dst"))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("dataset", "component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, ["dataset", "component"]).select(
        "dataset", F.col("node").alias("channel_title"), "component", "size"
    )


# Reference SQL (DuckDB): the distinct non-empty tags of each video, the
# input a brute-force PageRank is computed from.
VIDEO_TAG_SETS_SQL = """
WITH usable AS (
    SELECT * FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), vt AS (
    SELECT DISTINCT dataset, video_id, unnest(string_split(replace(tags, '"', ''), '|')) AS tag
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
)
SELECT dataset, video_id, tag FROM vt WHERE tag <> ''
"""
