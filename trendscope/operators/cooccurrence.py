"""Tag sets of videos and tag co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.tags import tag_pieces
from trendscope.operators.quality import PLACEHOLDER_ID


def video_tag_sets(snapshots: DataFrame) -> DataFrame:
    """Distinct non-empty tags of each video over all its rows: ``(dataset, video_id, tag)``."""
    return (
        snapshots.select("dataset", "video_id", F.explode(tag_pieces("tags")).alias("tag"))
        .where(F.col("tag") != F.lit(""))
        .distinct()
    )


def tag_pairs(video_tags: DataFrame, min_videos: int = 1) -> DataFrame:
    """Per dataset, pairs of tags held by the same videos, with ``videos`` sharing them.

    A pair can reach ``min_videos`` only if each of its tags is on that many
    videos, so rarer tags are dropped before the self-join on the video. The
    join on (dataset, video) is where a tag-rich video fans out; AQE splits
    such a skewed partition across tasks.
    """
    tags = video_tags
    if min_videos > 1:
        frequent = (
            video_tags.groupBy("dataset", "tag")
            .agg(F.count(F.lit(1)).alias("_videos"))
            .where(F.col("_videos") >= min_videos)
            .select("dataset", "tag")
        )
        tags = video_tags.join(frequent, ["dataset", "tag"], "left_semi")
    a = tags.select("dataset", "video_id", F.col("tag").alias("tag_a"))
    b = tags.select("dataset", "video_id", F.col("tag").alias("tag_b"))
    return (
        a.join(b, ["dataset", "video_id"])
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("dataset", "tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("videos"))
        .where(F.col("videos") >= min_videos)
    )


def tag_cooccurrence_pairs(snapshots: DataFrame, min_videos: int = 2) -> DataFrame:
    """Tag pairs (``tag_a < tag_b``, binary order) carried together by at least ``min_videos`` (>= 2) videos.

    Unrelated rows share the placeholder id, so its tags are the union of
    theirs and are never expanded into pairs. It is one video of its dataset:
    alone it cannot bring a pair to two videos, and it adds one to each pair of
    the other videos whose two tags it holds.
    """
    tags = video_tag_sets(snapshots)
    frequent = tags.groupBy("dataset", "tag").agg(F.count(F.lit(1)).alias("_videos")).where(F.col("_videos") >= min_videos)
    tags = tags.join(frequent, ["dataset", "tag"], "left_semi")
    pairs = tag_pairs(tags.where(F.col("video_id") != PLACEHOLDER_ID))
    shared = tags.where(F.col("video_id") == PLACEHOLDER_ID)
    for tag in ("tag_a", "tag_b"):
        pairs = pairs.join(shared.select("dataset", F.col("tag").alias(tag), F.lit(1).alias(f"_{tag}")), ["dataset", tag], "left")
    videos = F.col("videos") + F.coalesce(F.col("_tag_a") * F.col("_tag_b"), F.lit(0))
    return pairs.select("dataset", "tag_a", "tag_b", videos.alias("videos")).where(F.col("videos") >= min_videos)
