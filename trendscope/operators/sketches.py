"""Approximate aggregates from small mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.dates import month_start
from trendscope.functions.tags import tag_pieces
from trendscope.operators.tags import monthly_tag_strings
from trendscope.operators.videos import latest_snapshots

# log2 of the number of HLL buckets: 4096 buckets, about 1.6% standard error.
HLL_LG_K = 12

# Relative accuracy target of approx_count_distinct for tags (HLL++).
TAG_DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Tags that a frequent-items summary tracks: counts are off by less than a thousandth of all occurrences.
TRACKED_TAGS = 3_000


def approx_distinct_videos_per_channel(snapshots: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct videos per channel from an HLL sketch of fixed size.

    Sketches are mergeable: the partial aggregates built per map task are
    unioned after the shuffle, and repeated rows never change them.
    """
    return (
        snapshots.where(F.col("channel_title").isNotNull())
        .groupBy("dataset", "channel_title")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).cast("double").alias("videos_estimate"))
    )


def approx_distinct_tags_per_month(snapshots: DataFrame, rsd: float = TAG_DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct tags (empty pieces included) per dataset and month."""
    return (
        snapshots.select("dataset", month_start("trending_date").alias("month_start"), F.explode(tag_pieces("tags")).alias("tag"))
        .groupBy("dataset", "month_start")
        .agg(F.approx_count_distinct("tag", rsd).cast("double").alias("tags_estimate"))
    )


def approx_view_quantiles_by_category(snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of latest views per category from a quantile summary."""
    latest = latest_snapshots(snapshots.select("dataset", "video_id", "trending_date", "category_id", "views")).where(
        F.col("views").isNotNull() & F.col("category_id").isNotNull()
    )
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        latest.groupBy("dataset", "category_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "dataset",
            "category_id",
            "rows",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_top_tags_per_month(snapshots: DataFrame, k: int = 10, tracked: int = TRACKED_TAGS) -> DataFrame:
    """The ``k`` most frequent tags per month with their estimated counts.

    Each map task keeps a frequent-items summary of at most ``tracked`` tags
    per month, and the summaries are merged, so memory does not grow with the
    number of tags. An estimate is off by at most 2.7 / ``tracked`` of the
    month's occurrences.
    """
    tags = monthly_tag_strings(snapshots).select("dataset", "month_start", F.explode(tag_pieces("tags")).alias("tag"))
    top = tags.groupBy("dataset", "month_start").agg(F.call_function("approx_top_k", "tag", F.lit(k), F.lit(tracked)).alias("_top"))
    by_count = F.sort_array(F.transform("_top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("tag"))))
    return top.select("dataset", "month_start", F.posexplode(by_count).alias("_pos", "_tag")).select(
        "dataset",
        "month_start",
        (F.col("_pos") + 1).cast("long").alias("rank"),
        "_tag.tag",
        (-F.col("_tag.less")).alias("estimate"),
    )
