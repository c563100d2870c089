"""Data-quality audits of the raw and the usable snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.dates import epoch_day, parse_trending_date

PLACEHOLDER_ID = "#NAME?"

# The values that make two captures of one video-day differ.
VERSION_COLUMNS = ["title", "channel_title", "category_id", "tags", "views", "likes", "dislikes", "description"]


def _flag(cond) -> F.Column:
    return F.when(cond, F.col("copies")).otherwise(F.lit(0))


def identical_row_groups(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULLs equal) with their size in ``copies``."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def snapshot_quality_report(raw: DataFrame) -> DataFrame:
    """Per dataset, counts of each kind of defect in the raw rows.

    One aggregation over the groups of identical rows gives both the plain
    counts (weighted by copies) and the repeats (rows minus groups).
    """
    groups = identical_row_groups(raw)
    bad_date = F.col("video_id").isNotNull() & parse_trending_date("trending_date").isNull()
    padded = (F.col("title") != F.trim("title")) | (F.col("channel_title") != F.trim("channel_title"))
    return groups.groupBy("dataset").agg(
        F.sum("copies").alias("rows"),
        F.sum(_flag(F.col("video_id").isNull())).alias("null_video_id"),
        F.sum(_flag(F.col("video_id") == F.lit(PLACEHOLDER_ID))).alias("placeholder_id"),
        F.sum(_flag(bad_date)).alias("bad_date"),
        F.sum(_flag(F.col("views").isNull() | F.col("likes").isNull() | F.col("dislikes").isNull())).alias(
            "null_counters"
        ),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeat_rows"),
        F.sum(_flag(F.coalesce(padded, F.lit(False)))).alias("padded_text"),
    ).select(
        "dataset",
        *[
            F.col(c).cast("long").alias(c)
            for c in ["rows", "null_video_id", "placeholder_id", "bad_date", "null_counters", "repeat_rows", "padded_text"]
        ],
    )


def exact_duplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Groups of two or more identical raw rows."""
    return (
        identical_row_groups(raw)
        .where(F.col("copies") >= 2)
        .select("dataset", "video_id", "trending_date", "ingested_at", "copies")
    )


def conflicting_snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Video-days captured with two or more different value combinations."""
    key = ["dataset", "video_id", "trending_date"]
    versions = snapshots.groupBy(*key, *VERSION_COLUMNS).agg(
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .where(F.col("versions") >= 2)
    )


def daily_views(snapshots: DataFrame) -> DataFrame:
    """Highest non-NULL views of each video on each date (dates with only NULL views dropped)."""
    return (
        snapshots.groupBy("dataset", "video_id", "trending_date")
        .agg(F.max("views").alias("day_views"))
        .where(F.col("day_views").isNotNull())
    )


def counter_regressions(snapshots: DataFrame) -> DataFrame:
    """Dates on which a video's daily views fell below those of its previous date with views.

    The window runs over one row per video and date, so its groups are
    bounded by the calendar, not by the number of captured rows.
    """
    w = Window.partitionBy("dataset", "video_id").orderBy("trending_date")
    days = (
        daily_views(snapshots)
        .withColumn("previous_date", F.lag("trending_date").over(w))
        .withColumn("previous_views", F.lag("day_views").over(w))
    )
    return days.where(F.col("day_views") < F.col("previous_views")).select(
        "dataset",
        "video_id",
        "trending_date",
        F.col("day_views").alias("views"),
        "previous_date",
        "previous_views",
        (F.col("previous_views") - F.col("day_views")).alias("drop"),
    )


def attribute_changes(snapshots: DataFrame, attribute: str) -> DataFrame:
    """For videos with two or more distinct non-NULL values of ``attribute``: each value's dates and rows."""
    per_value = (
        snapshots.where(F.col(attribute).isNotNull())
        .groupBy("dataset", "video_id", attribute)
        .agg(
            F.min("trending_date").alias("first_date"),
            F.max("trending_date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    # Joined rather than counted in a window: an id that unrelated rows share has any number of titles.
    changed = per_value.groupBy("dataset", "video_id").agg(F.count(F.lit(1)).alias("_values")).where(F.col("_values") >= 2)
    return per_value.join(changed, ["dataset", "video_id"], "left_semi").select(
        "dataset", "video_id", attribute, "first_date", "last_date", "rows"
    )


def late_arriving_rows(snapshots: DataFrame) -> DataFrame:
    """Rows that landed one or more whole days after the end of their trending date (UTC)."""
    end_seconds = (epoch_day("trending_date") + F.lit(1)).cast("long") * F.lit(86_400)
    lateness = F.floor((F.unix_micros("ingested_at") / F.lit(1_000_000) - end_seconds) / F.lit(86_400))
    return (
        snapshots.withColumn("lateness_days", lateness.cast("long"))
        .where(F.col("lateness_days") >= 1)
        .select("dataset", "video_id", "trending_date", "ingested_at", "lateness_days")
    )


def padded_channel_titles(snapshots: DataFrame) -> DataFrame:
    """Channel titles equal after trimming spaces but different as raw text."""
    named = snapshots.where(F.col("channel_title").isNotNull())
    return (
        named.groupBy("dataset", F.trim("channel_title").alias("trimmed"))
        .agg(F.count_distinct("channel_title").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )


def category_document_audit(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Category ids of the documents and of the rows, side by side, per region.

    One row per (region, id text) that is an item id in the region's
    document or the text of a category used by the region's rows.
    """
    items = documents.select("region", F.explode("items").alias("item"))
    listed = items.groupBy("region", F.col("item.id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(F.col("item.snippet.title")).alias("titles"),
    )
    used = (
        snapshots.where(F.col("category_id").isNotNull())
        .groupBy(F.substring("dataset", 1, 2).alias("region"), F.col("category_id").cast("string").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("snapshot_rows"))
    )
    regions = documents.select("region").distinct().withColumn("has_document", F.lit(True))
    both = listed.join(used, ["region", "category_id"], "full_outer")
    return both.join(regions, ["region"], "left").select(
        "region",
        "category_id",
        F.coalesce("has_document", F.lit(False)).alias("has_document"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
        F.coalesce("snapshot_rows", F.lit(0)).cast("long").alias("snapshot_rows"),
    )
