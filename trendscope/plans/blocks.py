"""Building blocks of the reports, each usable as a query of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.dates import parse_trending_date
from trendscope.operators import calendar, channels, ratios, tags, videos, weekly
from trendscope.plans import inputs
from trendscope.sources.categories import with_category_name
from trendscope.sources.schemas import NORMALIZED_COLUMNS
from trendscope.sources.snapshots import quarantine_bad_snapshots as rejected_rows
from trendscope.sources.workspace import run_folder


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report input: usable rows, ten report columns plus dataset, date parsed."""
    return inputs.snapshots(spark, data_dir).select(*NORMALIZED_COLUMNS)


def quarantine_bad_snapshots(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the unusable rows, with the reason for each, to a quarantine table and return it."""
    target = output_dir or run_folder(spark, "quarantine")
    rejected = rejected_rows(inputs.raw_snapshots(spark, data_dir)).select(
        "dataset",
        "video_id",
        "trending_date",
        "title",
        "channel_title",
        "category_id",
        "tags",
        "views",
        "likes",
        "dislikes",
        "description",
        "ingested_at",
        "reason",
    )
    rejected.write.mode("overwrite").partitionBy("reason").parquet(target)
    # With the schema declared, a table without bad rows reads as an empty one.
    return spark.read.schema(rejected.schema).parquet(target).select(*rejected.columns)


def parse_trending_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trending date text, what it parses to, and how many rows carry it."""
    raw = inputs.raw_snapshots(spark, data_dir).where(F.col("trending_date").isNotNull())
    return (
        raw.groupBy(F.col("trending_date").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw", parse_trending_date("raw").alias("parsed"), "rows")
    )


def category_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category lookup: region, id text and the name of the id's first item."""
    return inputs.categories(spark, data_dir)


def video_trending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.video_trending_days(inputs.snapshots(spark, data_dir))


def dataset_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.dataset_date_bounds(inputs.snapshots(spark, data_dir))


def video_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.video_week_bounds(inputs.snapshots(spark, data_dir))


def weekly_video_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_video_view_gain(inputs.snapshots(spark, data_dir))


def weekly_category_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_category_gain(inputs.snapshots(spark, data_dir))


def monthly_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.monthly_tag_index(inputs.snapshots(spark, data_dir))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.latest_snapshots(inputs.snapshots(spark, data_dir).select(*NORMALIZED_COLUMNS)).select(
        *NORMALIZED_COLUMNS
    )


def channel_total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_views_from_snapshots(inputs.snapshots(spark, data_dir))


def channel_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_date_span(inputs.snapshots(spark, data_dir))


def video_title_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.video_title_days(inputs.snapshots(spark, data_dir))


def channel_trending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_trending_days(inputs.snapshots(spark, data_dir))


def dataset_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category used in each dataset, with its rows and its regional name."""
    used = (
        inputs.snapshots(spark, data_dir)
        .where(F.col("category_id").isNotNull())
        .groupBy("dataset", "category_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    named = with_category_name(used, inputs.categories(spark, data_dir))
    return named.select(
        "dataset", "category_id", "category_name", "rows", F.col("category_name").isNotNull().alias("has_name")
    )


def video_best_like_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.video_best_like_ratio(inputs.snapshots(spark, data_dir))


def latest_video_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.latest_video_attributes(inputs.snapshots(spark, data_dir))


def video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.video_history(inputs.snapshots(spark, data_dir)).select(
        "dataset", "video_id", "position", "trending_date", "views", "likes", "dislikes"
    )


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.week_calendar(inputs.snapshots(spark, data_dir))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.month_calendar(inputs.snapshots(spark, data_dir))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.explode_tags(inputs.snapshots(spark, data_dir))
