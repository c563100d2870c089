"""The six reports as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.plans import inputs
from trendscope.plans.reports import (
    monthly_top_tags_report,
    top_channels_by_trending_days_report,
    top_channels_by_views_report,
    top_trending_videos_report,
    top_videos_by_like_ratio_report,
    weekly_top_category_report,
)


def top_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the ten videos with the most trending rows and their daily history."""
    return top_trending_videos_report(inputs.snapshots(spark, data_dir))


def weekly_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and week, the category whose videos gained the most views."""
    return weekly_top_category_report(inputs.snapshots(spark, data_dir), inputs.categories(spark, data_dir))


def monthly_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and month, the ten most used tags and their videos."""
    return monthly_top_tags_report(inputs.snapshots(spark, data_dir))


def top_channels_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the twenty channels with the highest sum of latest views."""
    return top_channels_by_views_report(inputs.snapshots(spark, data_dir))


def top_channels_by_trending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the ten channels with the most video trending days."""
    return top_channels_by_trending_days_report(inputs.snapshots(spark, data_dir))


def top_videos_by_like_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and category, the ten best like/dislike ratios above 100,000 views."""
    return top_videos_by_like_ratio_report(inputs.snapshots(spark, data_dir), inputs.categories(spark, data_dir))
