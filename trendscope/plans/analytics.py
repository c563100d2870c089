"""Further analyses of the trending charts as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.operators import analytics, restatements, survival, tags, videos
from trendscope.plans import inputs
from trendscope.sources.categories import with_category_name


def cross_dataset_video_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cross_dataset_video_overlap(inputs.snapshots(spark, data_dir))


def video_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.video_trending_streaks(inputs.snapshots(spark, data_dir))


def daily_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_dataset_summary(inputs.snapshots(spark, data_dir))


def channel_weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.channel_weekly_leaderboard(inputs.snapshots(spark, data_dir))


def chart_survival_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.chart_survival(inputs.snapshots(spark, data_dir))


def weekly_category_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.weekly_category_restatements(inputs.snapshots(spark, data_dir))


def tag_weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_weekly_momentum(inputs.snapshots(spark, data_dir))


def channel_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.channel_category_mix(inputs.snapshots(spark, data_dir))


def region_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.region_first_appearance(inputs.snapshots(spark, data_dir))


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = analytics.category_monthly_share(inputs.snapshots(spark, data_dir))
    return with_category_name(shares, inputs.categories(spark, data_dir)).select(
        "dataset", "month_start", "category_id", "category_name", "rows", "share"
    )


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.time_to_trend(inputs.snapshots(spark, data_dir))


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = analytics.engagement_by_category(inputs.snapshots(spark, data_dir))
    return with_category_name(rates, inputs.categories(spark, data_dir)).select(
        "dataset", "category_id", "category_name", "videos", "like_rate", "dislike_rate", "comment_rate"
    )


def removed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.removed_videos(inputs.snapshots(spark, data_dir))


def video_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.video_run_summary(inputs.snapshots(spark, data_dir))


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each trending video's views on the next date from its history up to today."""
    from trendscope.operators.forecast import next_day_views_forecast as forecast

    return forecast(inputs.snapshots(spark, data_dir))


def view_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each video-day for how unusual its view growth is given the video's history."""
    from trendscope.operators.forecast import view_anomaly_scores as scores

    return scores(inputs.snapshots(spark, data_dir))


def trending_days_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a video's first trending day how many days it will keep trending."""
    from trendscope.operators.models import trending_days_prediction as predict

    return predict(inputs.snapshots(spark, data_dir))


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector embeddings of tags learned from their co-occurrence."""
    from trendscope.operators.models import tag_embeddings as embed

    return embed(inputs.snapshots(spark, data_dir))


def similar_video_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near-duplicate videos by title and tags, such as re-uploads across channels or datasets."""
    from trendscope.operators.similar_videos import similar_video_clusters as clusters

    return clusters(inputs.snapshots(spark, data_dir))
