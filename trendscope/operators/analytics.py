"""Further analyses of the trending charts: overlap, streaks, daily summaries,
leaderboards, shares, time to trend, engagement and removals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.dates import epoch_day, month_start
from trendscope.operators.grouping import asc, desc, top_k_per_group
from trendscope.operators.quality import PLACEHOLDER_ID
from trendscope.operators.videos import VIDEO, latest_snapshots
from trendscope.operators.weekly import video_week_gains

# ISO-8601 instant in UTC with optional fraction: 2020-09-15T00:46:06.000Z
ISO_UTC_INSTANT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)Z\z"


def parse_utc_instant(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 UTC text; NULL for another shape or impossible values.

    Built from the parts with date arithmetic, so neither the session time
    zone nor the datetime parser policy changes the result.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(i: int, kind: str = "int") -> Column:
        return F.regexp_extract(t, ISO_UTC_INSTANT, i).try_cast(kind)

    shaped = t.rlike(ISO_UTC_INSTANT)
    year, month, day = part(1), part(2), part(3)
    hour, minute, second = part(4), part(5), part(6, "decimal(18,9)")
    first = F.when(shaped & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    date = F.when(day.between(F.lit(1), F.dayofmonth(F.last_day(first))), F.date_add(first, day - F.lit(1)))
    valid = hour.between(0, 23) & minute.between(0, 59) & (second >= 0) & (second < 60)
    seconds = epoch_day(date).cast("decimal(18,9)") * F.lit(86_400) + hour * 3600 + minute * 60 + second
    return F.when(valid & date.isNotNull(), F.timestamp_seconds(seconds))


def cross_dataset_video_overlap(snapshots: DataFrame) -> DataFrame:
    """Videos trending in two or more datasets: how many, which, and where first."""
    per_dataset = (
        snapshots.where(F.col("video_id") != F.lit(PLACEHOLDER_ID))
        .groupBy("video_id", "dataset")
        .agg(F.min("trending_date").alias("first_date"))
    )
    return (
        per_dataset.groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("datasets"),
            F.array_join(F.sort_array(F.collect_list("dataset")), ",").alias("dataset_list"),
            F.min("first_date").alias("first_date"),
            F.min(F.struct("first_date", "dataset"))["dataset"].alias("first_dataset"),
        )
        .where(F.col("datasets") >= 2)
    )


def video_trending_streaks(snapshots: DataFrame) -> DataFrame:
    """Maximal runs of consecutive trending dates per video (gaps and islands).

    Over a video's distinct dates, a date minus its ordinal is constant
    within a run. The windows see one row per video and date only.
    """
    dates = snapshots.select(*VIDEO, "trending_date").distinct()
    w = Window.partitionBy(*VIDEO).orderBy("trending_date")
    islands = dates.withColumn("_island", F.date_sub("trending_date", F.row_number().over(w).cast("int")))
    streaks = islands.groupBy(*VIDEO, "_island").agg(
        F.min("trending_date").alias("streak_start"),
        F.max("trending_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
    )
    ws = Window.partitionBy(*VIDEO).orderBy("streak_start")
    return streaks.select(
        *VIDEO, F.row_number().over(ws).cast("long").alias("streak_no"), "streak_start", "streak_end", "days"
    )


def daily_dataset_summary(snapshots: DataFrame) -> DataFrame:
    """Per dataset and date: rows, distinct videos, videos new that day and distinct channels."""
    per_day = snapshots.groupBy("dataset", "trending_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_title").alias("channels"),
    )
    firsts = (
        snapshots.groupBy(*VIDEO)
        .agg(F.min("trending_date").alias("trending_date"))
        .groupBy("dataset", "trending_date")
        .agg(F.count(F.lit(1)).alias("new_videos"))
    )
    return per_day.join(firsts, ["dataset", "trending_date"], "left").select(
        "dataset",
        "trending_date",
        "rows",
        "videos",
        F.coalesce("new_videos", F.lit(0)).cast("long").alias("new_videos"),
        "channels",
    )


def channel_weekly_leaderboard(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the ``k`` channels (of the last-date rows) whose videos gained the most views."""
    gains = video_week_gains(snapshots, "channel_title").where(F.col("channel_title").isNotNull())
    totals = gains.groupBy("dataset", "week_start", "channel_title").agg(
        F.sum("total_views").cast("long").alias("total_gain")
    )
    return top_k_per_group(
        totals, ["dataset", "week_start"], [desc("total_gain"), asc("channel_title")], k
    ).select("dataset", "week_start", "rank", "channel_title", "total_gain")


def category_monthly_share(snapshots: DataFrame) -> DataFrame:
    """Each category's rows and share of its month's rows with a category."""
    per = (
        snapshots.where(F.col("category_id").isNotNull())
        .groupBy("dataset", month_start("trending_date").alias("month_start"), "category_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("dataset", "month_start")
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def time_to_trend(snapshots: DataFrame) -> DataFrame:
    """Hours from a video's earliest parsed upload time to 00:00 UTC of its first trending date."""
    per_video = snapshots.groupBy(*VIDEO).agg(
        F.min(parse_utc_instant("publish_time")).alias("published"),
        F.min("trending_date").alias("first_date"),
    )
    start_seconds = epoch_day("first_date").cast("double") * F.lit(86_400.0)
    published_seconds = F.unix_micros("published").cast("double") / F.lit(1_000_000.0)
    return per_video.select(
        *VIDEO,
        "published",
        "first_date",
        ((start_seconds - published_seconds) / F.lit(3_600.0)).alias("hours_to_trend"),
    )


def _rate(numerator: str) -> Column:
    ok = F.col(numerator).isNotNull() & F.col("views").isNotNull() & (F.col("views") > 0)
    num = F.sum(F.when(ok, F.col(numerator)))
    den = F.sum(F.when(ok, F.col("views")))
    return num.cast("double") / den.cast("double")


def engagement_by_category(snapshots: DataFrame) -> DataFrame:
    """Like, dislike and comment rates per category over each video's latest rows."""
    latest = latest_snapshots(
        snapshots.select(*VIDEO, "trending_date", "category_id", "views", "likes", "dislikes", "comment_count")
    ).where(F.col("category_id").isNotNull())
    return latest.groupBy("dataset", "category_id").agg(
        F.count_distinct("video_id").alias("videos"),
        _rate("likes").alias("like_rate"),
        _rate("dislikes").alias("dislike_rate"),
        _rate("comment_count").alias("comment_rate"),
    )


def removed_videos(snapshots: DataFrame) -> DataFrame:
    """Videos flagged removed or in error: first flag date, last date and views on the last date."""
    per_day = snapshots.groupBy(*VIDEO, "trending_date").agg(
        F.max("views").alias("high_views"),
        F.max(F.col("video_error_or_removed").cast("int")).alias("flagged"),
    )
    return (
        per_day.groupBy(*VIDEO)
        .agg(
            F.min(F.when(F.col("flagged") == 1, F.col("trending_date"))).alias("flagged_date"),
            F.max("trending_date").alias("last_date"),
            F.max_by("high_views", "trending_date").alias("last_views"),
        )
        .where(F.col("flagged_date").isNotNull())
    )


def channel_category_mix(snapshots: DataFrame) -> DataFrame:
    """Each channel's rows and share of rows per category, and how many categories it has."""
    per = (
        snapshots.where(F.col("channel_title").isNotNull() & F.col("category_id").isNotNull())
        .groupBy("dataset", "channel_title", "category_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("dataset", "channel_title")
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(w)).withColumn("categories", F.count(F.lit(1)).over(w))


def region_first_appearance(snapshots: DataFrame) -> DataFrame:
    """For videos trending in several regions, the days from the first region to each other one."""
    starts = (
        snapshots.where(F.col("video_id") != F.lit(PLACEHOLDER_ID))
        .groupBy("video_id", F.substring("dataset", 1, 2).alias("region"))
        .agg(F.min("trending_date").alias("region_date"))
    )
    first = F.min(F.struct("region_date", "region")).over(Window.partitionBy("video_id"))
    return (
        starts.withColumn("_first", first)
        .where(F.col("region") != F.col("_first.region"))
        .select(
            "video_id",
            "region",
            F.col("_first.region").alias("first_region"),
            F.col("_first.region_date").alias("first_date"),
            "region_date",
            F.datediff("region_date", "_first.region_date").cast("long").alias("lag_days"),
        )
    )
