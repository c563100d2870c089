"""How long videos stay on the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.operators.quality import PLACEHOLDER_ID


def chart_stays(snapshots: DataFrame) -> DataFrame:
    """Each video's stay: ``(dataset, category_id, stay, open)``.

    A stay is the calendar days from the first to the last trending date, both
    included. It is open if the video is still there on the dataset's last date.
    The category is the lowest one of the first date; videos without one, and
    the placeholder id that unrelated rows share, are left out.
    """
    days = snapshots.groupBy("dataset", "video_id", "trending_date").agg(F.min("category_id").alias("category_id"))
    last = days.groupBy("dataset").agg(F.max("trending_date").alias("end_of_data"))
    stays = (
        days.where(F.col("video_id") != PLACEHOLDER_ID)
        .groupBy("dataset", "video_id")
        .agg(
            F.min_by("category_id", "trending_date").alias("category_id"),
            (F.datediff(F.max("trending_date"), F.min("trending_date")) + 1).alias("stay"),
            F.max("trending_date").alias("last_date"),
        )
    )
    still_there = (F.col("last_date") == F.col("end_of_data")).alias("open")
    return stays.where(F.col("category_id").isNotNull()).join(last, "dataset").select("dataset", "category_id", "stay", still_there)


def chart_survival(snapshots: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of videos still trending after each day, per dataset and category.

    Returns ``(dataset, category_id, day, at_risk, ended, survival)`` for every
    day up to the longest stay. Only counts per length of stay are ordered, so
    no step holds a category's videos.
    """
    group = ["dataset", "category_id"]
    counts = chart_stays(snapshots).groupBy(*group, F.col("stay").alias("day")).agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(~F.col("open")).alias("ended")
    )
    days = counts.groupBy(*group).agg(F.explode(F.sequence(F.lit(1), F.max("day"))).alias("day"))
    by_day = Window.partitionBy(*group).orderBy("day")
    rows = days.join(counts, [*group, "day"], "left").na.fill(0, ["videos", "ended"])
    at_risk = F.sum("videos").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.withColumn("at_risk", at_risk).select(
        *group,
        F.col("day").cast("long").alias("day"),
        "at_risk",
        "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )
