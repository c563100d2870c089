"""Per-video operators: trending days, latest rows, newest attributes, history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.operators.grouping import (
    asc,
    desc,
    first_row_per_group,
    positions_within_group,
    rows_at_group_max,
)

VIDEO = ["dataset", "video_id"]

# Newest-first order of a video's rows: date, then counters (higher first,
# NULL last), then text.
HISTORY_ORDER = [
    desc("trending_date"),
    desc("views"),
    desc("likes"),
    desc("dislikes"),
    asc("title"),
    asc("description"),
]

# The single newest row of a video: the history order, then the remaining
# attributes so that the choice is total.
NEWEST_ROW_ORDER = [
    *HISTORY_ORDER,
    asc("channel_title"),
    asc("tags"),
    asc("category_id"),
]

# The capture that wins a video-day: the latest landed, then higher counters
# (NULL lowest), then lower text (NULL lowest).
CAPTURE_ORDER = [
    desc("ingested_at"),
    desc("views"),
    desc("likes"),
    desc("dislikes"),
    asc("title", nulls_last=False),
    asc("channel_title", nulls_last=False),
    asc("tags", nulls_last=False),
    asc("description", nulls_last=False),
    asc("category_id", nulls_last=False),
]

ATTRIBUTE_COLUMNS = [
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "tags",
    "views",
    "likes",
    "dislikes",
    "description",
]


def video_trending_days(snapshots: DataFrame) -> DataFrame:
    """Rows per video (a repeated row is an extra day) and its distinct trending dates."""
    return snapshots.groupBy(*VIDEO).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("trending_date").alias("distinct_dates"),
    )


def video_title_days(snapshots: DataFrame) -> DataFrame:
    """Rows per (video, title, channel); a NULL title or channel is its own value."""
    return snapshots.groupBy("dataset", "video_id", "title", "channel_title").agg(
        F.count(F.lit(1)).alias("days")
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every row on its video's latest trending date, repeats and re-captures included."""
    return rows_at_group_max(snapshots, VIDEO, "trending_date")


def latest_video_attributes(snapshots: DataFrame) -> DataFrame:
    """One row per video with the values of its single newest row."""
    return first_row_per_group(snapshots, VIDEO, NEWEST_ROW_ORDER, ATTRIBUTE_COLUMNS)


def video_history(snapshots: DataFrame) -> DataFrame:
    """Every row of every video with its date and counters, numbered 1..n newest first.

    Rows that differ in other columns only look the same here, so the order
    needs no more columns, and only these are sorted and written.
    """
    rows = snapshots.select(*VIDEO, "trending_date", "views", "likes", "dislikes")
    return positions_within_group(rows, VIDEO, HISTORY_ORDER[:4])


def video_run_summary(snapshots: DataFrame) -> DataFrame:
    """A video's whole run: first and last date, views at both ends, gain, dates and rows.

    Views at the ends come from a per-date aggregate joined to the run bounds,
    so no step holds a whole video's rows.
    """
    per_day = snapshots.groupBy(*VIDEO, "trending_date").agg(
        F.min("views").alias("low_views"),
        F.max("views").alias("high_views"),
        F.count(F.lit(1)).alias("day_rows"),
    )
    bounds = per_day.groupBy(*VIDEO).agg(
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
        F.sum("day_rows").alias("rows"),
        F.min_by("low_views", "trending_date").alias("first_views"),
        F.max_by("high_views", "trending_date").alias("last_views"),
    )
    return bounds.select(
        *VIDEO,
        "first_date",
        "last_date",
        "first_views",
        "last_views",
        (F.col("last_views") - F.col("first_views")).alias("gain"),
        F.col("dates").cast("long"),
        F.col("rows").cast("long"),
    )
