"""Versioned history of the channel each video trended under (slowly changing dimension).

A video-day's channel is the title on its latest-landed row. Consecutive
dates with the same title (NULL equal to NULL, gaps ignored) form one
version, valid from its first date to the day before the next version
starts; the last version is current and open-ended.

The day table is one row per video and date, so the windows below see at
most one row per calendar date of a video, never its raw captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscope.operators.grouping import asc, desc, first_row_per_group
from trendscope.sources.workspace import checkpoint_root, path_exists

VIDEO = ["dataset", "video_id"]
DAY_KEY = ["dataset", "video_id", "trending_date"]

# Which capture names a video-day's channel: the latest landed, then the lowest title (NULL lowest).
DAY_TITLE_ORDER = [desc("ingested_at"), asc("channel_title", nulls_last=False)]

HISTORY_COLUMNS = ["dataset", "video_id", "valid_from", "valid_to", "channel_title", "is_current"]


def day_titles(snapshots: DataFrame) -> DataFrame:
    """``(dataset, video_id, trending_date, channel_title, ingested_at)`` of each video-day's latest capture."""
    return first_row_per_group(snapshots, DAY_KEY, DAY_TITLE_ORDER, ["channel_title", "ingested_at"])


def versions_from_days(days: DataFrame) -> DataFrame:
    """Collapse runs of equal day titles into versions with validity dates."""
    w = Window.partitionBy(*VIDEO).orderBy("trending_date")
    starts = days.withColumn(
        "_new", F.coalesce(~F.lag("channel_title").over(w).eqNullSafe(F.col("channel_title")), F.lit(True))
    ).withColumn("_version", F.sum(F.col("_new").cast("int")).over(w))
    versions = starts.groupBy(*VIDEO, "_version").agg(
        F.min("trending_date").alias("valid_from"), F.first("channel_title").alias("channel_title")
    )
    wv = Window.partitionBy(*VIDEO).orderBy("valid_from")
    following = F.lead("valid_from").over(wv)
    return versions.select(
        *VIDEO,
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        "channel_title",
        following.isNull().alias("is_current"),
    )


def write_channel_history(spark: SparkSession, snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Build the history from scratch and write it (with its day table) under ``table_dir``."""
    days_dir, history_dir = f"{table_dir}/days", f"{table_dir}/history"
    days = day_titles(snapshots)
    days.write.mode("overwrite").partitionBy("dataset").parquet(days_dir)
    versions = versions_from_days(spark.read.schema(days.schema).parquet(days_dir))
    versions.write.mode("overwrite").partitionBy("dataset").parquet(history_dir)
    # Folder names carry no types: a dataset named 007 stays text only under a declared schema.
    return spark.read.schema(versions.schema).parquet(history_dir).select(*HISTORY_COLUMNS)


def extend_channel_history(spark: SparkSession, snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Extend a written history with newly landed rows: close and add versions of the videos they touch.

    New day titles are merged into the day table (the latest capture of a
    video-day wins, so re-applying rows changes nothing); the versions of the
    touched videos are rebuilt from their days and replace their old
    versions; other videos keep theirs. Only the touched datasets' partitions
    are rewritten.
    """
    days_dir, history_dir = f"{table_dir}/days", f"{table_dir}/history"
    if not path_exists(spark, history_dir):
        return write_channel_history(spark, snapshots, table_dir)
    checkpoint_root(spark)
    incoming = day_titles(snapshots)
    touched = incoming.select(*VIDEO).distinct()
    datasets = incoming.select("dataset").distinct()
    old_days = spark.read.schema(incoming.schema).parquet(days_dir).join(datasets, ["dataset"], "left_semi").select(*incoming.columns)
    days = first_row_per_group(old_days.unionByName(incoming), DAY_KEY, DAY_TITLE_ORDER, ["channel_title", "ingested_at"])
    days = days.checkpoint(eager=True)
    rebuilt = versions_from_days(days.join(touched, VIDEO, "left_semi"))
    kept = spark.read.schema(rebuilt.schema).parquet(history_dir).join(datasets, ["dataset"], "left_semi").join(touched, VIDEO, "left_anti")
    history = kept.select(*HISTORY_COLUMNS).unionByName(rebuilt.select(*HISTORY_COLUMNS)).checkpoint(eager=True)
    dynamic = {"partitionOverwriteMode": "dynamic"}
    days.write.mode("overwrite").options(**dynamic).partitionBy("dataset").parquet(days_dir)
    history.write.mode("overwrite").options(**dynamic).partitionBy("dataset").parquet(history_dir)
    return spark.read.schema(rebuilt.schema).parquet(history_dir).select(*HISTORY_COLUMNS)
