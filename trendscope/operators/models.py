"""Learned estimates over the trending charts, kept distributed end to end.

Models here are grouped statistics or MLlib estimators whose parameters live
in DataFrames (ALS factors); nothing is trained on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.operators.cooccurrence import video_tag_sets
from trendscope.operators.grouping import asc, desc, first_row_per_group, positions_within_group

VIDEO = ["dataset", "video_id"]

# Views on the first trending day are bucketed by their order of magnitude.
VIEW_BUCKET = F.floor(F.log10(F.greatest(F.coalesce(F.col("first_views"), F.lit(1)), F.lit(1)) + F.lit(1)))


def first_day_features(snapshots: DataFrame) -> DataFrame:
    """Per video: first date, its category and views on that date, and the trending days of its run."""
    firsts = first_row_per_group(
        snapshots, VIDEO, [asc("trending_date"), desc("views")], ["trending_date", "category_id", "views"]
    ).select(*VIDEO, F.col("trending_date").alias("first_date"), "category_id", F.col("views").alias("first_views"))
    runs = snapshots.groupBy(*VIDEO).agg(F.count_distinct("trending_date").alias("days"))
    return firsts.join(runs, VIDEO).withColumn("view_bucket", VIEW_BUCKET.cast("int"))


def trending_days_prediction(
    snapshots: DataFrame, split: dt.date = dt.date(2021, 3, 1), prior: float = 30
) -> DataFrame:
    """Predict how many distinct dates a video will trend, from its first trending day.

    Learned from what was known before ``split``: the median run of videos with
    the same dataset and order of magnitude of first-day views, drawn towards
    the dataset's median as if by ``prior`` more videos, so that small groups
    count for little. Predictions are for the videos first trending on or after
    ``split``; their actual ``days`` are returned beside them for evaluation.
    """
    train = first_day_features(snapshots.where(F.col("trending_date") < F.lit(split)))
    median = F.percentile_approx("days", 0.5, 10_000)
    cell = train.groupBy("dataset", "view_bucket").agg(median.alias("cell_days"), F.count(F.lit(1)).alias("_n"))
    base = train.groupBy("dataset").agg(median.alias("dataset_days"))
    n = F.coalesce("_n", F.lit(0))
    predicted = (n * F.coalesce("cell_days", F.lit(0)) + prior * F.col("dataset_days")) / (n + prior)
    test = first_day_features(snapshots).where(F.col("first_date") >= F.lit(split))
    return (
        test.join(cell, ["dataset", "view_bucket"], "left")
        .join(base, ["dataset"], "left")
        .select(*VIDEO, "first_date", predicted.alias("predicted_days"), F.col("days").alias("actual_days"))
    )


def tag_embeddings(snapshots: DataFrame, rank: int = 16, iterations: int = 10, seed: int = 7) -> DataFrame:
    """Vectors for all tags, learned so that tags carried by the same videos are close.

    Implicit ALS factorises the memberships of tags in videos. Tags and videos
    get dense integer ids from a distributed numbering; factors stay DataFrames.
    """
    from pyspark.ml.recommendation import ALS

    video_tags = video_tag_sets(snapshots)

    def numbered(columns: list[str], name: str) -> DataFrame:
        keys = video_tags.select(*columns).distinct().withColumn("_all", F.lit(1))
        positions = positions_within_group(keys, ["_all"], [asc(c) for c in columns], name)
        return positions.select(*columns, F.col(name).cast("int").alias(name))

    ids = numbered(["dataset", "tag"], "tag_id")
    held = video_tags.join(ids, ["dataset", "tag"]).join(numbered(VIDEO, "video"), VIDEO).select("tag_id", "video", F.lit(1.0).alias("w"))
    als = ALS(
        rank=rank, maxIter=iterations, implicitPrefs=True, userCol="tag_id", itemCol="video", ratingCol="w",
        seed=seed, coldStartStrategy="drop", nonnegative=False,
    )
    factors = als.fit(held).userFactors.select(F.col("id").alias("tag_id"), F.col("features").alias("embedding"))
    return ids.join(factors, ["tag_id"]).select("dataset", "tag", "embedding")
