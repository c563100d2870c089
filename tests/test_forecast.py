"""The views forecast beats repeating the last value on held-out dates; anomaly scores flag a drop."""

import os

from pyspark.sql import functions as F

from trendscope.operators.forecast import view_anomaly_scores
from trendscope.operators.quality import daily_views
from trendscope.plans import analytics, inputs


def test_forecast_beats_naive(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    predictions = analytics.next_day_views_forecast(spark, path)
    days = daily_views(inputs.snapshots(spark, path))
    truth = days.select("dataset", "video_id", "trending_date", F.col("day_views").alias("actual"))
    previous = days.select("dataset", "video_id", F.date_add("trending_date", 1).alias("trending_date"), F.col("day_views").alias("naive"))
    joined = predictions.join(truth, ["dataset", "video_id", "trending_date"]).join(previous, ["dataset", "video_id", "trending_date"])
    assert joined.count() == predictions.count() > 0
    assert predictions.agg(F.min("trending_date")).first()[0].isoformat() >= "2021-03-01"
    ape = lambda c: F.abs(F.col(c) - F.col("actual")) / F.col("actual")
    m = joined.where("actual > 0").agg(F.median(ape("predicted_views")).alias("model"), F.median(ape("naive")).alias("naive")).first()
    assert m.model <= m.naive


def test_anomaly_score_flags_a_drop(spark):
    # Made-up history: steady 10% daily growth, then a sharp drop on the last day.
    views = [1000, 1100, 1210, 1331, 1464, 300]
    rows = [("USvideos", "a", f"2021-01-0{i + 1}", v) for i, v in enumerate(views)]
    df = (
        spark.createDataFrame(rows, "dataset string, video_id string, trending_date string, views long")
        .withColumn("trending_date", F.to_date("trending_date"))
        .withColumn("ingested_at", F.to_timestamp(F.col("trending_date")))
    )
    scores = {r.trending_date.day: r.anomaly_score for r in view_anomaly_scores(df).collect()}
    assert scores[6] < -10
    assert scores[5] is not None and abs(scores[5]) < 1
