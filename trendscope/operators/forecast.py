"""Views forecasting and anomaly scoring from each video's daily views.

Both work on one row per video and date (the highest non-NULL views of the
day), so every window sees at most one row per calendar date of a video.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.operators.quality import daily_views

VIDEO = ["dataset", "video_id"]

# Candidate damping factors for extrapolating the last daily growth.
DAMPING_GRID = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1]


def _with_previous(days: DataFrame) -> DataFrame:
    w = Window.partitionBy(*VIDEO).orderBy("trending_date")
    return (
        days.withColumn("prev_date", F.lag("trending_date").over(w))
        .withColumn("prev_views", F.lag("day_views").over(w))
        .withColumn("next_date", F.lead("trending_date").over(w))
        .withColumn("next_views", F.lead("day_views").over(w))
    )


def _daily_growth() -> F.Column:
    """Relative growth per day from the previous date with views to this one; NULL without a usable previous."""
    gap = F.datediff("trending_date", "prev_date")
    ok = F.col("prev_views").isNotNull() & (F.col("prev_views") > 0) & (gap > 0)
    return F.when(ok, (F.col("day_views") / F.col("prev_views") - F.lit(1.0)) / gap)


def next_day_views_forecast(snapshots: DataFrame, split: dt.date = dt.date(2021, 3, 1)) -> DataFrame:
    """Forecast views on date d+1 from the rows up to d: ``views(d) * (1 + a * growth(d))``.

    ``growth(d)`` is the last observed relative daily growth of the video
    (the median growth of the training targets when the video has no earlier
    date). The damping ``a`` is chosen on targets before ``split`` by the
    median absolute percentage error; targets on or after ``split`` are
    forecast. Only the error of each candidate reaches the driver.
    """
    days = _with_previous(daily_views(snapshots)).withColumn("growth", _daily_growth())
    targets = days.where(F.datediff("next_date", "trending_date") == 1).where(F.col("next_views").isNotNull())
    train = targets.where(F.col("next_date") < F.lit(split))
    typical = train.agg(F.percentile_approx("growth", 0.5, 10_000)).first()[0] or 0.0
    growth = F.coalesce(F.col("growth"), F.lit(float(typical)))

    def error(a: float) -> F.Column:
        predicted = F.col("day_views") * (F.lit(1.0) + F.lit(a) * growth)
        return F.abs(predicted - F.col("next_views")) / F.col("next_views")

    scored = train.where(F.col("next_views") > 0)
    errors = scored.agg(*[F.percentile_approx(error(a), 0.5, 10_000).alias(f"e{i}") for i, a in enumerate(DAMPING_GRID)]).first()
    best = min(range(len(DAMPING_GRID)), key=lambda i: (errors[f"e{i}"] if errors[f"e{i}"] is not None else float("inf"), i))
    damping = DAMPING_GRID[best]
    test = targets.where(F.col("next_date") >= F.lit(split))
    return test.select(
        *VIDEO,
        F.col("next_date").alias("trending_date"),
        (F.col("day_views") * (F.lit(1.0) + F.lit(damping) * growth)).alias("predicted_views"),
    )


def view_anomaly_scores(snapshots: DataFrame, prior: float = 3) -> DataFrame:
    """Score each snapshot row by how unusual its views are against the video's earlier days.

    A row's growth is the log of its views over the video's previous date's
    views, per day of gap. Its score is that growth minus the mean of the
    video's earlier daily log growths, divided by their standard deviation
    (at least 0.01): negative for drops, positive for jumps. Both are drawn
    towards the dataset's own, as if the video had ``prior`` more growths, so a
    video's second date has a score too; only rows without a growth have none.
    The history statistics come from one row per video and date and are joined
    to the rows on (dataset, video, date).
    """
    days = _with_previous(daily_views(snapshots))
    gap = F.datediff("trending_date", "prev_date")
    day_growth = F.when(
        (F.col("prev_views") > 0) & (F.col("day_views") > 0) & (gap > 0),
        (F.log(F.col("day_views")) - F.log(F.col("prev_views"))) / gap,
    )
    w = Window.partitionBy(*VIDEO).orderBy("trending_date").rowsBetween(Window.unboundedPreceding, -1)
    history = (
        days.withColumn("_growth", day_growth)
        .withColumn("_n", F.count("_growth").over(w))
        .withColumn("_mean", F.avg("_growth").over(w))
        .withColumn("_var", F.var_pop("_growth").over(w))
        .select(*VIDEO, "trending_date", "prev_date", "prev_views", "_growth", "_n", "_mean", "_var")
    )
    # Quartiles, since the dataset's growths hold the very anomalies sought; 1.349 deviations lie between them.
    low, middle, high = (F.percentile_approx("_growth", q, 10_000) for q in (0.25, 0.5, 0.75))
    typical = history.groupBy("dataset").agg(middle.alias("_all_mean"), F.pow((high - low) / 1.349, 2).alias("_all_var"))
    rows = snapshots.select(*VIDEO, "trending_date", "ingested_at", "views").join(
        history, [*VIDEO, "trending_date"], "left"
    ).join(typical, "dataset", "left")
    row_gap = F.datediff("trending_date", "prev_date")
    growth = F.when(
        (F.col("prev_views") > 0) & (F.col("views") > 0) & (row_gap > 0),
        (F.log(F.col("views")) - F.log(F.col("prev_views"))) / row_gap,
    )

    def drawn(own: str, typical: str) -> F.Column:
        return (F.col("_n") * F.coalesce(own, F.lit(0.0)) + prior * F.col(typical)) / (F.col("_n") + prior)

    score = (growth - drawn("_mean", "_all_mean")) / F.greatest(F.sqrt(drawn("_var", "_all_var")), F.lit(0.01))
    return rows.select(
        *VIDEO, "trending_date", "ingested_at", "views", growth.alias("log_growth"), score.alias("anomaly_score")
    )
