"""Weekly view gains.

Within a Monday-to-Sunday week, a video seen on two or more distinct dates
pairs every row on its first date with every row on its last date; the gain
of a pair is last minus first views and goes to the last row's category.
Growth between a Sunday and the next Monday belongs to no week.

Category totals never materialise the pairs. For a video-week with ``m``
first rows (``m'`` with views, summing to ``Sf``) and, per category, ``n``
last rows (``n'`` with views, summing to ``Sl``), the pairs number ``m * n``
and their non-NULL gains sum to ``m' * Sl - n' * Sf``. Everything is built
from a per-(video, week, date, category) aggregate whose groups hold at most
seven dates, so a video id shared by many rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.dates import week_start

VIDEO_WEEK = ["dataset", "week_start", "video_id"]


def with_week(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("week_start", week_start("trending_date"))


def video_week_bounds(snapshots: DataFrame) -> DataFrame:
    """First and last date and rows of each video in each week; ``eligible`` when the dates differ."""
    return (
        with_week(snapshots)
        .groupBy(*VIDEO_WEEK)
        .agg(
            F.min("trending_date").alias("first_date"),
            F.max("trending_date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("eligible", F.col("first_date") != F.col("last_date"))
    )


def day_summaries(snapshots: DataFrame, by: str, keys: Sequence[str] = VIDEO_WEEK) -> DataFrame:
    """Per ``keys``, date and ``by``: rows ``n``, rows with views ``n_views`` and their sum ``s_views``.

    Summaries of disjoint sets of rows add up column by column, so they can
    be built per batch and combined later with :func:`combine_day_summaries`.
    """
    return (
        with_week(snapshots)
        .groupBy(*keys, "trending_date", by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("views").alias("n_views"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("s_views"),
        )
    )


def combine_day_summaries(summaries: DataFrame, by: str, keys: Sequence[str] = VIDEO_WEEK) -> DataFrame:
    return summaries.groupBy(*keys, "trending_date", by).agg(
        F.sum("n").alias("n"), F.sum("n_views").alias("n_views"), F.sum("s_views").alias("s_views")
    )


def video_week_gains(snapshots: DataFrame, by: str) -> DataFrame:
    """Per eligible (video, week) and value of ``by`` on the last-date rows: ``pairs`` and ``total_views``.

    ``by`` may have any number of values, such as the channels of a video id
    that unrelated rows share: first dates are aggregated and joined to the
    summaries of the last date, so no group is gathered in one task.
    """
    day = day_summaries(snapshots, by)
    dates = day.groupBy(*VIDEO_WEEK, "trending_date").agg(
        F.sum("n").alias("m"), F.sum("n_views").alias("m_views"), F.sum("s_views").alias("s_first")
    )
    edges = (
        dates.groupBy(*VIDEO_WEEK)
        .agg(F.min(F.struct("trending_date", "m", "m_views", "s_first")).alias("first"), F.max("trending_date").alias("trending_date"))
        .where(F.col("first.trending_date") != F.col("trending_date"))
        .select(*VIDEO_WEEK, "trending_date", "first.m", "first.m_views", "first.s_first")
    )
    return _gains(day.join(edges, [*VIDEO_WEEK, "trending_date"]), by, VIDEO_WEEK)


def gains_from_day_summaries(day: DataFrame, by: str, keys: Sequence[str] = VIDEO_WEEK) -> DataFrame:
    """Pairs and summed gains per eligible group of ``keys`` and ``by`` from day summaries.

    One window over a week's summaries of a video; ``by`` must have few
    values, as categories do.
    """
    w = Window.partitionBy(*keys)
    first_date = F.min("trending_date").over(w)
    last_date = F.max("trending_date").over(w)

    def on_first(c: str) -> Column:
        return F.sum(F.when(F.col("trending_date") == F.col("first_date"), F.col(c))).over(w)

    edged = (
        day.withColumn("first_date", first_date)
        .withColumn("last_date", last_date)
        .withColumn("m", on_first("n"))
        .withColumn("m_views", on_first("n_views"))
        .withColumn("s_first", on_first("s_views"))
    )
    last = edged.where((F.col("trending_date") == F.col("last_date")) & (F.col("first_date") != F.col("last_date")))
    return _gains(last, by, keys)


def _gains(last: DataFrame, by: str, keys: Sequence[str]) -> DataFrame:
    return last.select(
        *keys,
        by,
        (F.col("m") * F.col("n")).cast("long").alias("pairs"),
        (F.col("m_views") * F.col("s_views") - F.col("n_views") * F.col("s_first")).cast("long").alias("total_views"),
    )


def video_week_category_gains(snapshots: DataFrame) -> DataFrame:
    """Per eligible (video, week) and last-row category: ``pairs`` and ``total_views`` of their gains."""
    return gains_from_day_summaries(day_summaries(snapshots, "category_id"), "category_id")


def weekly_video_view_gain(snapshots: DataFrame) -> DataFrame:
    """One row per (first-date row, last-date row) pair of each eligible video-week.

    The output itself has ``m x n`` rows per video-week, so this is a join of
    the first-date rows with the last-date rows on (dataset, week, video).
    """
    rows = with_week(snapshots).select(*VIDEO_WEEK, "trending_date", "category_id", "views")
    bounds = video_week_bounds(snapshots).where("eligible").select(*VIDEO_WEEK, "first_date", "last_date")
    firsts = rows.join(
        bounds.select(*VIDEO_WEEK, F.col("first_date").alias("trending_date")), [*VIDEO_WEEK, "trending_date"]
    ).select(*VIDEO_WEEK, F.col("views").alias("first_views"))
    lasts = rows.join(
        bounds.select(*VIDEO_WEEK, F.col("last_date").alias("trending_date")), [*VIDEO_WEEK, "trending_date"]
    ).select(*VIDEO_WEEK, "category_id", F.col("views").alias("last_views"))
    return firsts.join(lasts, VIDEO_WEEK).select(
        *VIDEO_WEEK, "category_id", (F.col("last_views") - F.col("first_views")).alias("gain")
    )


def weekly_category_gain(snapshots: DataFrame) -> DataFrame:
    """Per (dataset, week, non-NULL category): summed gains, pairs and distinct videos."""
    return (
        video_week_category_gains(snapshots)
        .where(F.col("category_id").isNotNull())
        .groupBy("dataset", "week_start", "category_id")
        .agg(
            F.sum("total_views").cast("long").alias("total_views"),
            F.sum("pairs").cast("long").alias("pairs"),
            F.count(F.lit(1)).alias("videos"),
        )
    )


def repeated_ids(pairs: Column | str = "pairs", video_id: Column | str = "video_id") -> Column:
    """``video_id`` repeated ``pairs`` times, comma-joined (an id listed once per pair)."""
    p = F.col(pairs) if isinstance(pairs, str) else pairs
    v = F.col(video_id) if isinstance(video_id, str) else video_id
    return F.array_join(F.array_repeat(v, p.cast("int")), ",")


def sorted_id_list(video_id: str = "video_id", count: str = "pairs") -> Column:
    """Aggregate: ids sorted ascending, each repeated ``count`` times, comma-joined."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(video_id).alias("v"), F.col(count).alias("c"))))
    return F.array_join(F.transform(entries, lambda e: repeated_ids(e["c"], e["v"])), ",")
