"""How late data changed what was known when a week closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.dates import utc_date
from trendscope.operators.grouping import asc, desc, top_k_per_group
from trendscope.operators.weekly import VIDEO_WEEK, combine_day_summaries, day_summaries, gains_from_day_summaries, with_week

WEEK = ["dataset", "week_start"]


def weekly_category_restatements(snapshots: DataFrame) -> DataFrame:
    """Each week's top category as known when the week closed, and over all rows landed since.

    A week closes on the following Monday at 00:00 UTC. The rows are read and
    summed once, split by whether they had landed by then; the summaries that
    had landed count in both states, the others only in the final one. Rows
    without a landing time count as final only, and not as late.
    """
    landed = utc_date("ingested_at") < F.date_add("week_start", 7)
    summaries = day_summaries(with_week(snapshots).withColumn("on_time", landed), "category_id", [*VIDEO_WEEK, "on_time"])
    late = summaries.groupBy(*WEEK).agg(F.sum(F.when(~F.col("on_time"), F.col("n")).otherwise(0)).alias("late_rows"))

    states = F.when(F.col("on_time"), F.array(F.lit("first"), F.lit("final"))).otherwise(F.array(F.lit("final")))
    keys = [*VIDEO_WEEK, "state"]
    known = combine_day_summaries(summaries.withColumn("state", F.explode(states)), "category_id", keys)
    totals = (
        gains_from_day_summaries(known, "category_id", keys)
        .where(F.col("category_id").isNotNull())
        .groupBy(*WEEK, "state", "category_id")
        .agg(F.sum("total_views").cast("long").alias("total"))
    )
    winners = top_k_per_group(totals, [*WEEK, "state"], [desc("total"), asc("category_id")], 1)

    def of(state: str, column: str):
        return F.max(F.when(F.col("state") == state, F.col(column)))

    both = winners.groupBy(*WEEK).agg(
        *[of(s, c).alias(f"{s}_{name}") for s in ("first", "final") for c, name in (("category_id", "category_id"), ("total", "total"))]
    )
    return both.join(late, WEEK).select(
        *WEEK,
        "first_category_id",
        "first_total",
        "final_category_id",
        "final_total",
        "late_rows",
        (~F.col("first_category_id").eqNullSafe(F.col("final_category_id"))).alias("restated"),
    )
