"""Late rows restate a closed week's top category, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_edge_cases import snaps
from trendscope.operators.restatements import weekly_category_restatements

CLOSE = dt.datetime(2020, 9, 21, tzinfo=dt.timezone.utc)


def test_winner_changes_only_with_rows_landed_after_the_week(spark):
    def row(video, date, category, views):
        return ("USvideos", video, date, "t", "c", category, None, views, 1, 1)

    rows = snaps(spark, [row("a", "20.14.09", 1, 0), row("a", "20.20.09", 1, 50), row("b", "20.14.09", 2, 0), row("b", "20.20.09", 2, 90)])
    second = 1_000_000
    closing = int(CLOSE.timestamp()) * second

    def restated(landed_b):
        landed = F.when(F.col("video_id") == "b", landed_b).otherwise(closing - 1)
        (r,) = weekly_category_restatements(rows.withColumn("ingested_at", F.timestamp_micros(landed))).collect()
        return r.first_category_id, r.first_total, r.final_category_id, r.final_total, r.late_rows, r.restated

    assert restated(F.lit(closing)) == (1, 50, 2, 90, 2, True)
    assert restated(F.lit(closing - 1)) == (2, 90, 2, 90, 0, False)
    assert restated(F.lit(None).cast("long")) == (1, 50, 2, 90, 0, True)
