"""The deduplicated table holds every distinct row once, on rows made up for the test."""

import datetime as dt

from trendscope.sources.schemas import SNAPSHOT_SCHEMA
from trendscope.streaming.jobs import snapshot_dedup_result, snapshot_dedup_stream


def test_rows_that_land_late_are_forwarded_once(spark, tmp_path):
    def row(video, title, channel, *day):
        at = dt.datetime(*day) if day else None
        return ("USvideos", video, "21.05.01", title, channel, 1, None, None, 10, 1, 1, 0, False, False, False, None, at)

    new, late, other = row("a", "x", None, 2021, 5, 10), row("b", "x", None, 2021, 1, 1), row("b", None, "x", 2021, 1, 1)
    undated = row("c", "x", "x")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for landed in ([new, new], [new, late], [late, other, undated], [undated, new, late]):
        spark.createDataFrame(landed, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        snapshot_dedup_stream(spark, landing, work)
    got = snapshot_dedup_result(spark, work)
    assert got.columns == SNAPSHOT_SCHEMA.names
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.createDataFrame([new, late, other, undated], SNAPSHOT_SCHEMA).collect()))
