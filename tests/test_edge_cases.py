"""Edge cases of the reports on small made-up snapshot rows."""

import datetime as dt

import pytest
from trendscope.sources.schemas import SNAPSHOT_SCHEMA
from trendscope.sources.snapshots import usable_snapshots

INGESTED = dt.datetime(2021, 1, 1, 12, 0, 0)


def snaps(spark, rows):
    """Rows of (dataset, video_id, date text, title, channel, category, tags, views, likes, dislikes)."""
    full = [
        (ds, vid, d, title, ch, cat, "2018-01-01T00:00:00.000Z", tags, views, likes, dis, 0, False, False, False, None, INGESTED)
        for ds, vid, d, title, ch, cat, tags, views, likes, dis in rows
    ]
    return usable_snapshots(spark.createDataFrame(full, SNAPSHOT_SCHEMA))


def day(d: dt.date) -> str:
    return d.strftime("%y.%d.%m")


def week_bounds(df):
    return [(r.start_date.isoformat(), r.end_date.isoformat()) for r in df.orderBy("start_date").collect()]


@pytest.mark.parametrize("ansi,zone", [("true", "UTC"), ("false", "America/Los_Angeles"), ("true", "Asia/Tokyo")])
def test_results_do_not_depend_on_session_settings(spark, sf0001, ansi, zone):
    from trendscope.plans import audits, reports_queries

    before = {k: spark.conf.get(k) for k in ["spark.sql.ansi.enabled", "spark.sql.session.timeZone"]}
    baseline = sorted(reports_queries.weekly_top_category(spark, sf0001).collect())
    late = sorted(audits.late_arriving_rows(spark, sf0001).select("video_id", "lateness_days").collect())
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "EXCEPTION")
        assert sorted(reports_queries.weekly_top_category(spark, sf0001).collect()) == baseline
        assert sorted(audits.late_arriving_rows(spark, sf0001).select("video_id", "lateness_days").collect()) == late
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")
