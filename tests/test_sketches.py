"""Approximate queries stay within their error bounds of the exact values."""

import collections

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from trendscope.operators.sketches import approx_top_tags_per_month
from trendscope.plans import sketch_queries as sq


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_videos_per_channel(spark, sf001, con):
    exact = {(d, c): n for d, c, n in con.sql(sq.DISTINCT_VIDEOS_PER_CHANNEL_SQL).fetchall()}
    got = {(r.dataset, r.channel_title): r.videos_estimate for r in sq.approx_distinct_videos_per_channel(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 10:
            assert abs(got[k] - n) <= 2
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_tags_per_month(spark, sf001, con):
    exact = {(d, m.isoformat()): n for d, m, n in con.sql(sq.DISTINCT_TAGS_PER_MONTH_SQL).fetchall()}
    got = {(r.dataset, r.month_start.isoformat()): r.tags_estimate for r in sq.approx_distinct_tags_per_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_view_quantiles_by_category(spark, sf001, con):
    views = collections.defaultdict(list)
    for d, c, v in con.sql(sq.LATEST_VIEWS_BY_CATEGORY_SQL).fetchall():
        views[(d, c)].append(v)
    rows = sq.approx_view_quantiles_by_category(spark, sf001).collect()
    assert {(r.dataset, r.category_id) for r in rows} == views.keys()
    for r in rows:
        values = sorted(views[(r.dataset, r.category_id)])
        n = len(values)
        assert r.rows == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate is not one of the values"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_top_tags_per_month(spark, sf001, con):
    counts = collections.defaultdict(dict)
    for d, m, tag, c in con.sql(sq.TAG_COUNTS_PER_MONTH_SQL).fetchall():
        counts[(d, m.isoformat())][tag] = c
    got = collections.defaultdict(list)
    for r in sq.approx_top_tags_per_month(spark, sf001).collect():
        got[(r.dataset, r.month_start.isoformat())].append(r)
    assert got.keys() == counts.keys()
    for key, rows in got.items():
        true = counts[key]
        n = sum(true.values())
        assert sorted(r.rank for r in rows) == list(range(1, min(10, len(true)) + 1))
        for r in rows:
            assert abs(r.estimate - true[r.tag]) <= 0.001 * n
        tenth = sorted(true.values(), reverse=True)[min(10, len(true)) - 1]
        listed = {r.tag for r in rows}
        assert all(t in listed for t, c in true.items() if c > tenth + 0.002 * n)


def test_top_tags_of_more_tags_than_a_summary_tracks(spark):
    """Made-up month: 20 frequent tags among 60,000 that occur once or twice."""
    occurrences, rare = 200_000, 60_000
    ids = spark.range(occurrences).withColumn("tag", F.when(F.col("id") % 2 == 0, F.floor(F.sqrt(F.col("id") % 400))).otherwise(100 + F.col("id") % rare))
    rows = ids.select(
        F.lit("USvideos").alias("dataset"), F.col("id").cast("string").alias("video_id"),
        F.lit("2020-09-18").cast("date").alias("trending_date"), F.col("tag").cast("string").alias("tags"),
    )
    true = {r.tag: r["count"] for r in ids.groupBy("tag").count().collect()}
    got = approx_top_tags_per_month(rows).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    assert all(abs(r.estimate - true[int(r.tag)]) <= 0.001 * occurrences for r in got)
    tenth = sorted(true.values())[-10]
    assert {t for t, n in true.items() if n > tenth + 0.002 * occurrences} <= {int(r.tag) for r in got}
