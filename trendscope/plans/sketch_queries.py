"""Approximate queries over the usable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.operators import sketches
from trendscope.plans import inputs


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_videos_per_channel(inputs.snapshots(spark, data_dir))


def approx_distinct_tags_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_tags_per_month(inputs.snapshots(spark, data_dir))


def approx_view_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_view_quantiles_by_category(inputs.snapshots(spark, data_dir))


def approx_top_tags_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_tags_per_month(inputs.snapshots(spark, data_dir))


_USABLE = """
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
)"""

# Reference SQL (DuckDB) with the exact values the estimates are checked against.
DISTINCT_VIDEOS_PER_CHANNEL_SQL = _USABLE + """
SELECT dataset, channel_title, count(DISTINCT video_id) AS videos
FROM usable WHERE channel_title IS NOT NULL GROUP BY ALL
"""

DISTINCT_TAGS_PER_MONTH_SQL = _USABLE + """
, pieces AS (
    SELECT dataset, CAST(date_trunc('month', trending_date) AS DATE) AS month_start,
           unnest(string_split(replace(tags, '"', ''), '|')) AS tag
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
)
SELECT dataset, month_start, count(DISTINCT tag) AS tags FROM pieces GROUP BY ALL
"""

LATEST_VIEWS_BY_CATEGORY_SQL = _USABLE + """
SELECT dataset, category_id, views FROM usable
WHERE views IS NOT NULL AND category_id IS NOT NULL
QUALIFY trending_date = max(trending_date) OVER (PARTITION BY dataset, video_id)
"""

TAG_COUNTS_PER_MONTH_SQL = _USABLE + """
, pairs AS (
    SELECT DISTINCT dataset, CAST(date_trunc('month', trending_date) AS DATE) AS month_start, video_id, tags
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
), occ AS (
    SELECT dataset, month_start, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM pairs
)
SELECT dataset, month_start, tag, count(*) AS occurrences FROM occ GROUP BY ALL
"""
