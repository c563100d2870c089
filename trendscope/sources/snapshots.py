"""From raw snapshot rows to report input.

A row is *usable* when it has a video id and a trending date that parses
strictly as ``yy.dd.MM``. Every other row is quarantined with a reason, so
each input row lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.dates import parse_trending_date
from trendscope.sources.schemas import NORMALIZED_COLUMNS
from trendscope.sources.tables import read_table

MISSING_VIDEO_ID = "missing_video_id"
BAD_TRENDING_DATE = "bad_trending_date"


def quarantine_reason(video_id: Column | str = "video_id", trending_date: Column | str = "trending_date") -> Column:
    """Why a raw row is unusable, or NULL when it is usable."""
    vid = F.col(video_id) if isinstance(video_id, str) else video_id
    text = F.col(trending_date) if isinstance(trending_date, str) else trending_date
    return F.when(vid.isNull(), F.lit(MISSING_VIDEO_ID)).when(
        parse_trending_date(text).isNull(), F.lit(BAD_TRENDING_DATE)
    )


def usable_snapshots(raw: DataFrame) -> DataFrame:
    """Usable rows with ``trending_date`` replaced by the parsed DATE; all other columns kept.

    Repeated rows are kept: every report counts them.
    """
    return raw.where(F.col("video_id").isNotNull()).withColumn(
        "trending_date", parse_trending_date("trending_date")
    ).where(F.col("trending_date").isNotNull())


def normalize_snapshots(raw: DataFrame) -> DataFrame:
    """Typed report input: the dataset, the ten report columns and the parsed date."""
    return usable_snapshots(raw).select(*NORMALIZED_COLUMNS)


def quarantine_bad_snapshots(raw: DataFrame) -> DataFrame:
    """Unusable rows with every original column and the reason they were set aside."""
    return raw.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def load_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the ``trending_snapshots`` table under ``data_dir``."""
    return usable_snapshots(read_table(spark, data_dir, "trending_snapshots"))
