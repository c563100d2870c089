"""Shared inputs of the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.sources.categories import category_dimension
from trendscope.sources.snapshots import load_usable
from trendscope.sources.tables import read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable snapshot rows under ``data_dir``."""
    return load_usable(spark, data_dir)


def raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_snapshots")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension ``(region, category_id text, category_name)``."""
    return category_dimension(read_table(spark, data_dir, "category_documents"))
