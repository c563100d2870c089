"""Ingestion queries over the table of snapshot CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.sources import csv_files
from trendscope.sources.schemas import NORMALIZED_COLUMNS
from trendscope.sources.tables import read_table


def snapshot_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every ``*.csv`` file, columns bound by header name, dataset named by file stem."""
    files = read_table(spark, data_dir, "snapshot_csv_files")
    return csv_files.parse_snapshot_csv(files).select(*NORMALIZED_COLUMNS)


def csv_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file with whether it is read, its header, missing required columns and record count."""
    return csv_files.csv_file_inventory(read_table(spark, data_dir, "snapshot_csv_files"))
