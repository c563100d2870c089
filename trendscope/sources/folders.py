"""Readers for the input folder layout of the batch job: snapshot CSV files and
``<region>_category_id.json`` category lists side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.sources.schemas import CATEGORY_FILE_SCHEMA

CATEGORY_FILE_GLOB = "*_category_id.json"


def read_csv_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Lines of the files of ``folder`` matching ``glob`` (case-sensitive, not recursive).

    Returns ``(file_name, block, line, text)``. A block is a part of a file that
    one task reads, so a large file is read by many.
    """
    lines = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )


def read_category_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Category list documents of ``folder`` as ``(region, kind, etag, items)``; the region prefixes the file name."""
    docs = (
        spark.read.schema(CATEGORY_FILE_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", CATEGORY_FILE_GLOB)
        .json(folder)
    )
    return docs.select(
        F.substring_index(F.col("_metadata.file_name"), "_", 1).alias("region"), "kind", "etag", "items"
    )
