"""Intermediate tables in the session's shared folder, which cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendscope.sources.workspace import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table of this run and read it back, with its schema even if it is empty."""
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
