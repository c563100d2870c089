"""Data-quality audits as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.operators import quality
from trendscope.plans import inputs
from trendscope.sources.tables import read_table


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_quality_report(inputs.raw_snapshots(spark, data_dir))


def exact_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_snapshots(inputs.raw_snapshots(spark, data_dir))


def conflicting_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_snapshot_versions(inputs.snapshots(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.counter_regressions(inputs.snapshots(spark, data_dir))


def channel_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.attribute_changes(inputs.snapshots(spark, data_dir), "channel_title")


def video_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.attribute_changes(inputs.snapshots(spark, data_dir), "title")


def category_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.attribute_changes(inputs.snapshots(spark, data_dir), "category_id")


def category_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_document_audit(
        inputs.snapshots(spark, data_dir), read_table(spark, data_dir, "category_documents")
    )


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arriving_rows(inputs.snapshots(spark, data_dir))


def padded_channel_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.padded_channel_titles(inputs.snapshots(spark, data_dir))


def channel_assignment_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the versioned channel history of every video and return it."""
    from trendscope.operators.history import write_channel_history
    from trendscope.sources.workspace import run_folder

    target = table_dir or run_folder(spark, "channel_assignment_history")
    return write_channel_history(spark, inputs.snapshots(spark, data_dir), target)
