"""Load the new and changed CSV files of an input folder, with a ledger of what each file gave.

Each run writes the records it reads to a folder of its own, usable and
quarantined ones apart. The ledger names the load that each file's rows come
from, and only those rows belong to the tables. Writing the ledger is the one
step that makes a run count: it brings in new rows and takes out those that a
changed file had before, and a run that dies earlier leaves nothing behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.sources.csv_files import content_lines, file_headers, is_snapshot_csv, parse_snapshot_lines
from trendscope.sources.snapshots import quarantine_reason
from trendscope.sources.tables import read_table
from trendscope.sources.versions import read_version, replace_partitions
from trendscope.sources.workspace import path_exists, run_folder

LEDGER_COLUMNS = ["file_name", "modified_at", "status", "missing", "records", "loaded", "quarantined"]
LEDGER_SCHEMA = (
    "file_name string, modified_at timestamp, status string, missing string, records bigint, loaded bigint, quarantined bigint, load string"
)
RECORD_SCHEMA = (
    "dataset string, file_name string, record bigint, video_id string, trending_date_text string, trending_date date, title string, "
    "channel_title string, category_id int, tags string, views bigint, likes bigint, dislikes bigint, description string, "
    "reason string, load string, usable boolean"
)


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per file as of the last finished run."""
    return read_version(spark, f"{table_dir}/ledger", LEDGER_SCHEMA)


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    if not path_exists(spark, f"{table_dir}/records"):
        return spark.createDataFrame([], RECORD_SCHEMA)
    rows = spark.read.schema(RECORD_SCHEMA).parquet(f"{table_dir}/records")
    return rows.join(read_ledger(spark, table_dir).select("file_name", "load"), ["file_name", "load"], "left_semi")


def loaded_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The snapshot table: usable records of all current files."""
    return _records(spark, table_dir).where("usable").drop("reason", "load", "usable")


def quarantined_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records of current files that no report may use, with file name and reason."""
    return _records(spark, table_dir).where("not usable").drop("load", "usable")


def ingest_files(files: DataFrame, table_dir: str) -> DataFrame:
    """Bring the tables under ``table_dir`` in line with ``files`` and return the ledger.

    ``files`` is ``(file_name, modified_at, content)``. A file counts as
    unchanged if the ledger has it with the same modification time; it is not
    read again. Files that are gone lose their rows. Without any change nothing
    is written.
    """
    spark = files.sparkSession
    ledger = read_ledger(spark, table_dir)
    listed = files.select("file_name", "modified_at")
    unchanged = ledger.join(listed, ["file_name", "modified_at"], "left_semi")
    changed = files.join(ledger, ["file_name", "modified_at"], "left_anti")
    if changed.isEmpty() and ledger.join(listed, "file_name", "left_anti").isEmpty():
        return ledger.select(*LEDGER_COLUMNS)

    load = uuid.uuid4().hex
    lines = content_lines(changed.where(is_snapshot_csv()))
    parsed = parse_snapshot_lines(lines).withColumn("reason", quarantine_reason("video_id", "trending_date_text"))
    target = f"{table_dir}/records/load={load}"
    parsed.withColumn("usable", F.col("reason").isNull()).write.partitionBy("usable").parquet(target)
    written = spark.read.schema(RECORD_SCHEMA).parquet(target)
    counts = written.groupBy("file_name").agg(F.count_if("usable").alias("loaded"), F.count_if(~F.col("usable")).alias("quarantined"))

    header = file_headers(lines).select("file_name", F.array_join("missing", ",").alias("missing"), "records")
    read = F.col("status") == "loaded"
    status = F.when(~is_snapshot_csv(), "ignored").when(F.col("missing") != "", "rejected").otherwise("loaded")
    fresh = (
        changed.select("file_name", "modified_at")
        .join(header, "file_name", "left")
        .join(counts, "file_name", "left")
        .withColumn("status", status)
        .select(
            "file_name",
            "modified_at",
            "status",
            "missing",
            *[F.when(read, F.coalesce(c, F.lit(0))).alias(c) for c in ("records", "loaded", "quarantined")],
            F.lit(load).alias("load"),
        )
    )
    replace_partitions(unchanged.select(*LEDGER_COLUMNS, "load").unionByName(fresh), f"{table_dir}/ledger")
    return read_ledger(spark, table_dir).select(*LEDGER_COLUMNS)


def snapshot_folder_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The ledger after loading the CSV files under ``data_dir`` into ``table_dir``, by default a new one."""
    return ingest_files(read_table(spark, data_dir, "snapshot_csv_files"), table_dir or run_folder(spark, "folder_ingest"))
