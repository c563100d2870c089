"""Written tables read back as they were, whatever they hold; patterns match whole texts. Rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendscope.functions.dates import parse_trending_date
from trendscope.operators.graphs import connected_components
from trendscope.operators.grouping import desc
from trendscope.operators.history import extend_channel_history
from trendscope.plans import blocks
from trendscope.sources.schemas import SCHEMAS


def test_no_bad_rows_give_an_empty_quarantine(spark, sf0001, tmp_path):
    rows = spark.read.schema(SCHEMAS["trending_snapshots"]).parquet(f"{sf0001}/trending_snapshots.parquet")
    good = rows.where("video_id is not null").withColumn("trending_date", F.lit("20.18.09"))
    good.write.parquet(str(tmp_path / "trending_snapshots.parquet"))
    assert blocks.quarantine_bad_snapshots(spark, str(tmp_path)).count() == 0


def test_numeric_dataset_name_stays_text(spark, tmp_path):
    row = ("007", "v", dt.date(2021, 1, 5), "c", dt.datetime(2021, 1, 6))
    rows = spark.createDataFrame([row], "dataset string, video_id string, trending_date date, channel_title string, ingested_at timestamp")
    for _ in range(2):
        assert extend_channel_history(spark, rows, str(tmp_path / "table")).first()["dataset"] == "007"


def test_date_with_a_line_break_is_not_a_date(spark):
    texts = spark.createDataFrame([("21.05.01",), ("21.05.01\n",)], "t string")
    assert [r[0] for r in texts.select(parse_trending_date(F.col("t"))).collect()] == [dt.date(2021, 1, 5), None]


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.lit("d").alias("dataset"), (F.col("id") * 7 % 301).alias("src"), ((F.col("id") + 1) * 7 % 301).alias("dst"))
    nodes = edges.select("dataset", F.col("src").alias("node"))
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}
