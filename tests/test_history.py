"""The channel history extended run by run equals the history built at once."""

import os

from pyspark.sql import functions as F

from trendscope.operators.history import extend_channel_history, write_channel_history
from trendscope.plans import inputs


def test_extend_equals_rebuild(spark, data_root, tmp_path):
    rows = inputs.snapshots(spark, os.path.join(data_root, "sf0.01"))
    cut = rows.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = rows.where(F.unix_micros("ingested_at") <= cut)
    late = rows.where(F.unix_micros("ingested_at") > cut)
    whole = sorted(write_channel_history(spark, rows, str(tmp_path / "whole")).collect())
    table = str(tmp_path / "incremental")
    write_channel_history(spark, early, table)
    extend_channel_history(spark, late, table)
    again = sorted(extend_channel_history(spark, late, table).collect())
    assert again == whole
