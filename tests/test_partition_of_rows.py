"""Every input row lands in exactly one of the usable rows and the quarantine."""

import os

import pytest

from trendscope.plans import blocks, inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usable_and_quarantined_rows_partition_the_input(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = inputs.raw_snapshots(spark, path)
    usable = blocks.normalize_snapshots(spark, path)
    rejected = blocks.quarantine_bad_snapshots(spark, path)
    assert usable.count() + rejected.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"missing_video_id", "bad_trending_date"}
    assert rejected.where("reason = 'missing_video_id' AND video_id IS NOT NULL").count() == 0
