"""CSV scanning and the file inventory, checked against an independent pandas parse."""

import io
import os

import pandas as pd
import pytest

from trendscope.plans import ingest
from trendscope.sources.schemas import REPORT_COLUMNS

NUMERIC = {"category_id", "views", "likes", "dislikes"}


def _expected(files):
    rows = []
    for name, content in files:
        if not name.endswith(".csv"):
            continue
        text = content[1:] if content.startswith("\ufeff") else content
        frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
        if any(c not in frame.columns for c in REPORT_COLUMNS):
            continue
        for rec in frame[REPORT_COLUMNS].itertuples(index=False):
            values = []
            for col, v in zip(REPORT_COLUMNS, rec):
                if v == "":
                    values.append(None)
                elif col in NUMERIC:
                    values.append(int(v) if v.lstrip("+-").isdigit() else None)
                else:
                    values.append(v)
            rows.append((name[: -len(".csv")], *values))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_pandas(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    files = [(r.file_name, r.content) for r in spark.read.parquet(os.path.join(path, "snapshot_csv_files.parquet")).collect()]
    got = ingest.snapshot_csv_scan(spark, path).collect()
    want = _expected(files)
    assert len(got) == len(want)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    got_rows = sorted(((r.dataset, r.video_id, r.title, r.channel_title, r.category_id, r.tags, r.views, r.likes, r.dislikes, r.description) for r in got), key=key)
    want_rows = sorted(((w[0], w[1], w[3], w[4], w[5], w[6], w[7], w[8], w[9], w[10]) for w in want), key=key)
    assert got_rows == want_rows


def test_inventory(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    files = {r.file_name: r.content for r in spark.read.parquet(os.path.join(path, "snapshot_csv_files.parquet")).collect()}
    got = {r.file_name: r for r in ingest.csv_file_inventory(spark, path).collect()}
    assert got.keys() == files.keys()
    for name, content in files.items():
        row = got[name]
        if not name.endswith(".csv"):
            assert (row.is_snapshot_csv, row.dataset, row.header, row.missing, row.records) == (False, None, None, None, None)
            continue
        text = content[1:] if content.startswith("\ufeff") else content
        frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
        assert row.is_snapshot_csv and row.dataset == name[:-4]
        assert row.header == list(frame.columns)
        assert row.missing == [c for c in REPORT_COLUMNS if c not in frame.columns]
        assert row.records == len(frame)
