"""Loading a folder of CSV files: what a second run, a changed file and a dead run do."""

import datetime as dt
import os

import pytest

from trendscope.plans import folder_ingest
from trendscope.plans.folder_ingest import ingest_files, loaded_snapshots, quarantined_records, snapshot_folder_ingest
from trendscope.plans.ingest import csv_file_inventory, snapshot_csv_scan

HEADER = "video_id,trending_date,title,channel_title,category_id,tags,views,likes,dislikes,description\n"


def _files(spark, **contents):
    rows = [(n.replace("_", "."), dt.datetime(2021, 1, day), text) for n, (day, text) in contents.items()]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, content string")


def _row(video, date="21.05.01"):
    return f"{video},{date},t,ch,1,x,5,1,1,\n"


def _state(spark, table):
    good = sorted((r.dataset, r.video_id) for r in loaded_snapshots(spark, table).collect())
    return good, sorted((r.file_name, r.reason) for r in quarantined_records(spark, table).collect())


def test_second_runs_and_changed_files(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "tables")
    first = dict(US_csv=(1, HEADER + _row("a") + _row("a") + _row("", "junk") + _row("b", "21.13.13")), FR_csv=(1, HEADER + _row("c")),
                 DE_csv=(1, "title\nx\n"), empty_csv=(1, HEADER), notes_txt=(1, "x"))
    ledger = {r.file_name: tuple(r)[2:] for r in ingest_files(_files(spark, **first), table).collect()}
    lacking = "video_id,trending_date,channel_title,category_id,tags,views,likes,dislikes,description"
    assert ledger == {
        "US.csv": ("loaded", "", 4, 2, 2), "FR.csv": ("loaded", "", 1, 1, 0), "empty.csv": ("loaded", "", 0, 0, 0),
        "DE.csv": ("rejected", lacking, None, None, None), "notes.txt": ("ignored", None, None, None, None),
    }
    before = ([("FR", "c"), ("US", "a"), ("US", "a")], [("US.csv", "bad_trending_date"), ("US.csv", "missing_video_id")])
    assert _state(spark, table) == before

    def snapshot():
        return sorted(os.path.join(d, f) for d, _, names in os.walk(table) for f in names)

    files = snapshot()
    assert {r.file_name: tuple(r)[2:] for r in ingest_files(_files(spark, **first), table).collect()} == ledger
    assert snapshot() == files

    changed = _files(spark, **(first | {"US_csv": (2, HEADER + _row("d"))}))

    def dies(*args):
        raise RuntimeError("stopped before the ledger")

    with monkeypatch.context() as patch:
        patch.setattr(folder_ingest, "replace_partitions", dies)
        with pytest.raises(RuntimeError):
            ingest_files(changed, table)
    assert _state(spark, table) == before
    ingest_files(changed, table)
    assert _state(spark, table) == ([("FR", "c"), ("US", "d")], [])
    ingest_files(changed.where("file_name <> 'FR.csv'"), table)
    assert _state(spark, table) == ([("US", "d")], [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_ledger_agrees_with_the_scan(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ledger = {r.file_name: r for r in snapshot_folder_ingest(spark, path).collect()}
    usable = snapshot_csv_scan(spark, path).where("video_id is not null and trending_date is not null").count()
    assert sum(r.loaded or 0 for r in ledger.values()) == usable
    for r in csv_file_inventory(spark, path).collect():
        found = ledger[r.file_name]
        assert found.status == ("ignored" if not r.is_snapshot_csv else "rejected" if r.missing else "loaded")
        if found.status == "loaded":
            assert found.records == r.records == found.loaded + found.quarantined
