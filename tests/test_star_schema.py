"""The star schema's unknown members and reference checks, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import snaps
from trendscope.plans.star_schema import DIMENSION_KEYS, check_references, write_star_schema

CATEGORIES = [("US", "1", "Film"), ("US", "01", "Old"), ("US", "2", None), ("US", None, "Lost"), ("BR", "1", "Filme")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        ("USvideos", "a", "20.18.09", "A", "unknown", 1, None, 10, 1, 1),
        ("USvideos", "a", "20.21.09", "B", None, None, None, 4, 1, 1),
        ("USvideos", "a", "20.22.09", "B", "", 99, None, None, 1, 1),
        ("USvideos", "a", "20.22.09", "B", "", 99, None, None, 1, 1),
        ("007videos", "a", "20.18.09", None, "c", 1, None, 7, 1, 1),
    ]
    categories = spark.createDataFrame(CATEGORIES, "region string, category_id string, category_name string")
    return write_star_schema(snaps(spark, rows), categories, str(tmp_path_factory.mktemp("star") / "build"))


def test_facts_follow_the_dates_of_a_video(tables):
    facts = tables["facts"].where("dataset = 'USvideos'").orderBy("trending_date").collect()
    assert [(r.chart_day, r.views, r.views_gained) for r in facts] == [(1, 10, None), (2, 4, -6), (3, None, None)]
    assert [r.channel_key for r in facts] == ["=unknown", "unknown", "="]
    assert [r.category_key for r in facts] == ["US:1", "unknown", "US:99"]


def test_dimensions_have_one_row_per_member(tables):
    channels = {r.channel_key: r.channel_title for r in tables["channels"].collect()}
    assert channels == {"=unknown": "unknown", "=": "", "=c": "c", "unknown": None}
    categories = {r.category_key: r.category_name for r in tables["categories"].collect()}
    assert categories == {
        "US:1": "Film", "US:01": "Old", "US:2": None, "BR:1": "Filme", "US:99": None, "00:1": None, "unknown": None
    }
    assert tables["dates"].count() == 5
    assert {(r.dataset, r.title, r.chart_days) for r in tables["videos"].collect()} == {("USvideos", "B", 3), ("007videos", None, 1)}


def test_missing_and_repeated_members_are_refused(tables):
    for name, keys in DIMENSION_KEYS.items():
        members = tables[name]
        with pytest.raises(ValueError, match=name):
            check_references(tables["facts"], members.unionByName(members), keys, name)
        with pytest.raises(ValueError, match=name):
            check_references(tables["facts"], members.where(F.lit(False)), keys, name)


def test_no_snapshots_give_empty_facts(spark, tmp_path):
    categories = spark.createDataFrame(CATEGORIES, "region string, category_id string, category_name string")
    tables = write_star_schema(snaps(spark, []), categories, str(tmp_path / "build"))
    assert tables["facts"].count() == 0 and tables["dates"].count() == 0
    assert [r.channel_key for r in tables["channels"].collect()] == ["unknown"]
