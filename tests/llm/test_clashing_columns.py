"""Operators keep a caller's columns whatever their names; rows are made up for the tests."""

from pyspark.sql import functions as F

from trendscope.llm.chat_formatting import locate_turns, marked_turns
from trendscope.llm.language_models import letter_words
from trendscope.llm.quality_rules import apply_quality_rules
from trendscope.llm.queries import CRAWL_RULES_SQL
from trendscope.llm.source_mixing import mix_sources
from trendscope.llm.url_filters import filter_urls

NAMES = ["_hits", "_key", "_best", "stratum", "own", "pool", "_words", "_source", "_passes", "_whole", "_chosen", "row", "of", "n", "entry", "a.b"]


def _with_columns(df):
    return df.select("*", *[F.lit(f"own {n}").alias(n) for n in NAMES], F.create_map(F.lit(1), F.lit(2)).alias("map"))


def _kept(rows):
    assert all(r[n] == f"own {n}" for r in rows for n in NAMES) and all(r["map"] == {1: 2} for r in rows)


def test_extra_columns_come_back(spark):
    pages = _with_columns(spark.createDataFrame([("x://a.net/",), (None,)], "url string"))
    rows = filter_urls(pages, spark.sql(CRAWL_RULES_SQL)).collect()
    _kept(rows)
    assert {r.verdict for r in rows} == {"allow", "block"}
    docs = _with_columns(spark.createDataFrame([(i, "a b " * 40, "en", "s") for i in range(9)], "doc_id int, text string, lang string, source string"))
    _kept(mix_sources(docs).collect())
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    judged = apply_quality_rules(docs, labels)
    _kept(judged.collect())
    assert judged.count() == 9


def test_a_mix_is_filled_with_the_smallest_documents(spark):
    # One source of 46 words to fill half: the large documents leave gaps that one-word documents close.
    sizes = [9, 9, 7, 7, 1, 1, 1, 1, 1, 1, 1, 1, 1, 5]
    docs = spark.createDataFrame([(i, "w " * n, "s") for i, n in enumerate(sizes)], "doc_id int, text string, source string")
    rows = mix_sources(docs).collect()
    assert sum(r.taken for r in rows) == int(1.5 * sum(sizes)) == int(rows[0].target)


def test_numerals_are_no_letters():
    assert letter_words("10 ² ½ ① Ⅳ 一") == ["一"]
    assert letter_words("x² ½été_a") == ["x", "été", "a"]


def test_a_note_withdrawn_later_rewrites_history():
    turns = [("user", str(i)) for i in range(8)]

    def noted(turns):
        return ("Five turns.\n" if len(turns) == 5 else "") + marked_turns(turns)

    assert locate_turns(turns, noted)[1] is None and locate_turns(turns[:4], noted)[1] is not None
