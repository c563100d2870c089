"""Document operators against brute force, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from trendscope.llm import repeated_passages, source_mixing
from trendscope.llm.language_models import identify_languages, train
from trendscope.llm.near_duplicates import near_duplicates
from trendscope.llm.quality_rules import apply_quality_rules, at_most, measure_texts
from trendscope.llm.repeated_passages import remove_repeated_passages
from trendscope.llm.source_mixing import mix_sources, mixed_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, N_WORDS string, unit int"


def _docs(spark, texts, ids=None):
    """Rows with two columns whose names clash with results and helper columns."""
    ids = ids or range(len(texts))
    rows = [(i, t, "xy"[len(t or "") % 2], f"s{(i or 0) % 4}" if (i or 0) % 5 else None, "own", 7) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(seed=3):
    """Random texts with exact copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["été", "😀", "A", "a", "nul\0"]
    base = [[rng.choice(words) for _ in range(rng.randint(20, 90))] for _ in range(25)]
    edited = []
    for text in base[:12]:
        for k in (1, 3, 6):
            copy = list(text)
            for _ in range(k):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            edited.append(copy)
    passage = base[20][:15]
    shared = [[*t[:5], *passage, *t[5:]] for t in base[13:18]]
    texts = [rng.choice([" ", "\n", "\t "]).join(t) for t in [*base, *edited, *shared, *base[:4]]]
    return [*texts, None, "", " \n\t", "one", "ONE", "two words", "Two Words", "a " * 3000, "x" * 50_000]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    texts = _texts()
    rows = near_duplicates(_docs(spark, texts), width=width).collect()
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert got == {i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_a_hub_in_chunks(spark, monkeypatch):
    # Copies that resemble the original but not each other, with chunks far smaller than the group.
    from trendscope.llm import near_duplicates as module

    monkeypatch.setattr(module, "CHUNK", 7)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words)] + [" ".join("new" if i % 40 == k else w for i, w in enumerate(words)) + f" end{k}" for k in range(40)]
    assert {r.component_id for r in near_duplicates(_docs(spark, texts), width=2).collect()} == {0}


def test_null_and_repeated_ids_are_kept(spark):
    rows = near_duplicates(_docs(spark, ["a b c", "a b c", "a b c", "a b c"], [None, 5, 5, 3])).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in rows) == [
        ("3", 3, True),
        ("5", 3, False),
        ("5", 3, False),
        ("None", None, True),
    ]


@pytest.mark.parametrize("most", [1 << 16, 3, 0])
def test_passage_removal_equals_brute_force(spark, monkeypatch, most):
    # With small subtrees, prefixes are lengthened to whole windows.
    monkeypatch.setattr(repeated_passages, "SUBTREE_STRETCHES", most)
    texts, window = _texts(), 10
    docs = [WORD.findall(t or "") for t in texts]
    count = collections.Counter(tuple(w[i : i + window]) for w in docs for i in range(len(w) - window + 1))
    expected = {}
    for i, words in enumerate(docs):
        removed = set()
        for k in range(len(words) - window + 1):
            if count[tuple(words[k : k + window])] > 1:
                removed.update(range(k, k + window))
        expected[i] = (len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed))
    result = remove_repeated_passages(_docs(spark, texts), window=window)
    assert result.columns == ["doc_id", "text", "lang", "source", "unit", "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in result.collect()} == expected


def test_windows_with_equal_hashes_but_other_words_stay(monkeypatch):
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2, 4000)
    at = np.arange(3900)
    windows = [tuple(words[i : i + 9]) for i in at]
    for hashes in (repeated_passages.sliding_hashes, lambda words, width: words[: len(words) - width + 1] % np.uint64(2)):
        monkeypatch.setattr(repeated_passages, "sliding_hashes", hashes)
        number = repeated_passages.equal_runs(words, at, 9)
        assert len(set(zip(windows, number.tolist(), strict=True))) == len(set(windows)) == len(set(number.tolist()))


@pytest.mark.parametrize("most", [1 << 16, 0])
def test_one_copy_of_a_passage_can_stay(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "SUBTREE_STRETCHES", most)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"a{i} b{i} {passage} c{i}" for i in range(5)] + [f"{passage} and {passage}"]
    kept = [r.kept_text for r in remove_repeated_passages(_docs(spark, texts), window=10, keep_first=True).collect()]
    assert sum(k.count(passage) for k in kept) == 1 and sum(k.count("p15") for k in kept) == 1
    assert all(f"a{i} b{i}" in " ".join(kept) for i in range(5))


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHARD_WORDS", 500)
    docs = _docs(spark, _texts()[:-2])
    rows = mix_sources(docs, block_docs=4).collect()
    sizes = collections.Counter()
    taken = collections.Counter()
    for r in rows:
        assert r.size == len(WORD.findall(r.text or "")) and r.taken == r.size * len(r.shards) and len(r.shards) <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), itertools.cycle((5, 2, 1))))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    levels = [targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-6]
    assert max(levels) == pytest.approx(min(levels))
    # Blocks of four documents leave a gap smaller than a document.
    assert all(0 <= targets[s] - taken[s] < max(r.size for r in rows) for s in sizes)
    again = mix_sources(docs.repartition(5), block_docs=4)
    assert {r.doc_id: r.shards for r in again.collect()} == {r.doc_id: r.shards for r in rows}
    assert mixed_documents(again, ["doc_id", "text"]).count() == sum(len(r.shards) for r in rows)


def test_measures_equal_brute_force(spark):
    texts = [*_texts(), "a b c a b c", "a b c d a b c d a b", "x\nx\n\n \nx y\nx y", "#1 $$ <a>|\u00a0%", "a a a a"]
    for r in measure_texts(_docs(spark, texts)).collect():
        words = WORD.findall(r.text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        many = {run for run, n in collections.Counter(runs).items() if n > 1}
        covered = {k for i, run in enumerate(runs) if run in many for k in (i, i + 1, i + 2)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert (r.word_chars, r.n_dup_lines) == (sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>")


def test_cutoffs_need_enough_labels_and_spare_good_documents(spark):
    from math import comb

    from pyspark.sql import functions as F

    exact = sum(comb(300, i) * 0.02**i * 0.98 ** (300 - i) for i in range(3))
    assert spark.range(1).select(at_most(F.lit(2), F.lit(300), 0.02)).first()[0] == pytest.approx(exact)
    clean = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(600)]
    junk = [" ".join(f"#{i}x{k}$" for k in range(60)) for i in range(5)]
    docs = _docs(spark, [*clean, *junk, "few words", None]).withColumn("lang", F.lit("en"))
    labels = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    kept = {r.doc_id for r in apply_quality_rules(docs, labels).where("kept").collect()}
    assert kept == set(range(600))
    # Fifty labels cannot prove so small a risk: only the base rules apply.
    kept = {r.doc_id for r in apply_quality_rules(docs, labels.limit(50)).where("kept").collect()}
    assert kept == set(range(605))


def test_strata_with_few_labels_use_the_cutoffs_of_all(spark):
    from pyspark.sql import functions as F

    # Per language: clean texts labelled good, texts of symbols labelled good, and unlabelled junk.
    sizes = {"en": (400, 0, 3), "fr": (260, 0, 3), "es": (30, 0, 3), "new": (0, 0, 3), None: (0, 0, 3), "signs": (0, 3, 3)}
    rows, good, junk = [], [], {}
    for lang, (clean, odd, bad) in sizes.items():
        for k in range(clean + odd + bad):
            mark = "" if k < clean else "#$"
            rows.append((len(rows), " ".join(f"{mark}{lang}{k}x{i}" for i in range(60)), lang))
            (good if k < clean + odd else junk.setdefault(lang, [])).append(len(rows) - 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in good], "doc_id bigint, quality int")
    got = apply_quality_rules(docs, labels)
    assert got.columns == ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    # Where good texts are full of symbols, the cutoff of the other languages is not used.
    assert sorted(r.doc_id for r in got.where("kept").collect()) == sorted(good + junk["signs"])
    assert got.where(F.col("lang").isNull()).count() == 3


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"x": ["the", "ing", "and", "er"], "y": ["ung", "sch", "ein", "ä"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(60))

    rows = [(i, text("xy"[i % 2]), "xy"[i % 2]) for i in range(200)]
    models = train(spark.createDataFrame([*rows, (900, None, "x"), (901, "no label", None)], "doc_id bigint, text string, lang string"))
    new = [(text("x"), "x"), (text("y"), "y"), (None, "und"), ("", "und"), ("12 34 !", "und"), ("жж " * 50, None)]
    docs = spark.createDataFrame([(i, t, "own") for i, (t, _) in enumerate(new)], "doc_id bigint, text string, Score string")
    got = identify_languages(docs, models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:5]] == [lang for _, lang in new[:5]]
    assert [r.accepted for r in got] == [True, True, False, False, False, False]
    assert all(0 <= r.score <= 1 for r in got)
    empty = train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


def _syllable_texts(seed):
    """A function that makes up texts in one of three languages."""
    rng = random.Random(seed)
    syllables = {"x": ["the", "ing", "and", "er"], "y": ["ung", "sch", "ein", "ä"], "z": ["gni", "eht", "dna", "uhc"]}
    return lambda lang, words=60: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.mark.parametrize("common", [100, 3])
def test_texts_of_a_language_with_three_labels_are_accepted(spark, common):
    text = _syllable_texts(2)
    labelled = [(i, text(lang), lang) for i, lang in enumerate("x" * common + "y" * common + "z" * 3)]
    models = train(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    docs = spark.createDataFrame([(text(lang), lang) for lang in "xyz" * 20] + [("жж " * 50, None)], "text string, lang string")
    got = identify_languages(docs, models).collect()
    assert all(r.accepted and r.lang_pred == r.lang for r in got if r.lang)
    # With languages of the same letters to compare with, a text in unknown letters is still unlike all of them.
    assert common == 3 or not any(r.accepted for r in got if not r.lang)


def test_a_language_of_only_long_texts_is_learned(spark):
    text = _syllable_texts(4)
    labelled = [(i, text(lang, 6000 if lang == "z" else 60), lang) for i, lang in enumerate("xyz" * 10)]
    assert min(len(t) for _, t, lang in labelled if lang == "z") > 20_000
    models = train(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    docs = spark.createDataFrame([(text(lang, 200), lang) for lang in "xyz" * 10], "text string, lang string")
    assert all(r.accepted and r.lang_pred == r.lang for r in identify_languages(docs, models).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert mix_sources(docs).count() == 0
    assert apply_quality_rules(docs, spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0


def test_passage_digest_is_of_the_kept_text(spark):
    # Hashing a kept text in Spark equals hashing it here.
    from pyspark.sql import functions as F

    row = remove_repeated_passages(_docs(spark, ["été 😀\n a"])).select(F.sha2("kept_text", 256)).first()
    assert row[0] == hashlib.sha256("été 😀 a".encode()).hexdigest()
