"""The similarity join against brute force, on texts and sets made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from trendscope.llm import similarity_join
from trendscope.llm.similarity_join import partition_signatures, similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = np.random.default_rng(4)
    for _ in range(400):
        common = int(rng.integers(1, 400))
        total = 100 * common // percent  # the largest union that is still similar enough
        values = rng.integers(0, 1 << 63, total, dtype=np.uint64)
        cut = common + int(rng.integers(0, total - common + 1))
        left, right = np.unique(values[:cut]), np.unique(np.concatenate([values[:common], values[cut:]]))
        found, sets = partition_signatures(np.concatenate([left, right]), np.array([0, len(left), len(left) + len(right)]), percent)
        if total > common:
            assert set(found[sets == 0].tolist()) & set(found[sets == 1].tolist())


def _components(texts, width, percent):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, parent, strict=True))}


@pytest.mark.parametrize(("width", "percent", "spread"), [(5, 80, 1 << 16), (2, 60, 1)])
def test_components_equal_brute_force(spark, monkeypatch, width, percent, spread):
    # With few values many signatures agree by chance; the later comparisons still decide.
    monkeypatch.setattr(similarity_join, "SPREAD", spread)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["été", "A", "a", "nul\0"]
    texts = []
    for size in [3, 5, 6, 9, 14, 30, 60, 120, 400] * 3:
        text = rng.choices(words, k=size)
        texts.append(text)
        for edits in range(1, 8):
            text = list(texts[-1])
            for _ in range(max(1, edits * size // 200)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(text)
    phrase = rng.choices(words, k=12)
    texts += [[*phrase, *rng.choices(words, k=20)] for _ in range(40)]
    texts = [rng.choice([" ", "\n"]).join(t) for t in texts]
    texts += [*texts[:9], None, "", " \n", "one", "ONE", "two words", "a " * 2000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, KEY int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, width, percent).collect()}
    assert got == _components(texts, width, percent)


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), ("5", "a b c"), ("5", "x y"), ("3", "a b c")], "doc_id string, text string")
    rows = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar_texts(docs).collect())
    assert rows == [("3", 1, "3"), ("5", 1, "3"), ("5", 1, "5"), ("None", 1, None)]
    assert similar_texts(docs.limit(0)).count() == 0
