"""Collocations against brute force, on texts made up for the tests."""

import collections
import random
import re

import pytest

from trendscope.llm import collocations as module
from trendscope.llm.collocations import collocations


def _expected(rows, least, longest):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.sub("[A-Z]", lambda m: m[0].lower(), piece)
            words = re.findall("[^ \t]+", words)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for longer, a in found.items():
            parts = {longer[i:j] for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)} - {longer}
            inside |= {p for p in parts if a >= f[p]}
        scored = []
        for p, a in found.items():
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            if p not in inside:
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most_bits", [1 << 28, 64])
def test_collocations_equal_brute_force(spark, monkeypatch, most_bits):
    # With a bitmap of 64 bits nearly everything counts as frequent at first; the counts still decide.
    monkeypatch.setattr(module, "MOST_BITS", most_bits)
    rng = random.Random(6)
    common = ["the", "of", "New", "york", "A", "a", "é", "😀", "(x)", "nul\0", "\x01"]
    rare = [f"r{i}" for i in range(500)]
    fixed = [["new", "York", "city"], ["as", "well", "as", "the", "a"], ["a", "a", "a", "a"], ["once only", "é"]]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 60)):
            words += rng.choice([[rng.choice(common)], [rng.choice(rare)], rng.choice(fixed)])
        rows.append((["en", None, "und", "", "a b"][i % 5], "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for w in words)))
    rows += [("en", None), ("en", ""), ("en", " ., "), ("de", "ein Wort"), ("en", "a " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, COUNT int").repartition(7)
    got = sorted(tuple(r) for r in collocations(docs, least=8, longest=5).collect())
    assert got == _expected(rows, 8, 5)
    top = sorted(tuple(r) for r in collocations(docs, least=8, longest=5, top=3).collect())
    assert top == [r for r in got if r[1] <= 3]


def test_an_empty_table_has_none(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
