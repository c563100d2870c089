"""Graph queries against brute-force computations on the smallest tables."""

import collections
import itertools

import numpy as np
import pytest

from tests.compare import duck
from trendscope.operators.graphs import connected_components, pagerank
from trendscope.plans import graphs


def _power_iteration(nodes, weights, damping=0.85, tol=1e-14):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[a], index[b]] += w
        m[index[b], index[a]] += w
    out = m.sum(axis=1)
    dangling = out == 0
    share = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    while True:
        nxt = (1 - damping) / n + damping * (r @ share + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < tol:
            return dict(zip(nodes, nxt))
        r = nxt


def test_pagerank_matches_power_iteration(spark, sf0001):
    rows = duck(sf0001).sql(graphs.VIDEO_TAG_SETS_SQL).fetchall()
    sets = collections.defaultdict(set)
    for dataset, video, tag in rows:
        sets[(dataset, video)].add(tag)
    expected = {}
    for dataset in {d for d, _ in sets}:
        weights = collections.Counter()
        nodes = set()
        for (d, _), tags in sets.items():
            if d != dataset:
                continue
            nodes |= tags
            for a, b in itertools.combinations(sorted(tags), 2):
                weights[(a, b)] += 1
        for tag, score in _power_iteration(sorted(nodes), weights).items():
            expected[(dataset, tag)] = score
    got = {(r.dataset, r.tag): r.rank_score for r in graphs.tag_graph_pagerank(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    worst = max(abs(got[k] - expected[k]) for k in expected)
    assert worst < 1e-8
    for dataset in {d for d, _ in expected}:
        assert sum(v for (d, _), v in got.items() if d == dataset) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_handles_isolated_nodes(spark):
    # A made-up graph: a triangle, one pendant edge and one isolated node.
    nodes = spark.createDataFrame([("d", n) for n in "abcdef"], "dataset string, node string")
    edges = spark.createDataFrame(
        [("d", "a", "b", 1.0), ("d", "b", "c", 2.0), ("d", "a", "c", 1.0), ("d", "d", "e", 3.0)],
        "dataset string, src string, dst string, weight double",
    )
    got = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    expected = _power_iteration(list("abcdef"), {("a", "b"): 1.0, ("b", "c"): 2.0, ("a", "c"): 1.0, ("d", "e"): 3.0})
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_connected_components_on_a_chain(spark):
    # A made-up chain longer than one propagation round, plus a separate pair.
    nodes = spark.createDataFrame([("d", n) for n in ["e", "d", "c", "b", "a", "y", "z", "q"]], "dataset string, node string")
    edges = spark.createDataFrame(
        [("d", "e", "d"), ("d", "d", "c"), ("d", "c", "b"), ("d", "b", "a"), ("d", "z", "y")],
        "dataset string, src string, dst string",
    )
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "y": "y", "z": "y", "q": "q"}


def test_clique_pagerank_equals_edge_pagerank(spark):
    from trendscope.operators.graphs import clique_pagerank

    # Made-up groups: overlapping cliques, a single-member group and a second dataset.
    groups = {("d", "g1"): "abc", ("d", "g2"): "bcd", ("d", "g3"): "e", ("d", "g4"): "ab", ("x", "h1"): "pq"}
    members = spark.createDataFrame(
        [(ds, g, n) for (ds, g), nodes in groups.items() for n in nodes], "dataset string, group string, node string"
    )
    for dataset in ["d", "x"]:
        weights = collections.Counter()
        nodes = set()
        for (ds, _), ns in groups.items():
            if ds == dataset:
                nodes |= set(ns)
                for a, b in itertools.combinations(sorted(ns), 2):
                    weights[(a, b)] += 1
        expected = _power_iteration(sorted(nodes), weights)
        got = {r.node: r.rank for r in clique_pagerank(members).where(f"dataset = '{dataset}'").collect()}
        for k, v in expected.items():
            assert got[k] == pytest.approx(v, abs=1e-9)


def test_placeholder_id_counts_as_one_video_of_a_pair(spark):
    """Made-up rows: unrelated videos without an id share a placeholder."""
    from tests.test_edge_cases import snaps
    from trendscope.operators.cooccurrence import tag_cooccurrence_pairs

    tags = [("a", "x|y"), ("b", "y|z"), ("c", "y|z"), ("#NAME?", "x|w"), ("#NAME?", "y|w"), ("#NAME?", "z")]
    rows = [("USvideos", v, "20.18.09", "t", "c", 1, t, 1, 1, 1) for v, t in tags] + [
        ("JPvideos", "#NAME?", "20.18.09", "t", "c", 1, "x|y", 1, 1, 1)
    ]
    got = {(r.dataset, r.tag_a, r.tag_b, r.videos) for r in tag_cooccurrence_pairs(snaps(spark, rows)).collect()}
    assert got == {("USvideos", "x", "y", 2), ("USvideos", "y", "z", 3)}


def test_pagerank_rounds_send_numbers_instead_of_names(spark, monkeypatch):
    from trendscope.operators import graphs

    written, write = {}, graphs._RoundTables.write

    def spy(self, df, name):
        written[name] = [f.dataType.simpleString() for f in df.schema]
        return write(self, df, name)

    monkeypatch.setattr(graphs._RoundTables, "write", spy)
    members = spark.createDataFrame([("A", "v", "x"), ("A", "v", "y"), ("B", "v", "x")], "dataset string, group string, node string")
    ranks = {(r.dataset, r.node): round(r["rank"], 9) for r in graphs.clique_pagerank(members).collect()}
    assert ranks == {("A", "x"): 0.5, ("A", "y"): 0.5, ("B", "x"): 1.0}
    assert written["members"] == ["bigint", "bigint"]
