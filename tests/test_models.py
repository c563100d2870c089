"""Learned estimates beat trivial baselines on held-out data."""

import os

import numpy as np
from pyspark.sql import functions as F

from trendscope.operators.cooccurrence import tag_pairs, video_tag_sets
from trendscope.plans import analytics, inputs


def test_trending_days_prediction_beats_a_constant(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = analytics.trending_days_prediction(spark, path)
    train_mean = (
        inputs.snapshots(spark, path).groupBy("dataset", "video_id")
        .agg(F.min("trending_date").alias("f"), F.count_distinct("trending_date").alias("d"))
        .where("f < date'2021-03-01'").agg(F.avg("d")).first()[0]
    )
    m = got.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("model"),
        F.avg(F.abs(F.lit(train_mean) - F.col("actual_days"))).alias("constant"),
    ).first()
    assert got.count() > 0 and m.model < m.constant


def test_tag_embeddings_place_cooccurring_tags_closer(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    emb = {(r.dataset, r.tag): np.array(r.embedding) for r in analytics.tag_embeddings(spark, path).collect()}
    pairs = tag_pairs(video_tag_sets(inputs.snapshots(spark, path)), 2).collect()
    def cos(x, y):
        return float(x @ y / (np.linalg.norm(x) * np.linalg.norm(y) + 1e-12))
    near = [cos(emb[(p.dataset, p.tag_a)], emb[(p.dataset, p.tag_b)]) for p in pairs if (p.dataset, p.tag_a) in emb and (p.dataset, p.tag_b) in emb]
    keys = sorted(emb)
    rng = np.random.default_rng(0)
    far = [cos(emb[keys[i]], emb[keys[j]]) for i, j in rng.integers(0, len(keys), size=(2000, 2)) if i != j]
    assert len(near) > 100 and np.mean(near) > np.mean(far) + 0.2


def test_similar_videos_cluster_across_datasets(spark):
    import datetime as dt

    from trendscope.operators.similar_videos import similar_video_clusters
    from trendscope.sources.schemas import SNAPSHOT_SCHEMA
    from trendscope.sources.snapshots import usable_snapshots

    # Made-up videos: a re-upload of "a" in another dataset with one tag more,
    # an exact copy of "a" under another id, and an unrelated video.
    def row(ds, vid, title, tags):
        return (ds, vid, "21.05.01", title, "ch", 1, None, tags, 10, 1, 1, 0, False, False, False, None, dt.datetime(2021, 1, 5))

    rows = [
        row("USvideos", "a", "Big Cat Rescue Story", 'cats|"rescue"|"animals"|"story"'),
        row("GBvideos", "b", "Big Cat Rescue Story", 'cats|"rescue"|"animals"|"story"|"uk"'),
        row("USvideos", "c", "Big Cat Rescue Story", 'cats|"rescue"|"animals"|"story"'),
        row("USvideos", "d", "Quarterly Earnings Call", 'finance|"stocks"'),
        row("USvideos", "e", None, "[none]"),
        row("USvideos", "f", None, None),
    ]
    df = usable_snapshots(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    got = {(r.dataset, r.video_id): (r.cluster, r.cluster_size) for r in similar_video_clusters(df).collect()}
    assert got[("USvideos", "a")] == got[("GBvideos", "b")] == got[("USvideos", "c")] == ("GBvideos/b", 3)
    assert all(got[("USvideos", v)] == (f"USvideos/{v}", 1) for v in "def")


def test_every_tag_has_a_vector_and_every_similar_pair_a_cluster(spark):
    import datetime as dt

    from trendscope.operators.models import tag_embeddings
    from trendscope.operators.similar_videos import similar_video_clusters
    from trendscope.sources.schemas import SNAPSHOT_SCHEMA
    from trendscope.sources.snapshots import usable_snapshots

    # Made-up pairs of videos that share six of ten title words, and videos with a single tag that no other has.
    rows = []
    for i in range(1000):
        for side in "ab":
            title = " ".join([f"p{i}w{k}" for k in range(6)] + [f"p{i}{side}{k}" for k in range(2)])
            rows.append(("USvideos", f"{i}{side}", "21.05.01", title, "ch", 1, None, None, 10, 1, 1, 0, False, False, False, None, dt.datetime(2021, 1, 5)))
    pairs = usable_snapshots(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    got = {r.video_id: (r.cluster, r.cluster_size) for r in similar_video_clusters(pairs).collect()}
    assert got == {f"{i}{side}": (f"USvideos/{i}a", 2) for i in range(1000) for side in "ab"}
    tagged = pairs.limit(20).withColumn("tags", F.concat(F.lit("tag "), "video_id"))
    assert tag_embeddings(tagged).count() == 20


def test_similar_sets_equal_brute_force(spark):
    import itertools
    import random

    from trendscope.operators.similar_videos import similar_set_links

    rng = random.Random(2)
    sets = {}
    for i in range(150):
        base = set(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 9)))
        sets[f"n{i:03}"] = base if i % 3 else set(rng.choice(list(sets.values()) or [base])) | {rng.choice("xyz")}
    rows = spark.createDataFrame([(n, sorted(t)) for n, t in sets.items()], "node string, tokens array<string>")
    for percent in (40, 50, 60, 75):
        expected = {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
        assert {tuple(r) for r in similar_set_links(rows, percent).collect()} == expected


def test_sets_that_share_one_token_do_not_meet(spark):
    from trendscope.operators.similar_videos import rare_token_pairs

    sets = [(f"n{i}", ["tag", *(f"{i}-{j}" for j in range(i % 5 + 1))]) for i in range(300)]
    looked_up = rare_token_pairs(spark.createDataFrame(sets, "node string, tokens array<string>"), 60)
    assert looked_up.groupBy("two").count().where("count > 1").count() == 0
    assert looked_up.select("node").distinct().count() == 300
