"""Grouping operators on made-up rows, including one group far larger than the rest."""

from pyspark.sql import functions as F

from trendscope.operators.grouping import asc, desc, first_row_per_group, positions_within_group, rows_at_group_max


def test_positions_spread_a_hot_group(spark):
    # Made-up rows: group "hot" holds most rows, with repeated values and NULLs.
    hot = spark.range(20_000).select(F.lit("hot").alias("g"), (F.col("id") % 997).alias("v"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 3).alias("w"))
    cold = spark.range(50).select((F.col("id") % 7).cast("string").alias("g"), F.col("id").alias("v"), F.lit(1).cast("long").alias("w"))
    df = hot.unionByName(cold).repartition(8)
    got = positions_within_group(df, ["g"], [desc("v"), asc("w")])
    checks = got.groupBy("g").agg(F.count("*").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"), F.count_distinct("position").alias("d"))
    for r in checks.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    ordered = [tuple(x) for x in got.where("g = 'hot'").orderBy("position").select("v", "w").collect()]
    expected = sorted(ordered, key=lambda t: (-t[0], t[1] is None, t[1] if t[1] is not None else 0))
    assert ordered == expected


def test_first_row_and_group_max(spark):
    # Made-up rows with ties and NULLs.
    df = spark.createDataFrame(
        [("a", 1, None, "x"), ("a", 3, 5, "y"), ("a", 3, 7, None), ("a", 3, 7, "b"), ("b", None, 1, "z")],
        "g string, d int, v int, t string",
    )
    first = {r.g: (r.d, r.v, r.t) for r in first_row_per_group(df, ["g"], [desc("d"), desc("v"), asc("t")], ["d", "v", "t"]).collect()}
    assert first == {"a": (3, 7, "b"), "b": (None, 1, "z")}
    at_max = sorted((r.g, r.v) for r in rows_at_group_max(df, ["g"], "d").collect())
    assert at_max == [("a", 5), ("a", 7), ("a", 7)]
