"""Generic grouping operators: top-k, first row, rows at the maximum, positions.

Orderings are lists of ``(column, descending, nulls_last)`` so the same rule
can drive a window, a struct-min aggregate or a reference query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Ordering = Sequence[tuple[str, bool, bool]]


def asc(name: str, nulls_last: bool = True) -> tuple[str, bool, bool]:
    return (name, False, nulls_last)


def desc(name: str, nulls_last: bool = True) -> tuple[str, bool, bool]:
    return (name, True, nulls_last)


def sort_columns(ordering: Ordering) -> list[Column]:
    """Sort expressions for a window or ``orderBy``."""
    out = []
    for name, descending, nulls_last in ordering:
        c = F.col(name)
        if descending:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], ordering: Ordering, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``ordering``, numbered 1..k.

    Spark plans the filter on ``row_number`` as a partial WindowGroupLimit
    before the shuffle, so each group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*sort_columns(ordering))
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def _min_key(df: DataFrame, name: str, descending: bool, nulls_last: bool) -> list[Column]:
    c = F.col(name)
    flag = c.isNull() if nulls_last else c.isNotNull()
    if not descending:
        return [flag, c]
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        value = -F.datediff(c, F.lit("1970-01-01").cast("date"))
    elif isinstance(dtype, T.TimestampType):
        value = -F.unix_micros(c)
    elif isinstance(dtype, T.NumericType):
        value = -c
    else:
        raise TypeError(f"descending order on {name} ({dtype}) is not supported in first_row_per_group")
    return [flag, value]


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], ordering: Ordering, value_cols: Sequence[str]
) -> DataFrame:
    """One row per group: the values of its first row under ``ordering``.

    Written as a ``min`` over a struct whose leading fields encode the
    ordering, so it is an aggregate with a map-side partial step: a hot key
    never has to be gathered into one task, unlike a ``row_number`` window.
    """
    keys = []
    for name, descending, nulls_last in ordering:
        keys.extend(_min_key(df, name, descending, nulls_last))
    fields = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    payload = F.struct(*[F.col(c) for c in value_cols]).alias("_row")
    best = df.groupBy(*group_cols).agg(F.min(F.struct(*fields, payload)).alias("_best"))
    return best.select(*group_cols, *[F.col(f"_best._row.{c}").alias(c) for c in value_cols])


def rows_at_group_max(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Every row whose ``value_col`` equals the maximum of its group; ties and repeats kept.

    An aggregate of the maximum joined back on the group keys *and* the value:
    the join key includes the value, so a hot group spreads over as many
    partitions as it has distinct values, and AQE can split what remains.
    """
    maxima = df.groupBy(*group_cols).agg(F.max(value_col).alias(value_col))
    return df.join(maxima, [*group_cols, value_col], "inner")


def positions_within_group(
    df: DataFrame, group_cols: Sequence[str], ordering: Ordering, position_col: str = "position"
) -> DataFrame:
    """Number the rows of each group 1..n under ``ordering``; identical rows take consecutive numbers.

    A ``row_number`` window would put each group in one task, so a group
    holding a large share of the rows (a placeholder id) would run alone.
    Instead the rows are range-partitioned on (group, ordering), which splits
    a large group over several partitions, and numbered in order inside each
    partition. The numbering is written once with a reliable checkpoint, so
    the sampled range bounds are fixed. A group's offset in a partition is the
    count of its rows in earlier partitions: that table has one row per group
    and partition, and its windows see at most one row per partition.
    """
    from trendscope.sources.workspace import checkpoint_root

    keys = [F.col(c).asc_nulls_first() for c in group_cols] + sort_columns(ordering)
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    pieces = numbered.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first_seq")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0))).drop("_rows")
    return (
        numbered.join(offsets, [*group_cols, "_part"])
        .withColumn(position_col, (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + F.lit(1)).cast("long"))
        .drop("_part", "_seq", "_first_seq", "_offset")
    )


def keep_empty_groups(groups: DataFrame, results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join results onto all groups, so that a group without results is one row of NULLs."""
    return groups.join(results, list(keys), "left")
