"""Column names that hold next to whatever columns a caller's table has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the columns that an operator's own results replace, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def packed(df: DataFrame, *read: Column | str) -> DataFrame:
    """All columns as one struct ``row``, beside the values that an operator reads.

    Whatever names the operator then gives its own columns, none is the
    caller's; ``select("row.*", ...)`` brings those back.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *read)
