"""A star schema for dashboards: daily video facts, and dimensions for videos, channels, categories and dates.

Facts without a channel or category point to that dimension's member
``unknown``. Keys of named members carry a prefix, so a channel that is called
"unknown" stays apart from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscope.functions.dates import month_start, week_start
from trendscope.operators.grouping import first_row_per_group
from trendscope.operators.videos import CAPTURE_ORDER, VIDEO
from trendscope.plans import inputs
from trendscope.sources.workspace import run_folder

UNKNOWN = "unknown"

# The columns by which a fact finds its member in each dimension.
DIMENSION_KEYS = {
    "videos": VIDEO,
    "channels": ["channel_key"],
    "categories": ["category_key"],
    "dates": ["trending_date"],
}

FACT_COLUMNS = [*VIDEO, "trending_date", "channel_title", "category_id", "category_name", "views", "likes", "chart_day", "views_gained"]


def daily_facts(snapshots: DataFrame) -> DataFrame:
    """One row per video and trending date, from the day's latest capture, with the views gained since its previous date.

    The window sees one row per date of a video, so its size is bounded by the
    calendar, however many rows share an id.
    """
    days = first_row_per_group(
        snapshots, [*VIDEO, "trending_date"], CAPTURE_ORDER, ["title", "channel_title", "category_id", "views", "likes"]
    )
    by_date = Window.partitionBy(*VIDEO).orderBy("trending_date")
    category = F.concat(F.substring("dataset", 1, 2), F.lit(":"), F.col("category_id").cast("string"))
    return (
        days.withColumn("chart_day", F.row_number().over(by_date).cast("long"))
        .withColumn("views_gained", F.col("views") - F.lag("views").over(by_date))
        .withColumn("channel_key", F.coalesce(F.concat(F.lit("="), "channel_title"), F.lit(UNKNOWN)))
        .withColumn("category_key", F.coalesce(category, F.lit(UNKNOWN)))
    )


def _with_unknown(members: DataFrame, key: str) -> DataFrame:
    """``members`` and one more with the key ``unknown`` and no other values."""
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
    return members.where(F.col(key) != UNKNOWN).unionByName(unknown, allowMissingColumns=True)


def dimensions(facts: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of ``facts``; ``categories`` is (region, category_id, category_name).

    Categories are those that a region lists and those that its videos use;
    one that no list names has no ``category_name``. Dates run without gaps.
    """
    listed = categories.where(F.col("region").isNotNull() & F.col("category_id").isNotNull()).select(
        F.concat("region", F.lit(":"), "category_id").alias("category_key"), "category_name"
    )
    used = facts.select("category_key").distinct()
    span = facts.agg(F.min("trending_date").alias("a"), F.max("trending_date").alias("b"))
    dates = span.select(F.explode(F.sequence("a", "b")).alias("trending_date"))
    return {
        "videos": facts.groupBy(*VIDEO).agg(
            F.max_by("title", "trending_date").alias("title"),
            F.min("trending_date").alias("first_date"),
            F.max("trending_date").alias("last_date"),
            F.count(F.lit(1)).alias("chart_days"),
        ),
        "channels": _with_unknown(facts.select("channel_key", "channel_title").distinct(), "channel_key"),
        "categories": _with_unknown(used.join(listed, "category_key", "full_outer"), "category_key"),
        "dates": dates.select(
            "trending_date",
            week_start("trending_date").alias("week_start"),
            month_start("trending_date").alias("month_start"),
            F.weekday("trending_date").alias("weekday"),
        ),
    }


def check_references(facts: DataFrame, members: DataFrame, keys: list[str], name: str) -> None:
    """Raise ``ValueError`` unless every fact finds exactly one row of ``members``."""
    found = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"))
    wrong = facts.select(*keys).distinct().join(found, keys, "left").where(F.coalesce("members", F.lit(0)) != 1)
    if examples := wrong.take(3):
        raise ValueError(f"facts without exactly one row in {name}: {examples}")


def write_star_schema(snapshots: DataFrame, categories: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Write ``facts`` and the dimensions to new folders under ``target_dir``, check them, and return them as read back.

    The snapshots are read once; the dimensions come from the written facts.
    Give each build a folder of its own and use it once this has returned.
    """
    spark = snapshots.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{target_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{target_dir}/{name}")

    facts = stored("facts", daily_facts(snapshots))
    tables = {name: stored(name, rows) for name, rows in dimensions(facts, categories).items()}
    for name, keys in DIMENSION_KEYS.items():
        check_references(facts, tables[name], keys, name)
    return {"facts": facts, **tables}


def trending_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in a new folder and return its facts with their category names."""
    target = run_folder(spark, "star_schema")
    tables = write_star_schema(inputs.snapshots(spark, data_dir), inputs.categories(spark, data_dir), target)
    return tables["facts"].join(tables["categories"], "category_key", "left").select(*FACT_COLUMNS)
