"""Snapshot CSV files parsed in Spark, however large a file is.

Files are read as lines in blocks. A line belongs to the record before it when
an odd number of quotes comes first, so each block counts its quotes for itself,
and running sums over the blocks of a file tell in which state every block
begins and how many records precede it. All blocks are then parsed at once.

Quoted fields may hold commas, doubled quotes and line breaks; lines end in LF
or CRLF; a byte-order mark is dropped. Columns are bound by header name, so
column order and extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.csv import QUOTE, csv_fields
from trendscope.functions.dates import parse_trending_date
from trendscope.sources.schemas import REPORT_COLUMNS

CSV_SUFFIX = ".csv"
#: Lines of a block where a file comes as one text.
BLOCK_LINES = 10_000

# Digits only, with an optional sign: anything else (such as "n/a") is NULL.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def is_snapshot_csv(file_name: str = "file_name") -> F.Column:
    """The job reads only names ending exactly in ``.csv`` (case-sensitive)."""
    return F.col(file_name).endswith(CSV_SUFFIX)


def dataset_of(file_name: str = "file_name") -> F.Column:
    """The dataset a file feeds: its name without ``.csv``."""
    return F.expr(f"substring({file_name}, 1, length({file_name}) - {len(CSV_SUFFIX)})")


def _integer(c: str, kind: str) -> F.Column:
    return F.when(F.col(c).rlike(_INTEGER_TEXT), F.col(c).try_cast(kind))


def content_lines(files: DataFrame) -> DataFrame:
    """The lines of files given as ``(file_name, content)``: ``(file_name, block, line, text)``."""
    lines = files.select("file_name", F.posexplode(F.split(F.coalesce("content", F.lit("")), "\n")).alias("line", "text"))
    return lines.select("file_name", F.floor(F.col("line") / BLOCK_LINES).alias("block"), "line", "text")


def _marked_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``open``: whether an odd number of the block's quotes comes before."""
    earlier = Window.partitionBy("file_name", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("text") - F.length(F.replace("text", F.lit(QUOTE)))
    counted = lines.withColumn("quotes", quotes)
    return counted.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).withColumn(
        "blank", F.col("text").isin("", "\r")
    )


def _file_blocks(marked: DataFrame) -> DataFrame:
    """Each block with its file's header, and the state in which it begins.

    ``inside`` tells whether it begins within quotes, ``records`` how many
    records begin in it and ``before`` how many begin earlier, the header
    included.
    """
    blocks = marked.groupBy("file_name", "block").agg(
        (F.sum("quotes") % 2).alias("odd"),
        F.count_if(~F.col("open") & ~F.col("blank")).alias("if_outside"),
        F.count_if(F.col("open") & ~F.col("blank")).alias("if_inside"),
        F.min_by("text", "line").alias("first"),
    )
    file = Window.partitionBy("file_name").orderBy("block")
    earlier = file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1).withColumn(
        "records", F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    )
    title = F.regexp_replace(F.first("first").over(file), "\\A\ufeff|\r\\z", "")
    header = F.when(title == "", F.array().cast("array<string>")).otherwise(csv_fields(title))
    required = F.array(*map(F.lit, REPORT_COLUMNS))
    return blocks.select(
        "file_name",
        "block",
        "inside",
        "records",
        F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"),
        header.alias("header"),
        F.filter(required, lambda c: ~F.array_contains(header, c)).alias("missing"),
    )


def _records(lines: DataFrame) -> DataFrame:
    """The records of files with all required columns, in fields: ``(file_name, record, places, fields)``.

    ``places`` holds the position of each required column, and ``record`` counts
    from 1 after the header.
    """
    marked = _marked_lines(lines)
    places = F.transform(F.array(*map(F.lit, REPORT_COLUMNS)), lambda c: F.array_position("header", c))
    blocks = _file_blocks(marked).where(F.size("missing") == 0).select("file_name", "block", "inside", "before", places.alias("places"))
    up_to = Window.partitionBy("file_name", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    begins = (F.col("open") == F.col("inside")) & ~F.col("blank")
    numbered = (
        marked.join(blocks, ["file_name", "block"])
        .where((F.col("open") != F.col("inside")) | ~F.col("blank"))
        .withColumn("record", F.col("before") + F.sum(begins.cast("int")).over(up_to) - 1)
        .where("record > 0")
    )
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    text = F.regexp_replace(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n"), "\r\\z", "")
    whole = numbered.groupBy("file_name", "record").agg(F.first("places").alias("places"), text.alias("text"))
    return whole.select("file_name", "record", "places", csv_fields(F.col("text")).alias("fields"))


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Typed snapshot rows of every readable ``*.csv`` file; files lacking a required column add nothing.

    ``lines`` is ``(file_name, block, line, text)``, as :func:`content_lines`
    gives it. Rows keep their record number within the file. Empty fields are
    NULL; dates that do not parse as ``yy.dd.MM`` and integers that do not parse
    (such as ``n/a``) are NULL; text is kept exactly.
    """
    values = [
        F.nullif(F.get("fields", F.get("places", F.lit(i)).cast("int") - 1), F.lit("")).alias(c) for i, c in enumerate(REPORT_COLUMNS)
    ]
    raw = _records(lines.where(is_snapshot_csv())).select("file_name", "record", *values)
    return raw.select(
        dataset_of().alias("dataset"),
        "file_name",
        "record",
        "video_id",
        F.col("trending_date").alias("trending_date_text"),
        parse_trending_date("trending_date").alias("trending_date"),
        "title",
        "channel_title",
        _integer("category_id", "int").alias("category_id"),
        "tags",
        _integer("views", "bigint").alias("views"),
        _integer("likes", "bigint").alias("likes"),
        _integer("dislikes", "bigint").alias("dislikes"),
        "description",
    )


def parse_snapshot_csv(files: DataFrame) -> DataFrame:
    """:func:`parse_snapshot_lines` of files given as ``(file_name, content)``."""
    return parse_snapshot_lines(content_lines(files.where(is_snapshot_csv())))


def file_headers(lines: DataFrame) -> DataFrame:
    """Each ``*.csv`` file's ``header``, the required columns it is ``missing``, and its number of ``records``."""
    blocks = _file_blocks(_marked_lines(lines.where(is_snapshot_csv())))
    titled = F.size(F.first("header")) > 0
    return blocks.groupBy("file_name").agg(
        F.first("header").alias("header"),
        F.first("missing").alias("missing"),
        (F.sum("records") - titled.cast("int")).alias("records"),
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """The ``*.csv`` files that cannot be read, with the required columns each one is missing."""
    return file_headers(lines).where(F.size("missing") > 0).select("file_name", "missing")


def csv_file_inventory(files: DataFrame) -> DataFrame:
    """Every file with whether it is read, its header, the required columns it lacks and its records."""
    listed = files.select("file_name", is_snapshot_csv().alias("is_snapshot_csv"))
    return listed.join(file_headers(content_lines(files.where(is_snapshot_csv()))), ["file_name"], "left").select(
        "file_name",
        "is_snapshot_csv",
        F.when(F.col("is_snapshot_csv"), dataset_of()).alias("dataset"),
        "header",
        "missing",
        "records",
    )
