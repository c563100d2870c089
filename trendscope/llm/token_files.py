"""Token counts of the documents in flat token files.

A flat file is nothing but token ids of a fixed width, with a separator id at
the end of each document and no index. Files are cut into blocks; each block
is searched for separators in one vectorised pass. A document may span any
number of blocks: a prefix scan over the blocks of a file gives each block the
position of the last separator before it and the number of documents that
ended there, which is all it takes to stitch the documents together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendscope.llm.stored import stored

BLOCK_BYTES = 32 << 20


def _open(path: str) -> pa.NativeFile:
    """Open a file that Spark lists, whose local paths have a single slash after ``file:``."""
    store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return store.open_input_file(name)


def _separators(separator: int, width: int, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    file.seek(row["start"])
                    ids = np.frombuffer(file.read(min(block_bytes, row["length"] - row["start"])), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + row["start"] // width
                if row["start"] + block_bytes >= row["length"] and ids[-1] != separator:
                    ends = np.append(ends, row["length"] // width)  # the file's end closes its last document
                yield pa.record_batch(
                    [pa.array([row["path"]]), pa.array([row["start"]], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "start", "ends"],
                )

    return run


def token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Count the tokens of every document in the flat files of ``folder``.

    Ids are little-endian and ``width`` bytes wide. Returns ``path``,
    ``position`` (the document's place in its file, from 0), ``start`` (its
    first token's place), ``n_tokens`` (without the separator) and
    ``terminated`` (false for tokens after a file's last separator). Two
    separators in a row enclose a document of no tokens. An empty file has no
    documents; one whose size is no multiple of ``width`` is an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("cut off within a token: "), "path")).cast("long")
    )
    step = block_bytes // width * width
    blocks = files.select("path", whole.alias("length")).select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("start")
    )
    schema = "path string, start bigint, ends array<bigint>"
    scanned = stored(blocks.repartition("path", "start").mapInArrow(_separators(separator, width, step), schema), "token_counts")

    # The prefix scan sees two numbers per block.
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path",
        "start",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carry"),
    )
    joined = scanned.join(carried, ["path", "start"]).join(files, "path")
    began = F.when(F.col("i") == 0, F.col("carry")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return (
        joined.select("*", F.posexplode("ends").alias("i", "end"))
        .withColumn("began", began)
        .select(
            "path",
            (F.col("documents") + F.col("i")).alias("position"),
            F.col("began").alias("start"),
            (F.col("end") - F.col("began")).alias("n_tokens"),
            (F.col("end") < F.col("length") / width).alias("terminated"),
        )
    )
