"""Mix document sources to target weights with exact quotas and a hypergeometric splitting tree.

Every step is a DataFrame expression. Documents of a source fall into blocks
of a few thousand by the hash of their id, which permutes the source. A
source's target gives whole passes over all of its blocks and one last pass
over as many blocks as it takes, the last of them in part. The blocks drawn
this way are then dealt to output shards by a binary tree: each node sends a
random half of its blocks to either side, without replacement, so each side's
counts by source are a multivariate hypergeometric draw and all quotas stay
exact. Within its shard a document's place is random again.

Only the table of blocks, one row for thousands of documents, is ever ordered
as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.columns import packed, without
from trendscope.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCS = 4096
SHARD_WORDS = 1 << 24


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, split by weight, at most ``limit`` times a source.

    ``sizes`` is ``(source, source_size, docs)``. Sources take the weights in
    turn, in code point order with null last. A source that would pass its
    limit stops there and the excess goes to the others by weight. In order of
    limit over weight the sources that stop come first, so the level ``words
    per weight`` of all others follows from running sums.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(limit)))
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ordered = weighted.withColumn("fills_at", F.col("most") / F.col("weight"))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = ordered.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return levels.select(
        "source",
        "source_size",
        "docs",
        F.coalesce(F.least("most", F.col("weight") * first), F.col("most")).alias("target"),
    )


def _draw(salt: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(salt), *columns)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Decide how often each document enters the mix, and in which output shards.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns its columns with
    ``size`` (words of the text), ``source_size``, ``target`` (words to take
    from the source), ``taken`` (words taken from this document) and
    ``shards`` (the output shard of each copy, none if it is left out); input
    columns of these names are replaced. Documents enter whole, so a source
    stays below its target by less than the smallest document left out of its
    last block. Rows that share a
    ``doc_id`` enter together. A null source is a source of its own. A
    null or blank text has no words. The same input gives the same mix.
    """
    docs = without(docs, ["size", "source_size", "target", "taken", "shards"])
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = packed(docs, "doc_id", "source", size.alias("size"))
    thin = stored(sized.select("doc_id", "source", "size"), "source_mixing")
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, share, limit).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        passes.cast("int").alias("_passes"),
        F.ceil(F.col("docs") / block_docs).alias("_blocks"),
    )
    sources = stored(targets, "source_mixing")
    block = F.pmod(_draw(1, "doc_id"), "_blocks")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # The last pass: blocks in order until the rest of the target is reached.
    blocks = (
        thin.join(sources, same_source)
        .groupBy("_source", block.alias("_block"), "_passes", (F.col("target") - F.col("_passes") * F.col("source_size")).alias("_rest"))
        .agg(F.sum("size").alias("_words"))
    )
    earlier = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.col("_rest") - F.coalesce(F.sum("_words").over(earlier), F.lit(0))
    blocks = blocks.select("_source", "_block", "_passes", "_words", open_words.alias("_open"))

    # The block in which the target falls is taken in part: the largest documents
    # that still fit, so that the small ones close the gap.
    split = blocks.where("_open > 0 and _open < _words").select(
        F.col("_source").alias("_split_source"), F.col("_block").alias("_split"), "_open"
    )
    place = _draw(2, "doc_id")
    place_sizes = (
        thin.join(sources, same_source)
        .join(split, F.col("_source").eqNullSafe(F.col("_split_source")) & (block == F.col("_split")))
        .groupBy("_source", place.alias("_place"), "_open")
        .agg(F.sum("size").alias("_size"))
    )
    cuts = place_sizes.groupBy(F.col("_source").alias("_cut_source")).agg(_fill().alias("_chosen"))
    drawn = blocks.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")) & (F.col("_open") < F.col("_words")), "left").select(
        "_source", "_block", "_passes", (F.col("_open") >= F.col("_words")).alias("_whole"), "_chosen"
    )
    words = thin.agg(F.sum("size")).first()[0] or 0
    levels = int(words * share // SHARD_WORDS).bit_length()
    placed = _split_among_shards(drawn, levels).select(
        F.col("_source").alias("_placed_source"), F.col("_block").alias("_placed"), "_whole", "_chosen", "_shards"
    )
    copies = F.col("_passes") + F.when(F.col("_whole") | F.array_contains("_chosen", place), 1).otherwise(0)
    return (
        sized.join(sources, same_source)
        .join(placed, F.col("source").eqNullSafe(F.col("_placed_source")) & (block == F.col("_placed")))
        .select(
            "row.*",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
            F.slice("_shards", F.lit(1), copies).alias("shards"),
        )
    )


def _fill() -> Column:
    """Aggregate a block's documents to the places of those taken: nearly ``_open`` words in all, never more.

    From the largest to the smallest, each document that still fits is taken.
    """
    largest_first = F.sort_array(F.collect_list(F.struct((-F.col("_size")).alias("order"), "_place")))
    start = F.struct(F.max("_open").cast("double").alias("gap"), F.array().cast("array<bigint>").alias("chosen"))

    def take(taken: Column, doc: Column) -> Column:
        rest = taken["gap"] + doc["order"]
        return F.when(rest >= 0, F.struct(rest.alias("gap"), F.array_append(taken["chosen"], doc["_place"]).alias("chosen"))).otherwise(taken)

    return F.aggregate(largest_first, start, take)["chosen"]


def _split_among_shards(blocks: DataFrame, levels: int) -> DataFrame:
    """Deal every pass over a block to one of ``2 ** levels`` shards, half of each node's to either side."""
    n_passes = F.col("_passes") + F.when(F.col("_whole") | F.col("_chosen").isNotNull(), 1).otherwise(0)
    draws = blocks.withColumn("_pass", F.explode_outer(F.when(n_passes > 0, F.sequence(F.lit(1), n_passes))))
    draws = draws.withColumn("_node", F.lit(0))
    for level in range(levels):
        order = Window.partitionBy("_node").orderBy(_draw(3 + level, "_source", "_block", "_pass"), "_source", "_block", "_pass")
        half = F.count(F.lit(1)).over(Window.partitionBy("_node")) / 2
        draws = draws.withColumn("_right", (F.row_number().over(order) > half).cast("int")).withColumn(
            "_node", F.col("_node") * 2 + F.col("_right")
        )
    dealt = F.sort_array(F.collect_list(F.when(F.col("_pass").isNotNull(), F.struct("_pass", "_node"))))
    return draws.groupBy("_source", "_block", "_whole", "_chosen").agg(F.transform(dealt, lambda x: x["_node"]).alias("_shards"))


def mixed_documents(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: a row for every copy taken, each shard in random order in a partition of its own."""
    return (
        mixed.select(*columns, F.posexplode("shards").alias("_copy", "_shard"))
        .repartition("_shard")
        .sortWithinPartitions("_shard", _draw(0, "doc_id", "_copy"))
        .select(*columns)
    )
