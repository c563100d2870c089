"""Filter URLs by listed sites and folders: a blocked Bloom filter, then an exact hash join.

Every step is a DataFrame expression. A URL's possible entries are its host
and parent domains, each with the folders of its path. A blocked Bloom filter
of the listed entries, in which all bits of an entry lie in one 64-bit block,
tells almost all of them apart without a shuffle. What passes is joined with
the list, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.columns import packed, without

#: 64-bit blocks of the filter, so its size in every task whatever the list: 128 KB.
#: About 100,000 entries fill it well; beyond that more URLs pass on to the join.
FILTER_BLOCKS = 1 << 14
PROBES = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null and for text without ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` and has A-Z in lower case.
    The path ends at ``?`` or ``#``.
    """
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), entry), F.lit(blocks))


def _bits(entry: Column) -> Column:
    """The entry's bits within its block: five 6-bit places from one hash."""
    hashed, mask = F.xxhash64(F.lit(1), entry), F.lit(0).cast("long")
    for i in range(PROBES):
        place = F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """One row: ``filter`` (the array of blocks), and the most ``labels`` and ``folders`` of any ``entry``."""
    host = F.regexp_extract("entry", "^[^/]*", 0)
    filled = listed.groupBy(_block(F.col("entry"), blocks).alias("id")).agg(
        F.bit_or(_bits(F.col("entry"))).alias("bits"),
        F.max(F.size(F.split(host, r"\."))).alias("labels"),
        F.max(F.size(F.split("entry", "/"))).alias("folders"),
    )
    every = listed.sparkSession.range(blocks).join(filled, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(
        F.transform(ordered, lambda b: b["bits"]).alias("filter"),
        F.coalesce(F.max("labels"), F.lit(0)).alias("labels"),
        F.coalesce(F.max("folders"), F.lit(0)).alias("folders"),
    )


def _possible_entries(host: Column, path: Column, labels: Column, folders: Column) -> Column:
    """All entries that would cover a URL, no deeper than the list goes."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    up_to = F.least(F.size(parts), labels)
    domains = F.transform(
        F.when(up_to > 0, F.sequence(F.lit(1), up_to)).otherwise(F.array().cast("array<int>")),
        lambda k: F.array_join(F.slice(parts, -k, k), "."),
    )
    down_to = F.least(F.size(steps) - 1, folders)
    prefixes = F.transform(
        F.when(down_to > 0, F.sequence(F.lit(1), down_to)).otherwise(F.array().cast("array<int>")),
        lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/")),
    )
    paths = F.array_union(prefixes, F.array(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))


def filter_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Judge every ``url`` of ``pages`` by a list of sites and folders.

    ``listed`` has ``entry``, a lower-case host and a path such as
    ``example.com/news/``, and ``verdict``. An entry covers its host and all
    subdomains. A path that ends in ``/`` covers all below it, any other path
    just that page. The longest entry decides, then the first by code point;
    so does the first verdict where an entry is listed twice. URLs that no
    entry covers get ``otherwise``; a null URL and one without ``://`` are among
    them. Returns ``pages`` with ``host``, ``path``, ``rule`` (the entry or
    null) and ``verdict``; input columns of these names are replaced.
    """
    pages = packed(without(pages, ["host", "path", "rule", "verdict"]), "url")
    listed = listed.where("entry is not null").groupBy("entry").agg(F.min("verdict").alias("verdict"))
    # One row of fixed size, which goes into the plan as a constant.
    known = bloom_filter(listed, blocks).withColumn("filter", F.to_json("filter")).first()
    host, path = split_url(F.col("url"))
    passes = F.from_json(F.lit(known["filter"]), "array<bigint>")

    def may_be_listed(entry: Column) -> Column:
        return F.get(passes, _block(entry, blocks)).bitwiseAND(_bits(entry)) == _bits(entry)

    entries = _possible_entries(F.col("host"), F.col("path"), F.lit(known["labels"]), F.lit(known["folders"]))
    split = pages.withColumns({"host": host, "path": path}).withColumn("_hits", F.filter(entries, may_be_listed))

    # URLs with the same possible entries share one decision; a URL without any has a key of its own, which finds nothing.
    length = F.length("entry")
    decisions = (
        split.where(F.size("_hits") > 0)
        .select("_hits")
        .distinct()
        .withColumn("entry", F.explode("_hits"))
        .join(listed.hint("shuffle_hash"), "entry")
        .groupBy(F.col("_hits").alias("_key"))
        .agg(F.min(F.struct((-length).alias("order"), "entry", "verdict")).alias("_best"))
    )
    key = F.when(F.size("_hits") > 0, F.col("_hits")).otherwise(F.array(F.concat(F.lit("://"), F.coalesce("url", F.lit("")))))
    return split.join(decisions, key == F.col("_key"), "left").select(
        "row.*",
        "host",
        "path",
        F.col("_best.entry").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
