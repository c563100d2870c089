"""Quality rules whose cutoffs keep the share of good documents they reject under a stated risk.

Every step is a DataFrame expression. Texts are measured by a few counts. For
each rule, a ratio of two counts, labelled documents test a row of possible
cutoffs in each stratum: the exact binomial distribution gives the probability
of seeing so few good documents rejected if the true share were at the allowed
risk. The cutoffs are tested from the loosest to the strictest, up to the first
that does not hold, so the allowed error is divided among rules and strata
only. All chosen cutoffs hold together with the stated confidence.

A stratum whose own labels prove no cutoff takes the strictest one that holds
for all strata together, unless its own labels speak against it. That cutoff is
proven for the pool of all strata, not for the single stratum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.columns import without
from trendscope.llm.stored import stored

SEPARATORS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Rule name -> the share of a text that it limits, and the cutoffs that it may have.
RULES: Mapping[str, tuple[str, str, Sequence[float]]] = {
    "symbols": ("n_symbols", "word_chars", (0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3)),
    "repeated_words": ("n_repeat_words", "n_words", (0.35, 0.4, 0.45)),
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` reads it inside another lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of three words that occur at least twice in the text."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(places: Column) -> Column:
        # Each run covers three words, less what the run before it covers already.
        own = F.transform(places, lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get(places, i - 1))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        def twice(run: Column, i: Column) -> Column:
            def other(j: Column) -> Column:
                return F.coalesce(F.get(ordered, j)["run"] == run["run"], F.lit(False))

            return other(i - 1) | other(i + 1)

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda run: run["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(ordered, lambda o: _let(places(o), covered))
        )

    return F.when(F.size(words) < 4, 0).otherwise(_let(runs, count))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the counts that rules use; all are 0 for a null text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in runs of three that occur
    at least twice). Input columns of these names are replaced.
    """
    docs = without(docs, COUNTS)
    text = F.coalesce("text", F.lit(""))
    blank = F.lit(SEPARATORS)
    unspaced = F.translate(text, SEPARATORS, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, blank)) > 0)
    words = F.filter(F.split(F.translate(text, SEPARATORS, " " * len(SEPARATORS)), " "), lambda w: w != "")
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    duplicates = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.inline(
            F.array(
                F.struct(
                    F.length(unspaced).cast("long").alias("word_chars"),
                    (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    duplicates.cast("long").alias("n_dup_lines"),
                    counts.alias("_words"),
                )
            )
        ),
    ).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.col("_words.n_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("_words.n_repeat_words").cast("long").alias("n_repeat_words"),
    )


def _share(rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def at_most(k: Column, n: Column, risk: float) -> Column:
    """Exact probability of at most ``k`` of ``n`` independent events of probability ``risk``."""
    start = F.struct((n * F.log1p(F.lit(-risk))).alias("log_term"), (n * F.log1p(F.lit(-risk))).alias("log_sum"))
    odds = F.log(F.lit(risk / (1 - risk)))

    def add(total: Column, i: Column) -> Column:
        term = total["log_term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(total["log_sum"], term), F.least(total["log_sum"], term)
        return F.struct(term.alias("log_term"), (high + F.log1p(F.exp(low - high))).alias("log_sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.exp(F.aggregate(terms, start, add, lambda total: total["log_sum"]))


def choose_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """The strictest safe cutoff for each stratum and rule, and for the pool of all strata.

    ``good`` has ``stratum`` and the counts of documents that are known to be
    good. Returns ``pooled``, ``stratum`` and a column ``most_<rule>`` for each
    rule, null where no cutoff is safe. The row of the pool, for strata without
    labels, has ``pooled`` true and no stratum.
    """

    def over(rule: str) -> Column:
        share, cutoffs = _share(rule), F.array(*[F.lit(c) for c in RULES[rule][2]])
        return F.struct(F.lit(rule).alias("rule"), F.size(F.filter(cutoffs, lambda c: share > c)).alias("over"))

    # How many cutoffs a document is over says all there is to know: count those, not documents.
    counted = (
        good.select("stratum", F.explode(F.array(*map(over, RULES))).alias("p"))
        .groupBy("stratum", "p.rule", "p.over")
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    tests = [
        F.struct(F.lit(r).alias("rule"), F.lit(i).alias("i"), F.lit(c).alias("cutoff"))
        for r, (_, _, cutoffs) in RULES.items()
        for i, c in enumerate(cutoffs)
    ]
    rejected, n = F.col("rejected"), F.col("n")
    tried = (
        counted.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("pooled"))
        .withColumn("stratum", F.when(~F.col("pooled"), F.col("stratum")))
        .select("*", F.explode(F.array(*tests)).alias("t"))
        .where("t.rule = rule")
        .groupBy("pooled", "stratum", "rule", "t.i", "t.cutoff")
        .agg(F.sum("docs").alias("n"), F.sum(F.when(F.col("over") > F.col("t.i"), F.col("docs")).otherwise(0)).alias("rejected"))
        .withColumn("rows", F.sum(F.when(F.col("i") == 0, 1).otherwise(0)).over(Window.partitionBy(F.lit(1))))
        # A looser cutoff rejects no more, so it holds wherever a stricter one does: the order of tests needs no walk.
        .withColumn("safe", (rejected < n * risk) & (at_most(rejected, n, risk) <= error / F.col("rows")))
        .withColumn("safe_in_pool", F.max(F.col("pooled") & F.col("safe")).over(Window.partitionBy("rule", "i")))
        .withColumn("refuted", (rejected > n * risk) & (at_most(rejected - 1, n, risk) > 1 - error))
    )

    def strictest(rule: str, holds: Column) -> Column:
        return F.min(F.when((F.col("rule") == rule) & holds, F.col("cutoff")))

    borrowed = F.col("safe_in_pool") & ~F.col("refuted")
    return tried.groupBy("pooled", "stratum").agg(
        *[F.coalesce(strictest(r, F.col("safe")), strictest(r, borrowed)).alias(f"most_{r}") for r in RULES]
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge each document (``doc_id``, ``text`` and the stratum's column).

    Fixed base rules fail a text of under 50 words or with more than half of
    its words in repeated runs. For the rest, ``labels`` (``doc_id``,
    ``quality``: 1 for good) sets cutoffs per stratum such that, with
    probability ``1 - error``, no rule rejects more than a share ``risk`` of
    good documents in any stratum with enough labels. Strata with too few or no
    labels use cutoffs for which the same holds in all strata together. Returns
    the ``docs`` columns without ``text`` and with the counts, ``base_failed``
    and ``kept``; input columns of these names are replaced. A null text has no
    words and fails. Null strata are one stratum, repeated rows are judged alike,
    and an empty table gives an empty result.
    """
    others = without(docs, ["text", *COUNTS, "base_failed", "kept"])
    row = F.struct(*[docs[f"`{c}`"] for c in others.columns]).alias("row")
    measured = stored(measure_texts(docs.select(row, "doc_id", F.col(stratum).alias("of"), "text")).drop("text"), "quality_rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    known = labels.where("quality = 1").select("doc_id").distinct()
    good = measured.where(~F.col("base_failed")).join(known, "doc_id", "left_semi").withColumn("stratum", F.col("of"))
    cutoffs = stored(choose_cutoffs(good, risk, error), "quality_cutoffs")
    own = cutoffs.where(~F.col("pooled")).select("stratum", F.struct(*[f"most_{r}" for r in RULES]).alias("own"))
    pool = cutoffs.where("pooled").agg(F.struct(*[F.min(f"most_{r}").alias(f"most_{r}") for r in RULES]).alias("pool"))
    most = F.when(F.col("own").isNotNull(), F.col("own")).otherwise(F.col("pool"))
    rejected = F.lit(False)
    for r in RULES:
        rejected = rejected | F.coalesce(_share(r) > most[f"most_{r}"], F.lit(False))
    judged = measured.join(own, F.col("of").eqNullSafe(F.col("stratum")), "left").crossJoin(F.broadcast(pool))
    return judged.select("row.*", *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
