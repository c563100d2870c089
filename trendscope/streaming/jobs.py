"""Streaming jobs over landed snapshot rows.

Each job is a function ``(spark, landing_dir, work_dir)`` that processes
everything landed so far and stops; calling it again later resumes from the
checkpoint under ``work_dir``. ``files_per_batch=None`` takes everything
landed as one micro-batch. A matching ``*_result`` function reads the
job's current output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from trendscope.functions.dates import epoch_day, month_start, utc_date
from trendscope.functions.tags import NO_TAGS, tag_pieces
from trendscope.operators.weekly import combine_day_summaries, day_summaries, gains_from_day_summaries
from trendscope.sources.schemas import SNAPSHOT_SCHEMA
from trendscope.sources.snapshots import quarantine_reason, usable_snapshots
from trendscope.streaming.common import read_batches, run_available, snapshot_stream, write_batch


def _paths(work_dir: str, *names: str) -> list[str]:
    return [os.path.join(work_dir, n) for n in names]


# --- running trending days per video -------------------------------------------------


def video_trending_days_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> None:
    """Running rows and latest date per video, kept in the stream's own aggregation state."""
    checkpoint, updates = _paths(work_dir, "checkpoint", "updates")
    counts = (
        usable_snapshots(snapshot_stream(spark, landing_dir, files_per_batch))
        .groupBy("dataset", "video_id")
        .agg(F.count(F.lit(1)).alias("days"), F.max("trending_date").alias("last_date"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, updates, i))
    run_available(writer, checkpoint)


def video_trending_days_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest update of every video."""
    (updates,) = _paths(work_dir, "updates")
    log = read_batches(spark, updates, "dataset string, video_id string, days bigint, last_date date")
    latest = log.groupBy("dataset", "video_id").agg(F.max_by(F.struct("days", "last_date"), "batch_id").alias("s"))
    return latest.select("dataset", "video_id", "s.days", "s.last_date")


# --- running latest views per channel ------------------------------------------------

_CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("counted", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)
_LATEST_STATE_SCHEMA = T.StructType(
    [
        T.StructField("latest_date", T.DateType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("views", T.ArrayType(T.LongType())),
        T.StructField("counted", T.ArrayType(T.LongType())),
        T.StructField("rows", T.ArrayType(T.LongType())),
    ]
)


def _latest_contributions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per video: keep the rows of its latest date; emit what changed in each channel's sum.

    A newer date withdraws every earlier contribution of the video; more rows
    on the same date add to it; an older date changes nothing.
    """
    dataset = key[0]
    columns = ["dataset", "channel_title", "views", "counted", "rows"]
    rows = pd.concat(list(batches), ignore_index=True)
    newest = rows["trending_date"].max()
    on_newest = rows[rows["trending_date"] == newest]
    added: dict = {}
    for channel, views in zip(on_newest["channel_title"], on_newest["views"]):
        v, c, n = added.get(channel, (0, 0, 0))
        if pd.notna(views):
            v, c = v + int(views), c + 1
        added[channel] = (v, c, n + 1)
    held: dict = {}
    held_date = None
    if state.exists:
        held_date, channels, views, counted, counts = state.get
        held = {ch: (int(v), int(c), int(n)) for ch, v, c, n in zip(channels, views, counted, counts)}
    out = []
    if held_date is not None and newest < held_date:
        return iter([pd.DataFrame(out, columns=columns)])
    if held_date is not None and newest > held_date:
        out.extend([dataset, ch, -v, -c, -n] for ch, (v, c, n) in held.items())
        held = {}
    for ch, (v, c, n) in added.items():
        out.append([dataset, ch, v, c, n])
        hv, hc, hn = held.get(ch, (0, 0, 0))
        held[ch] = (hv + v, hc + c, hn + n)
    channels = list(held)
    state.update(
        (newest, channels, [held[c][0] for c in channels], [held[c][1] for c in channels], [held[c][2] for c in channels])
    )
    return iter([pd.DataFrame(out, columns=columns)])


def channel_latest_views_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> None:
    """Running sum of the latest views per channel, revised when a video's newer date arrives, even late.

    Per-video state (the channels and view sums on its latest date) lives in
    the stream's state store; each micro-batch writes the channel deltas it
    caused, so the current totals are the sum of the deltas.
    """
    checkpoint, deltas = _paths(work_dir, "checkpoint", "deltas")
    rows = usable_snapshots(snapshot_stream(spark, landing_dir, files_per_batch)).select(
        "dataset", "video_id", "trending_date", "channel_title", "views"
    )
    contributions = rows.groupBy("dataset", "video_id").applyInPandasWithState(
        _latest_contributions, _CONTRIBUTION_SCHEMA, _LATEST_STATE_SCHEMA, "append", "NoTimeout"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("dataset", "channel_title").agg(
            F.sum("views").alias("views"), F.sum("counted").alias("counted"), F.sum("rows").alias("rows")
        )
        write_batch(summed, deltas, batch_id)

    run_available(contributions.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def channel_latest_views_result(spark: SparkSession, work_dir: str) -> DataFrame:
    (deltas,) = _paths(work_dir, "deltas")
    log = read_batches(spark, deltas, "dataset string, channel_title string, views bigint, counted bigint, rows bigint")
    totals = log.where(F.col("channel_title").isNotNull()).groupBy("dataset", "channel_title").agg(
        F.sum("views").alias("views"), F.sum("counted").alias("counted"), F.sum("rows").alias("rows")
    )
    # A channel whose every latest row was withdrawn has no latest rows left.
    return totals.where(F.col("rows") > 0).select(
        "dataset", "channel_title", F.when(F.col("counted") > 0, F.col("views")).cast("long").alias("total_views")
    )


# --- running monthly tag counts ------------------------------------------------------


def monthly_tag_counts_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> None:
    """Running monthly tag occurrences over distinct (video, tags) pairs; a repeated pair adds nothing."""
    checkpoint, updates = _paths(work_dir, "checkpoint", "updates")
    pairs = (
        usable_snapshots(snapshot_stream(spark, landing_dir, files_per_batch))
        .where(F.col("tags").isNotNull() & (F.col("tags") != F.lit(NO_TAGS)))
        .select("dataset", month_start("trending_date").alias("month_start"), "video_id", "tags")
        .dropDuplicates(["dataset", "month_start", "video_id", "tags"])
    )
    counts = (
        pairs.select("dataset", "month_start", F.explode(tag_pieces("tags")).alias("tag"))
        .groupBy("dataset", "month_start", "tag")
        .agg(F.count(F.lit(1)).alias("number_of_videos"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, updates, i))
    run_available(writer, checkpoint)


def monthly_tag_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    (updates,) = _paths(work_dir, "updates")
    log = read_batches(spark, updates, "dataset string, month_start date, tag string, number_of_videos bigint")
    latest = log.groupBy("dataset", "month_start", "tag").agg(F.max_by("number_of_videos", "batch_id").alias("n"))
    return latest.select("dataset", "month_start", "tag", F.col("n").alias("number_of_videos"))


# --- forwarding each distinct row once -----------------------------------------------


def _row_digest(rows: DataFrame) -> F.Column:
    """A digest of all columns, in which a null differs from every value."""
    exact = [F.unix_micros(f.name).alias(f.name) if f.dataType == T.TimestampType() else F.col(f.name) for f in rows.schema]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def snapshot_dedup_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> None:
    """Forward every distinct row once, however late it or its copies arrive.

    Copies are identical in every column, ``ingested_at`` included, so each
    micro-batch is compared only with the forwarded rows of its own ingest
    dates, by their digests.
    """
    checkpoint, table = _paths(work_dir, "checkpoint", "rows")

    def sink(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(utc_date("ingested_at").cast("string"), F.lit("none"))
        rows = batch.withColumns({"row_digest": _row_digest(batch), "ingest_date": day}).dropDuplicates(["row_digest"])
        days = [r[0] for r in batch.select(day).distinct().collect()]
        forwarded = read_batches(batch.sparkSession, table, _FORWARDED).where(
            (F.col("batch_id") < batch_id) & F.col("ingest_date").isin(days)
        )
        new = rows.join(forwarded.select("row_digest"), "row_digest", "left_anti")
        write_batch(new.hint("rebalance", "ingest_date"), table, batch_id, "ingest_date")

    run_available(snapshot_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink), checkpoint)


def snapshot_dedup_result(spark: SparkSession, work_dir: str) -> DataFrame:
    (table,) = _paths(work_dir, "rows")
    return read_batches(spark, table, _FORWARDED).drop("batch_id", "row_digest", "ingest_date")


# --- validation with a quarantine ----------------------------------------------------


def quarantine_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> None:
    """Pass usable rows to the clean table and set the rest aside in the quarantine table with a reason."""
    checkpoint, clean, quarantine = _paths(work_dir, "checkpoint", "clean", "quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(usable_snapshots(batch), clean, batch_id)
        rejected = batch.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
        write_batch(rejected, quarantine, batch_id)

    run_available(snapshot_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink), checkpoint)


def quarantine_result(spark: SparkSession, work_dir: str) -> DataFrame:
    (quarantine,) = _paths(work_dir, "quarantine")
    return read_batches(spark, quarantine, f"{_SNAPSHOT_DDL}, reason string").select(
        "dataset", "video_id", "trending_date", "ingested_at", "reason"
    )


def clean_rows_result(spark: SparkSession, work_dir: str) -> DataFrame:
    (clean,) = _paths(work_dir, "clean")
    clean_ddl = _SNAPSHOT_DDL.replace("trending_date string", "trending_date date")
    return read_batches(spark, clean, clean_ddl).drop("batch_id")


# --- weekly category gains, each week emitted once after it closes -------------------

# A row is accepted while it lands within this many days after its week ends.
ALLOWED_LATENESS_DAYS = 7


def _close_seconds(week: str = "week_start") -> F.Column:
    """Epoch seconds after which a week accepts no more rows: its end plus the allowed lateness."""
    return (epoch_day(week) + F.lit(7 + ALLOWED_LATENESS_DAYS)).cast("long") * F.lit(86_400)


_DAY_SUMMARY = (
    "dataset string, week_start date, video_id string, trending_date date, category_id int, "
    "n bigint, n_views bigint, s_views bigint"
)
_WEEKS = "dataset string, week_start date, category_id int, total_views bigint, pairs bigint, videos bigint"
_SNAPSHOT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA.fields)
_FORWARDED = f"{_SNAPSHOT_DDL}, row_digest string, ingest_date string"


def weekly_category_gain_stream(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> None:
    """Weekly category gains, each week appended once after it closes; rows landing too late are dropped.

    Each micro-batch adds day summaries of its accepted rows to a pending
    table and its latest ``ingested_at`` to a progress table. Rows land in
    ingest order, so once the latest ``ingested_at`` passes a week's close no
    accepted row can still arrive for it: the week is computed from its
    pending summaries and appended. Every table is written per batch id, so
    a replayed batch rewrites exactly what it wrote before.
    """
    checkpoint, pending, progress, output = _paths(work_dir, "checkpoint", "pending", "progress", "weeks")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = usable_snapshots(batch).withColumn("week_start", F.trunc("trending_date", "week"))
        accepted = rows.where(F.unix_micros("ingested_at") <= _close_seconds() * F.lit(1_000_000))
        write_batch(day_summaries(accepted.drop("week_start"), "category_id"), pending, batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("latest_ingested")), progress, batch_id)
        # One number per batch reaches the driver: how far ingestion has got.
        watermark = (
            read_batches(spark, progress, "latest_ingested timestamp")
            .agg(F.max(F.unix_micros("latest_ingested")))
            .first()[0]
        )
        emitted = (
            read_batches(spark, output, _WEEKS)
            .where(F.col("batch_id") < batch_id)
            .select("dataset", "week_start")
            .distinct()
        )
        summaries = read_batches(spark, pending, _DAY_SUMMARY).where(F.col("batch_id") <= batch_id).drop("batch_id")
        if watermark is None:
            write_batch(spark.createDataFrame([], _WEEKS), output, batch_id)
            return
        closed = (
            summaries.select("dataset", "week_start")
            .distinct()
            .where(_close_seconds() * F.lit(1_000_000) < F.lit(watermark))
            .join(emitted, ["dataset", "week_start"], "left_anti")
        )
        days = combine_day_summaries(summaries.join(closed, ["dataset", "week_start"], "left_semi"), "category_id")
        gains = gains_from_day_summaries(days, "category_id").where(F.col("category_id").isNotNull())
        weeks = gains.groupBy("dataset", "week_start", "category_id").agg(
            F.sum("total_views").cast("long").alias("total_views"),
            F.sum("pairs").cast("long").alias("pairs"),
            F.count(F.lit(1)).alias("videos"),
        )
        write_batch(weeks, output, batch_id)

    run_available(snapshot_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink), checkpoint)


def weekly_category_gain_result(spark: SparkSession, work_dir: str) -> DataFrame:
    (output,) = _paths(work_dir, "weeks")
    return read_batches(spark, output, _WEEKS).drop("batch_id")
