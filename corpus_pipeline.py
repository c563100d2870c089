"""Prepare a training corpus from the documents of a data folder.

Each stage works on everything that the one before it kept, and its result is
written to the session's shared folder and read again. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.llm.language_models import identify_languages, train
from trendscope.llm.near_duplicates import near_duplicates
from trendscope.llm.piece_codec import encode_texts
from trendscope.llm.queries import piece_model_path
from trendscope.llm.repeated_passages import remove_repeated_passages
from trendscope.llm.source_mixing import mix_sources, mixed_documents
from trendscope.llm.stored import stored
from trendscope.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts without letters and texts unlike any language of the corpus."""
    return identify_languages(docs, train(docs)).where("accepted").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and repeated rows once."""
    judged = near_duplicates(docs)
    removed = judged.where(~F.col("kept")).select("doc_id").distinct()
    repeated = judged.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    kept = docs.join(removed, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one copy of every passage of 50 words or more; a document that is nothing but other copies goes."""
    cut = remove_repeated_passages(docs, keep_first=True).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix, in training order; a document may come twice."""
    return mixed_documents(mix_sources(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), piece_model_path()).drop("text")


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; returns the token ids of the finished mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
