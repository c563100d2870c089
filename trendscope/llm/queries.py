"""The operators of this package applied to the tables of a data folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.llm.collocations import collocations
from trendscope.llm.language_models import held_out, identify_languages, train
from trendscope.llm.near_duplicates import near_duplicates
from trendscope.llm.piece_codec import decode_ids, encode_texts
from trendscope.llm.quality_rules import COUNTS, apply_quality_rules
from trendscope.llm.repeated_passages import remove_repeated_passages
from trendscope.llm.similarity_join import similar_texts
from trendscope.llm.source_mixing import mix_sources
from trendscope.llm.url_filters import filter_urls
from trendscope.llm.vector_graphs import nearest_neighbours
from trendscope.llm.vector_whitening import fit_whitening, is_finite, whiten
from trendscope.sources.tables import read_table


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of word pairs have a Jaccard similarity of at least 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def document_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 or more words that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of the sources weighed 5, 2, 1 in turn, 1.5 times the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "shards")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    models = train(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted"
    )


def piece_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, piece_model_path()).drop("text"), piece_model_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs set on the labelled documents of each language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = apply_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


#: Sites and language folders that a crawl leaves out or keeps; the longest entry that covers a URL decides.
CRAWL_RULES_SQL = """
VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')
AS rules(entry, verdict)
"""


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL under the crawl rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, spark.sql(CRAWL_RULES_SQL)).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 largest whitened components of every embedding, a row each, with entries counted in 64ths."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite("embedding"))
        .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    )
    fit = fit_whitening(vectors, components=16)
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    rows = whiten(vectors, fit).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip(F.col("whitened"), explained.alias("explained"))).alias("at", "component")
    )
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "component.whitened",
        "component.explained",
        F.lit(fit.identity_error).alias("identity_error"),
    )


def document_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8."""
    return similar_texts(read_table(spark, data_dir, "documents"), width=5)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language among phrases that occur 100 times or more."""
    docs = read_table(spark, data_dir, "documents").select("lang", "text")
    return collocations(docs, least=100, longest=5, top=2000)
