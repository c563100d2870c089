"""Each pipeline stage on its own small input, made up for the tests."""

import random

import corpus_pipeline
from trendscope.llm.queries import piece_model_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def _ids(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(r.doc_id for r in docs.collect())


def _texts(n, words=80, seed=1):
    rng = random.Random(seed)
    parts = ["the", "ing", "and", "er", "ou", "st"]
    return [" ".join("".join(rng.choices(parts, k=3)) for _ in range(words)) for _ in range(n)]


def test_language_stage_keeps_texts_and_drops_those_without_letters(spark):
    docs = _docs(spark, [*_texts(40), None, "", "12 ² !"])
    assert _ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == list(range(40))


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    texts = _texts(6)
    near = texts[0].rsplit(" ", 2)[0] + " new end"
    docs = _docs(spark, [*texts, texts[3], near, None, ""])
    assert _ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [0, 1, 2, 3, 4, 5, 8, 9]


def test_passage_stage_keeps_one_copy(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{t} {passage}" for t in _texts(4)] + [passage, "short text", None]
    rows = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, _docs(spark, texts), "").collect()}
    assert sum(passage in (t or "") for t in rows.values()) == 1
    assert all(rows[i].startswith(t) for i, t in enumerate(_texts(4))) and rows[5] == "short text" and rows[6] is None


def test_mixing_stage_repeats_documents_to_the_target(spark):
    docs = _docs(spark, _texts(20, words=10))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert len(mixed) == 30 and {r.doc_id for r in mixed} == set(range(20))


def test_encoding_stage_gives_the_library_s_ids(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=piece_model_path())
    texts = [*_texts(3), None, ""]
    got = {r.doc_id: r.ids for r in corpus_pipeline.encode(spark, _docs(spark, texts), "").collect()}
    assert got == {i: library.encode(t or "") for i, t in enumerate(texts)}
