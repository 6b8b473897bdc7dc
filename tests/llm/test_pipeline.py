"""Stages of the corpus pipeline. All texts here are made up for the tests."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key long"
WORDS = " ".join(f"word{k}" for k in range(100))


def _docs(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, lang, "web", 5, "x", 1) for doc_id, text, lang in rows], SCHEMA)


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_stage_drops_only_rows_without_a_letter(spark, lang):
    texts = [(1, "the first text"), (1, "12 !"), (None, "another text"), (None, None), (2, "été"),
             (3, "…"), (4, "文字"), (4, "文字")]
    docs = _docs(spark, [(doc_id, text, lang) for doc_id, text in texts])
    found = corpus_pipeline.with_language(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((row.text, row.lang) for row in found.collect()) == sorted(
        (text, lang) for text in ["the first text", "another text", "été", "文字", "文字"])


def test_language_stage_tells_missing_languages(spark):
    english, german = "the house and the garden of this man", "das Haus und der Garten von diesem Mann"
    rows = [(k, f"{text} {k}", lang) for k in range(40)
            for text, lang in ((english, "en"), (german, "de"))]
    docs = _docs(spark, [*rows, (98, "the garden and this house", None), (99, "der Garten und das Haus", None),
                         (100, german, "en")])
    found = {row.doc_id: row.lang for row in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert (found[98], found[99], found[100]) == ("en", "de", "en")


def test_copies_are_dropped(spark):
    docs = _docs(spark, [(3, "a text", None), (2, "a  text", "en"), (4, "a text", None), (5, None, None),
                         (6, " ", None), (7, "other", None), (7, "other", None), (None, "x", None)])
    found = corpus_pipeline.without_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert {(row.doc_id, row.text) for row in found.collect()} == {
        (2, "a  text"), (6, " "), (7, "other"), (None, "x")}


def test_near_copies_are_dropped(spark):
    docs = _docs(spark, [(3, WORDS, None), (2, WORDS + " more", "en"), (4, "short", None), (5, None, None),
                         (6, WORDS[:300], None), (4, "short", None)])
    found = corpus_pipeline.without_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(row.doc_id for row in found.collect()) == [2, 4, 5, 6]


def test_packing_holds_every_document(spark):
    docs = _docs(spark, [(1, WORDS * 30, None), (2, "short", "en"), (3, None, None)])
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert {row.doc_id for row in pieces} == {1, 2, 3}
    assert max(row.offset + row.length for row in pieces) <= 1024


def test_all_stages_run_after_each_other(spark, tmp_path):
    rows = [(1, WORDS, "en"), (2, WORDS, "en"), (3, WORDS + " more", "en"), (4, "a b c", None), (5, "12", None)]
    _docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in found.collect()} == {1, 4}
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language", "exact duplicates", "near duplicates", "packing"]
