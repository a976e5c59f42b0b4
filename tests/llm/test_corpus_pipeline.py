"""Every stage of the corpus pipeline over small rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def _prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], SCHEMA)


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_rejected_documents_go(spark, folder):
    docs = _docs(spark, [(1, _prose(1), "a"), (2, "too short", "a"), (3, None, None), (None, _prose(2), "b")])
    assert _ids(pipeline.keep_good(spark, docs, folder)) == [1, None]


def test_one_of_equal_texts_stays(spark, folder):
    a, b = _prose(1), _prose(2)
    docs = _docs(spark, [(1, a, "x"), (2, a.upper(), "x"), (3, b, "x"), (3, b, "x"), (4, b + "!", "x"), (5, None, "x"), (6, "", "x")])
    kept = pipeline.keep_one_of_equal(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(kept) == [2, 3, 4, 6]


def test_an_id_with_two_texts_keeps_only_the_text_that_stays(spark, folder):
    a, b = _prose(1), _prose(2)
    kept = pipeline.keep_one_of_equal(spark, _docs(spark, [(5, a, "x"), (5, b, "x"), (9, a, "x"), (None, b, "x")]), folder)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(5, b), (9, a)]


def test_one_of_similar_texts_stays(spark, folder):
    long = _prose(1, 3000)
    kept = pipeline.keep_one_of_similar(spark, _docs(spark, [(7, long, "x"), (4, long + " end", "x"), (9, _prose(2), "x")]), folder)
    assert _ids(kept) == [4, 9]


def test_the_mix_repeats_whole_documents_only(spark, folder):
    docs = _docs(spark, [(i, _prose(i, 50), "a" if i < 4 else "b") for i in range(24)] + [(50, _prose(50), "b")] * 2)
    mixed = pipeline.mix(spark, docs, folder)
    texts = {r.text for r in docs.collect()}
    assert mixed.columns == docs.columns
    assert all(r.text in texts for r in mixed.collect())
    assert _ids(mixed.where("source = 'a'")) == sorted([0, 1, 2, 3] * 3)


def test_the_whole_pipeline_takes_odd_and_empty_tables(spark, folder, tmp_path):
    rows = [(i, _prose(i), f"s{i % 3}") for i in range(12)] + [(3, _prose(3), "s0"), (None, None, None), (20, "", None)]
    _docs(spark, rows).write.parquet(f"{folder}/documents.parquet")
    encoded = pipeline.run(spark, folder).collect()
    assert encoded and {r.doc_id for r in encoded} <= set(range(12))
    empty = str(tmp_path / "empty")
    _docs(spark, []).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{empty}/labels.parquet")
    assert pipeline.run(spark, empty).collect() == []


def test_columns_with_names_of_results_stay(spark, folder):
    rows = [(i, _prose(i), "en", f"s{i % 2}", None, 7, True, "k") for i in range(40)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, copies int, kept boolean, component_id string")
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and {tuple(r)[5:] for r in kept.collect()} == {(7, True, "k")}
