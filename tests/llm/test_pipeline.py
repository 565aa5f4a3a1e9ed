"""The corpus pipeline stage by stage, on odd rows and on documents."""

from __future__ import annotations

from corpus_pipeline import STAGES, keep_one_copy, keep_one_near_copy, run


def test_one_row_of_each_group_stays(spark, sf001):
    rows = [(1, "A b", "x", 1), (2, "a b", "y", 2), (2, "a b", "y", 2), (None, "c", "z", 3), (None, None, "n", 4), (None, "", "n", 5), (3, "c", "w", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, copies int")
    exact = keep_one_copy(spark, docs, sf001)
    assert exact.columns == docs.columns
    found = sorted((r.doc_id or 0, (r.text or "").lower()) for r in exact.collect())
    assert found == [(0, ""), (2, "a b"), (3, "c")]
    near = keep_one_near_copy(spark, docs, sf001)
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in near.collect()) == [(0, ""), (1, "a b"), (3, "c")]


def test_stages_take_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for docs_in in (docs, docs.limit(0)):
        left = docs_in
        for name, stage in STAGES:
            out = stage(spark, left, odd)
            assert name == STAGES[-1][0] or out.columns == docs.columns
            assert out.count() <= left.count()
            left = out if name != "near copies" else left


def test_run(spark, sf01):
    found = run(spark, sf01)
    assert found.filter("NOT lossless").count() == 0
    assert 400 < found.count() < 1000
