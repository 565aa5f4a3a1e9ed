"""Hard negatives against plain scoring of every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from voltlake.llm.hardnegatives import embedding_negatives, hard_negatives, pack, scores, subset_sums, unpack

SCHEMA = "vec_id long, embedding array<float>, label int, block int"


def brute(rows: list[tuple], is_anchor, positives: int = 5, negatives: int = 3) -> set[tuple]:
    whole = [
        (i, [math.floor(256 * float(x)) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, vector, own in whole:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, v, label in whole if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:positives]:
            fit = [r for r in ranked if r[2] != own and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            found |= {(anchor, positive, n, r[1], -score, -r[0]) for n, r in enumerate(fit, 1)}
    return found


def test_scores_are_inner_products():
    r = np.random.default_rng(1)
    for most in (3, 300, 1 << 40):
        a, b = r.integers(-most, most, (9, 16)), r.integers(-7, 9, (50, 16))
        assert (unpack(pack(a, 45)) == a).all()
        assert (scores(subset_sums(a), pack(b, 5)) == b @ a.T).all()


def test_ties_nulls_and_odd_vectors(spark):
    r = np.random.default_rng(2)
    rows = [(i, [float(x) / 4 for x in r.integers(-2, 4, 5)], int(i % 3)) for i in range(150)]
    rows += [(200, None, 1), (201, [None, 1.0], 1), (202, [math.nan], 1), (203, [math.inf], 0), (204, [1.0], None), (205, [], 2), (206, [1.0], 1)]
    df = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 2 == 0)
    assert {tuple(x) for x in found.collect()} == brute(rows, lambda i: i % 2 == 0)


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    r = np.random.default_rng(3)
    rows = [(i, r.normal(size=12).tolist(), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA)
    monkeypatch.setattr("voltlake.llm.hardnegatives.LEAST_CANDIDATES", 32)
    monkeypatch.setattr("voltlake.llm.hardnegatives.ANCHORS_AT_ONCE", 16)
    exact = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    assert {tuple(x) for x in hard_negatives(df, F.col("vec_id") % 5 == 0).collect()} == brute(exact, lambda i: i % 5 == 0)


def test_tables_without_pairs(spark):
    for rows in ([], [(1, [1.0], 1, 0)], [(1, None, None, 0)]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0


def test_embeddings(spark, odd):
    rows = [
        (r.vec_id, r.embedding, None if r.label is None else (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
        for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    ]
    assert {tuple(x) for x in embedding_negatives(spark, odd).collect()} == brute(rows, lambda i: i % 50 == 0)
