"""Weak labels and the quality scorer, by recovered accuracies and held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voltlake.llm.quality import MOST_BADNESS, badness, drop_bad, fit, posteriors


def test_posteriors_are_as_good_as_with_known_accuracies():
    random = np.random.default_rng(1)
    bad = random.random(20000) < 0.3
    says_bad = np.array([[0.05, 0.1, 0.02], [0.95, 0.7, 0.4]])
    ballots = (random.random((20000, 3)) < says_bad[bad.astype(int)]).astype(int)
    ballots[random.random(ballots.shape) < 0.2] = -1
    chance, rates = posteriors(ballots)
    assert np.abs(rates - says_bad).max() < 0.05
    likely = [np.where(ballots == -1, 1, np.where(ballots == 1, r, 1 - r)).prod(1) for r in says_bad]
    best = (0.3 * likely[1] > 0.7 * likely[0]) == bad
    assert ((chance > 0.5) == bad).mean() > best.mean() - 0.005


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scorer = fit(docs, labels.filter(~held))
    judged = docs.join(labels.filter(held), "doc_id").select("quality", "toxic", (badness(spark, F.col("text"), scorer) > 0.5).alias("bad"))
    rate = lambda rows: judged.filter(rows).agg(F.avg(F.col("bad").cast("int"))).first()[0]
    assert rate("quality = 1 AND toxic = 0") < 0.01
    assert rate("quality = 0") > 0.9 and rate("toxic = 1") > 0.8


def test_long_clean_texts_are_kept(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scorer = fit(docs, labels.filter(~held))
    clean = docs.join(labels.filter(held & (F.col("quality") == 1) & (F.col("toxic") == 0)), "doc_id").orderBy("lang", "doc_id").toPandas()
    joined = ["\n".join(texts[i : i + 40]).encode() for _, texts in clean.groupby("lang").text for i in range(0, len(texts), 40)]
    assert len(joined) > 20 and np.mean([len(t) for t in joined]) > 50_000
    assert (scorer.score(pa.array(joined, pa.binary())) < MOST_BADNESS).all()


def test_odd_rows(spark):
    # invented documents; the bad ones hold an invented insult
    rows = [(i, f"calm words number {i} here" + " blarg" * (i % 2), "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, None, None), (7, "", "y"), (9, "blarg " * 50_000, "z")], "doc_id int, text string, row string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(60)] + [(2, None, None), (None, 0, 0)], "doc_id int, quality int, toxic int")
    kept = drop_bad(docs, labels)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.row or "") for r in kept.collect()) == sorted([(i, "x") for i in range(0, 60, 2)] + [(0, ""), (7, "y")])
    assert drop_bad(docs, labels.limit(0)).count() == docs.count()
    assert drop_bad(docs.limit(0), labels).count() == 0
