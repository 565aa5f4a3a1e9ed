"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from voltlake.llm.lexical import benchmark_neighbours, ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(FOLD)))


def brute(docs: list[tuple], queries: list[tuple], best: int) -> set[tuple]:
    counts = {i: terms(text) for i, text in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in queries:
        scores = []
        for i, own in counts.items():
            m = 50 + 50 * own.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * m))
                for t in terms(text)
                if t in own
            )
            scores += [(-score, i)] if score else []
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)}
    return found


def test_ties_nulls_and_long_texts(spark):
    r = random.Random(1)
    words = [f"w{int(r.paretovariate(0.7)) % 300}" for _ in range(5000)] + ["É", "é", "A1", "a1"]
    docs = [(i, " ".join(r.choices(words, k=r.choice([0, 1, 5, 40, 300])))) for i in range(600)]
    docs += [(i, "same text, a1") for i in range(1000, 1100)] + [(2000, None), (2001, "w1 " * 50_000)]
    queries = [(i, ", ".join(r.choices(words, k=12))) for i in range(15)] + [(90, "A1 same"), (91, None), (92, "unknown"), (93, "")]
    frames = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int"), spark.createDataFrame(queries, "item_id long, text string")
    for coordinates, block in ((1024, 4 << 20), (8, 100)):
        found = ranked_search(frames[0].repartition(5), frames[1], 20, coordinates, block)
        assert {tuple(x) for x in found.collect()} == brute(docs, queries, 20)


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a")]))
    assert [ranked_search(a, b).count() for a, b in ((none, one), (one, none), (none, none), (one, one))] == [0, 0, 0, 1]


def test_benchmark(spark, odd):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{odd}/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(x) for x in benchmark_neighbours(spark, odd).collect()} == brute(docs, items, 50)
