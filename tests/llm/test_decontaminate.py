"""Benchmark hits against a plain search of every window."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from voltlake.llm.decontaminate import benchmark_contamination, cut_benchmark, drop_contaminated, find_benchmark

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def plain(texts, items, window=13):
    """For each text: number of words, of words hit, and the items found."""
    index = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            index.setdefault(tuple(w[i : i + window]), set()).add(item)
    lengths = {len(k) for k in index}
    out = []
    for text in texts:
        w, hit, names = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in index:
                    hit.update(range(i, i + n))
                    names |= index[tuple(w[i : i + n])]
        out.append((len(w), len(hit), sorted(str(n) for n in names if n is not None)))
    return out


def made_up(seed):
    """Invented texts that quote invented benchmark items whole or in part."""
    r = random.Random(seed)
    word = lambda: r.choice(["ab", "É", "x9", "Q", "é"]) + str(r.randrange(30))
    items = [(i, " ".join(word() for _ in range(r.choice([0, 1, 3, 12, 13, 14, 40])))) for i in range(25)] + [(None, "zz yy xx"), (3, None), (4, "zz yy")]
    texts = [None, "", "!!", "zz yy xx"]
    for _ in range(80):
        parts = [" ".join(word() for _ in range(r.randrange(30)))]
        if r.random() < 0.7:
            w = r.choice(items)[1]
            w = (w or "").split()
            a = r.randrange(len(w) + 1)
            parts += [", ".join(w[a:]).upper() if r.random() < 0.5 else "-".join(w), word()]
        texts.append("\n".join(parts))
    return texts, items


def test_hits_equal_a_plain_search(spark):
    for seed, block in ((1, 1 << 20), (2, 300)):
        texts, items = made_up(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, found string")
        bench = spark.createDataFrame(items, "item_id int, text string")
        rows = find_benchmark(docs, bench, block_bytes=block).select("row.doc_id", "found.*").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in sorted(rows, key=lambda r: r.doc_id)] == [
            (n, h, sorted(names)) for n, h, names in plain(texts, items)
        ]


def test_removal_of_rows_and_of_spans(spark):
    item = " ".join(f"w{i}" for i in range(13))
    clean = " ".join(f"c{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"Say: {item.upper()}!", "a"), (2, f"{clean} {item}.", "b"), (3, None, None)], "doc_id int, text string, row string")
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert {r.doc_id: r.text for r in cut_benchmark(docs, bench).collect()} == {1: "Say: !", 2: f"{clean} .", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    bench = spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark(docs, bench).select("found.n_hit").first()[0] == 0
    assert find_benchmark(docs.limit(0), bench).count() == 0


def test_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").select("item_id", "text").collect()]
    expected = {}
    for d, (n, hit, names) in zip(docs, plain([d.text for d in docs], items)):
        expected[d.doc_id] = (n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0 and 20 * hit >= n)
    found = benchmark_contamination(spark, sf01)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert found.filter(F.col("contaminated")).count() > 0
