"""Passage removal against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter

from voltlake.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, chunk string"


def plain(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    """Count all windows in memory and drop the words of those seen twice."""
    split = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts with shared runs of every length around the window."""
    r = random.Random(seed)
    word = lambda: r.choice(["a", "bb", "éa", "c.", " d", "ee\x1f"]) + str(r.randrange(40))
    shared = [[word() for _ in range(n)] for n in (5, 6, 7, 8, 15, 40)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one"]
    for _ in range(120):
        words = []
        for _ in range(r.randrange(5)):
            words += [word() for _ in range(r.randrange(9))]
            if r.random() < 0.6:
                words += r.choice(shared)
        texts.append("".join(w + r.choice([" ", "  ", "\n", "\t "]) for w in words))
    texts.append(" ".join(["same"] * 500))
    texts.append(" ".join(word() for _ in range(30000)))
    return texts + texts[7:12]


def check(spark, texts, window, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeats(docs, window=window, **options).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts, window)


def test_removes_exactly_the_repeated_windows(spark):
    check(spark, made_up_texts(1), 7)
    check(spark, made_up_texts(2), 8, chunk_bytes=2000)


def test_repeated_and_missing_ids_are_separate_texts(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, "a b", ""), (None, None, "")], SCHEMA)
    rows = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect())
    assert rows == [(0, 0, 0, ""), (0, 2, 0, "a b"), (1, 50, 50, ""), (1, 50, 50, "")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
