"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from voltlake.llm.pieces import SPACE, _occurrence_keys, decode, encode, load


@pytest.fixture(scope="module")
def vocabulary():
    return load()


def made_up_texts() -> list[str]:
    r = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "中", "ing", "\t", "<s>", "1", "==", "\U0001f600", "é", "\0", "x" * 50]
    return ["", " ", *("".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(2000))]


def test_without_dropout_equals_the_library(vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for t in made_up_texts() if "\0" not in t]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == library.encode(texts)


def test_round_trip_with_dropout(vocabulary):
    texts = [*made_up_texts(), SPACE, f"a{SPACE} b {SPACE * 2}", "a" * 100_000, "word " * 50_000]
    for dropout in (0.0, 0.1, 1.0):
        assert [vocabulary.decode(ids) for ids in vocabulary.encode(texts, 5, dropout)] == texts


def test_seeds_vary_and_repeat(vocabulary):
    text = ["understanding international relationships"]
    found = [tuple(vocabulary.encode(text, seed, 0.3)[0]) for seed in range(30)]
    assert len(set(found)) > 10 and found == [tuple(vocabulary.encode(text, seed, 0.3)[0]) for seed in range(30)]


def test_each_occurrence_is_cut_on_its_own(vocabulary):
    word = " international"
    (ids,) = vocabulary.encode([(word * 3000)[1:]], 1, 0.1)
    ends = np.flatnonzero(np.char.endswith([vocabulary.texts[i].decode("utf-8", "replace") for i in ids], "l"))
    cuts = [tuple(x) for x in np.split(ids, ends + 1)[:-1]]
    whole = tuple(vocabulary.encode([word[1:]])[0])
    merges = len(word) - len(whole)
    assert len(cuts) == 3000 and len(set(cuts)) > 20
    assert cuts.count(whole) / 3000 > 0.9**merges - 0.04
    # the same word at the same place of other texts
    assert len({tuple(vocabulary.encode([f"international {i}"], 1, 0.1)[0][:3]) for i in range(300)}) > 5


def test_remembered_cuts_equal_new_ones(vocabulary):
    r = random.Random(4)
    words = ["international", "abA", "ab", "ab\x03", "\U0001f600\U0001f600ing", "x" * 60, *("".join(r.choice("theanior") for _ in range(9)) for _ in range(20))]
    texts = [" ".join(r.choices(words, k=500)) for _ in range(40)]
    for text, ids in zip(texts, vocabulary.encode(texts, 3, 0.3)):
        own, keys = text.split(" "), _occurrence_keys(text, 500, 3)
        expected = b"".join(vocabulary._numbered(vocabulary.segment(SPACE + w, int(k), 0.3)) for w, k in zip(own, keys))
        assert ids.tobytes() == expected


def test_words_side_by_side_equal_words_one_by_one(vocabulary):
    r = random.Random(2)
    words = [SPACE + "".join(r.choice("theanior") for _ in range(r.randrange(1, 30))) for _ in range(1000)]
    symbols, size = vocabulary.merges.segment(words, 77, 1 << 30)
    ids = np.split(vocabulary.by_rank[symbols], np.cumsum(size)[:-1])
    assert [i.tolist() for i in ids] == [[vocabulary.ids[p] for p in vocabulary.segment(w, 77, 0.25)] for w in words]


def test_columns(spark, vocabulary):
    docs = spark.createDataFrame([("a b",), (None,), ("",), ("ß\n" * 30_000,)], "text string")
    found = docs.select("text", encode(spark, F.col("text"), vocabulary, 1, 0.1).alias("x"))
    rows = found.select("text", "x.*", decode(spark, F.col("x.ids"), vocabulary).alias("back")).collect()
    assert all(r.lossless and r.back == (r.text or "") for r in rows)
    assert docs.limit(0).select(encode(spark, F.col("text"), vocabulary)).count() == 0
