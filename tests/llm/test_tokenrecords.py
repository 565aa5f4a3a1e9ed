"""Token records against whole-text encoding, exact round trips, and damaged files."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltlake.llm.tokenrecords import TextEncoder, document_tokens, frame, read_records, unframe, write_records
from voltlake.session import new_folder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(texts: list[str | None], end: int) -> list[list[int]]:
    return [e.ids + [end] for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def made_up_texts(n: int) -> list[str]:
    r = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "中", "\t", "<|endoftext|>", "1", "==", "\U0001f600", "'s", "'", "\0", ".", "\x1c", "\xa0", "_", "²"]
    return ["".join(r.choice(parts) for _ in range(r.randrange(20))) for _ in range(n)]


def test_words_give_the_ids_of_whole_texts():
    texts = made_up_texts(5000)
    encoder = TextEncoder.load(FILE)
    assert encoder.by_word and encoder.encode(texts) == encoder._library(texts)


def test_other_tokenizers_get_whole_texts():
    encoder = TextEncoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert not encoder.by_word and encoder.encode(["A b", ""]) == encoder._library(["A b", ""])


def test_frames():
    payloads = [b"", b"abcd", b"x" * 1000]
    data = b"".join(map(frame, payloads))
    assert list(unframe(data)) == payloads
    for at in (0, 9, 16, 30, len(data) - 1):
        damaged = data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :]
        with pytest.raises(ValueError):
            list(unframe(damaged))
    with pytest.raises(ValueError):
        list(unframe(data[:-1]))


def test_records_follow_the_ids_and_can_be_read_in_any_order(spark):
    texts = [*made_up_texts(200), None, "", "long " * 100_000, "same", "same"]
    rows = [(i * 7 % 211, t, "x", 1) for i, t in enumerate(texts)]
    folder = new_folder(spark, "test-records")
    index = write_records(spark.createDataFrame(rows, "doc_id long, text string, file string, bytes int"), FILE, folder, end_id=2)
    in_order = sorted(rows)
    ids, start = expected([t for _, t, _, _ in in_order], 2), 0
    found = {r.doc_id: r for r in read_records(index.orderBy(F.rand(3)), folder).collect()}
    assert len(found) == len(rows)
    for (doc_id, *_), own in zip(in_order, ids):
        tokens = b"".join(i.to_bytes(4, "little") for i in own)
        assert (found[doc_id].first_token, found[doc_id].n_tokens, bytes(found[doc_id].tokens)) == (start, len(own), tokens)
        start += len(own)
    assert read_records(index.filter("doc_id = 3"), folder).count() == 1


def test_empty_table(spark):
    folder = new_folder(spark, "test-records")
    index = write_records(spark.createDataFrame([], "doc_id long, text string"), FILE, folder, end_id=2)
    assert read_records(index, folder).count() == 0


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_tokens(spark, odd).collect()}
    start = 0
    for doc, ids in zip(docs, expected([d.text for d in docs], 2)):
        assert found[doc.doc_id] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
