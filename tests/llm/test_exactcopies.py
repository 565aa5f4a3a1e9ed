"""Exact copies against plain grouping, within a batch and across batches."""

from __future__ import annotations

import hashlib
import uuid

from voltlake.llm.exactcopies import create_index, deduplicate, drop_copies, exact_copies
from voltlake.session import new_folder

SCHEMA = "doc_id long, text string, kept string, digest int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def new_index(spark) -> str:
    name = f"test_digests_{uuid.uuid4().hex}"
    create_index(spark, name, new_folder(spark, "test-index"), buckets=4)
    return name


def batch(spark, rows):
    return spark.createDataFrame([(i, t, "", 1) for i, t in rows], SCHEMA)


def test_largest_id_stays_and_only_ascii_case_is_ignored(spark):
    texts = ["Ab", "aB", "É", "é", None, "", "x", "ab "]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate(batch(spark, enumerate(texts)), new_index(spark)).collect()}
    assert found == {
        0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (3, 1, True),
        4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True),
    }


def test_later_batches_keep_what_the_index_has(spark):
    index = new_index(spark)
    assert deduplicate(batch(spark, [(5, "a"), (6, "b")]), index).filter("kept").count() == 2
    rows = {(r.doc_id, r.keep_id, r.kept) for r in deduplicate(batch(spark, [(9, "A"), (8, "c"), (7, "c")]), index).collect()}
    assert rows == {(9, 5, False), (8, 8, True), (7, 8, False)}
    assert spark.table(index).count() == 3


def test_a_repeated_batch_keeps_the_same_rows(spark):
    index = new_index(spark)
    deduplicate(batch(spark, [(1, "old")]), index, batch="first")
    rows = [(2, "a"), (3, "A"), (4, "old"), (5, "b")]
    for _ in range(3):  # as after a stop between the index and the result
        found = deduplicate(batch(spark, rows).repartition(3), index, batch="second").filter("kept").collect()
        assert {r.doc_id for r in found} == {3, 5}
        assert {r.doc_id for r in drop_copies(batch(spark, rows), index, batch="second").collect()} == {3, 5}
    assert deduplicate(batch(spark, rows), index, batch="third").filter("kept").count() == 0
    assert spark.table(index).count() == 3


def test_one_row_stays_when_ids_repeat_or_are_missing(spark):
    rows = deduplicate(batch(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]), new_index(spark)).collect()
    assert sorted((r.digest, r.keep_id, r.doc_id or 0) for r in rows if r.kept) == sorted(
        (hashlib.sha256(t).digest(), i, i or 0) for t, i in ((b"a", 1), (b"b", None))
    )
    assert len(rows) == 5


def test_empty_table(spark):
    assert deduplicate(batch(spark, []), new_index(spark)).count() == 0


def test_documents(spark, sf01):
    docs = {r.doc_id: (r.text or "").translate(FOLD) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    last, size = {}, {}
    for i, text in sorted(docs.items()):
        last[text], size[text] = i, size.get(text, 0) + 1
    for r in exact_copies(spark, sf01).collect():
        text = docs[r.doc_id]
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept) == (last[text], size[text], r.doc_id == last[text])
