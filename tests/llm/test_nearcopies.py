"""Fingerprints, links and groups against plain pairwise comparison."""

from __future__ import annotations

import random

import pytest
import xxhash

from voltlake.llm.components import components
from voltlake.llm.nearcopies import link, near_copies, near_copy_groups

M64 = (1 << 64) - 1


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], max_bits: int) -> list[int]:
    """For each value the first position it is connected to, by comparing all pairs."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("max_bits,large_posting", [(1, 200), (2, 200), (1, 3), (2, 3)])
def test_links_connect_what_pairwise_comparison_connects(spark, max_bits, large_posting):
    r = random.Random(max_bits)
    values = {0, M64}
    for _ in range(12):
        value = r.getrandbits(64)
        for _ in range(25):
            values.add(value)
            value ^= sum({1 << r.randrange(64) for _ in range(r.choice([1, 1, 2, 3]))})
    values = sorted(values)
    edges = link(spark.createDataFrame([(signed(v),) for v in values], "f long"), max_bits, large_posting).collect()
    place = {signed(v): i for i, v in enumerate(values)}
    assert all(((a ^ b) & M64).bit_count() <= max_bits for a, b in edges)
    group = list(range(len(values)))
    for a, b in edges:
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(values, max_bits)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 140)}


def test_odd_rows(spark):
    rows = [(3, None), (2, ""), (None, "A b c d"), (9, "a  B\nc d"), (9, "a b c d"), (5, "é"), (6, "É")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    found = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in near_copies(docs).collect())
    same = signed(plain_fingerprint("a b c d"))
    assert found == [
        (0, same, 9), (2, 0, 2), (3, 0, 2), (5, signed(plain_fingerprint("é")), 5),
        (6, signed(plain_fingerprint("É")), 6), (9, same, 9), (9, same, 9),
    ]
    assert near_copies(docs.limit(0)).count() == 0


def test_documents(spark, sf01):
    docs = sorted((r.doc_id, plain_fingerprint(r.text)) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect())
    group = plain_groups([f for _, f in docs], 2)
    expected = {i: (f"{f:016x}", docs[g][0]) for (i, f), g in zip(docs, group)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_copy_groups(spark, sf01).collect()} == expected
