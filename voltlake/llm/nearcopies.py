"""Group near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, or 8 positional bytes.  Two fingerprints that differ
in at most ``max_bits`` bits share at least ``8 - max_bits`` of them.  An
inverted index finds such pairs: a posting holds the fingerprints that share the
bytes at some positions, pairs within a posting are tallied by the positional
bytes they share, and pairs with enough are verified bit by bit.

A posting on one byte would hold one in 256 fingerprints, so postings use
several positions at once, chosen so that no admissible pair escapes.  Where a
posting still holds many fingerprints, listing its pairs would grow with their
square.  Its members meet at *meeting points* instead: every value at most half
the distance away from a member.  At most 65 fingerprints can meet at one point.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.choice import choose_rows
from voltlake.llm.components import components
from voltlake.session import written
from voltlake.sources.tables import read_table

LARGE_POSTING = 200
"""Postings with more fingerprints than this are linked through meeting points."""

_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    split = text.lower().split()
    if len(split) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(split), _SEED)] if split else []
    joined = b" ".join(split)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    start, end = [0, *(gaps[: len(gaps) - words + 1] + 1).tolist()], [*gaps[words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], _SEED) for a, b in zip(start, end)]


def _majority(hashes: list[int]) -> int:
    """The bits that are set in more than half of the hashes."""
    values = np.array(hashes, np.uint64)
    blocks = np.arange(0, len(values), 255)  # a lane of one byte counts up to 255
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((values >> np.uint64(bit)) & _LANES, blocks)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(values), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without words."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = (_shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts)
        return pa.array(np.array([_majority(x) if x else 0 for x in found], np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _position_masks(max_bits: int) -> list[int]:
    """Byte positions of each posting: any ``max_bits`` positions are avoided by one of them."""
    groups = [sum(0xFF << 8 * p for p in range(g, 8, max_bits + 2)) for g in range(max_bits + 2)]
    return [_signed(a | b) for a, b in combinations(groups, 2)]


def _meeting_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints at most ``max_bits`` (1 or 2) apart, without listing pairs."""
    points = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << b)) for b in range(64)))
    met = members.select("f", F.explode(points).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("point"))
    groups = met.groupBy("point").agg(F.collect_list("f").alias("near")).filter(F.size("near") > 1)
    if max_bits == 2:
        return groups.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a < b").distinct()
    pairs = groups.filter(F.array_contains("near", F.col("point")))
    return pairs.select(F.col("point").alias("a"), F.explode("near").alias("b")).filter("a <> b").distinct()


def link(fingerprints: DataFrame, max_bits: int = 2, large_posting: int = LARGE_POSTING) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``f`` at most ``max_bits`` apart."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    masks = F.array(*(F.struct(F.lit(i).alias("positions"), F.lit(m).alias("mask")) for i, m in enumerate(_position_masks(max_bits))))
    postings = written(
        fingerprints.select("f", F.inline(masks)).select("positions", F.col("f").bitwiseAND(F.col("mask")).alias("bytes"), "f"), "postings"
    )
    sizes = postings.groupBy("positions", "bytes").count().filter("count > 1")
    sized = written(postings.join(sizes, ["positions", "bytes"]), "shared-postings")
    small, large = sized.filter(F.col("count") <= large_posting), sized.filter(F.col("count") > large_posting)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(((F.shiftrightunsigned(differ, 8 * p).bitwiseAND(F.lit(255))) == 0).cast("int") for p in range(8))
    pairs = (
        small.select("positions", "bytes", F.col("f").alias("a"))
        .join(small.select("positions", "bytes", F.col("f").alias("b")), ["positions", "bytes"])
        .filter((F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & (F.bit_count(differ) <= max_bits))
        .select("a", "b")
    )
    return pairs.unionByName(_meeting_links(large.select("f").distinct(), max_bits))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """For every row its id, ``fingerprint``, ``component_id`` and ``text_key``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` bits; null ids are passed over unless a component has no other.
    Texts without words have fingerprint 0 and are linked like any other.
    ``text_key`` is a hash of the exact text.  Other columns are ignored.
    """
    text = F.col(text_column)
    rows = written(
        docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), fingerprint(text, shingle).alias("f")), "fingerprints"
    )
    distinct = written(rows.groupBy("f").agg(F.min("id").alias("least")), "distinct-fingerprints")
    found = components(link(distinct.select("f"), max_bits))
    member = written(
        distinct.join(found, distinct.f == found.node, "left").select("f", "least", F.coalesce("component", "f").alias("component")), "members"
    )
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = written(member.join(least, "component").select("f", "component", "component_id"), "groups")
    return rows.join(groups, "f").select(
        F.col("id").alias(id_column), F.col("f").alias("fingerprint"), "component_id", "component", "text_key"
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The row with the smallest id of each group, with its columns unchanged; a null id comes last."""
    found = near_copies(docs, id_column, text_column, shingle, max_bits)
    by_text = found.groupBy("component", F.col(id_column).alias("id"), "text_key").agg(F.count(F.lit(1)).alias("copies"))
    first = by_text.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key", "copies")).alias("first"))
    return choose_rows(docs, first.select("first.id", "first.text_key", "first.copies"), id_column, text_column)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
