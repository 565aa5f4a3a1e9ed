"""Find and remove benchmark passages in training text.

The benchmark's word windows are hashed into a set that every task holds.  Each
text is scanned once with rolling windows; a hash that is in the set is verified
word by word before it counts.  Letters A-Z match in either case, and words are
runs of ASCII letters, digits and non-ASCII characters.

The set is broadcast, so its size is checked: a benchmark of more than
``block_bytes`` is split into blocks, and the texts are scanned once per block.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.textwords import Words, alphanumeric, each_slice
from voltlake.session import written
from voltlake.sources.tables import read_table

BLOCK_BYTES = 16 << 20
"""Benchmark text whose windows are held in memory at once."""

_FOUND = "struct<n_words:bigint,runs:array<struct<start:int,end:int>>,items:array<string>>"


def _window_text(words: Words, start: int, length: int) -> bytes:
    span = range(start, start + length)
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes().lower() for i in span)


class WindowSet:
    """The windows of benchmark items, by length; an item shorter than a window is one window."""

    def __init__(self, items: pa.Table, window: int):
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        hashes = defaultdict(set)
        names = items["item"].to_pylist()
        for name, text in zip(names, items["text"].combine_chunks() if len(names) else []):
            for words in each_slice(pa.array([text.as_py()], pa.binary()), alphanumeric(), fold=True):
                length = min(window, len(words.hashes))
                if length:
                    for at, value in zip(*words.window_hashes(length)):
                        hashes[length].add(int(value))
                        self.items[_window_text(words, at, length)].add(name)
        self.hashes = {length: np.array(sorted(found), np.uint64) for length, found in hashes.items()}
        self.first_bits = {}
        for length, found in self.hashes.items():
            self.first_bits[length] = np.zeros(1 << 20, bool)
            self.first_bits[length][found >> np.uint64(44)] = True

    def hits(self, words: Words) -> list[tuple[int, int, set[str | None]]]:
        """First word, length and items of every benchmark window in the texts."""
        found = []
        for length, known in self.hashes.items():
            at, value = words.window_hashes(length)
            likely = np.flatnonzero(self.first_bits[length][value >> np.uint64(44)])
            place = np.searchsorted(known, value[likely])
            likely = likely[known[np.minimum(place, len(known) - 1)] == value[likely]]
            for start in at[likely].tolist():
                items = self.items.get(_window_text(words, start, length))
                if items:
                    found.append((start, length, items))
        return found


def _scan(texts: pa.Array, windows: WindowSet) -> pa.Array:
    sizes, runs, items = [], [], []
    for words in each_slice(texts, alphanumeric(), fold=True):
        depth = np.zeros(len(words.hashes) + 1, np.int32)
        by_text = defaultdict(set)
        for start, length, names in windows.hits(words):
            depth[start] += 1
            depth[start + length] -= 1
            by_text[int(np.searchsorted(words.first, start, "right")) - 1] |= names
        hit = np.cumsum(depth) > 0
        for text, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            sizes.append(high - low)
            names = by_text.get(text, ())
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]))).tolist() if text in by_text else []
            runs.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            items.append(sorted(n for n in names if n is not None))
    run = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(runs, run), pa.array(items, pa.list_(pa.string()))], ["n_words", "runs", "items"]
    )


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each row as ``row``, with what was found in it as ``found``.

    ``found`` holds ``n_words``, ``n_hit`` (words inside benchmark windows),
    ``runs`` (first word and end of the stretches hit) and ``items`` (ids as
    sorted strings).  A null text has no words.  A benchmark item without an id
    marks words but is not listed; items with one id count once.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    tagged = docs.select(F.struct("*").alias("row"), F.array().cast(f"array<{_FOUND}>").alias("found"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet(part, window))
        scan = F.arrow_udf(lambda texts, windows=windows: _scan(texts, windows.value), _FOUND).asNondeterministic()
        text = F.col("row").getField(text_column).cast("binary")
        tagged = tagged.select("row", F.concat("found", F.array(scan(text))).alias("found"))
        if blocks > 1:
            tagged = written(tagged, "scanned")
    return tagged.select("row", _merged(F.col("found")).alias("found"))


def _merged(found: Column) -> Column:
    """What all blocks of the benchmark found in one text."""
    runs = F.flatten(F.transform(found, lambda x: x["runs"]))
    words = F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["start"], r["end"] - 1))))
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.size(words).cast("long").alias("n_hit"),
        runs.alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda x: x["items"])))).alias("items"),
    )


def is_contaminated(found: Column, words_per_hit: int = 20) -> Column:
    """Whether at least one in ``words_per_hit`` words belongs to a benchmark window."""
    return (found["n_hit"] > 0) & (words_per_hit * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 13, words_per_hit: int = 20) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    found = find_benchmark(docs, benchmark, text_column, window)
    return found.filter(~is_contaminated(F.col("found"), words_per_hit)).select("row.*")


def cut_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 13) -> DataFrame:
    """All rows, with benchmark words cut from the text and the rest left as it is."""

    @F.arrow_udf("binary")
    def without(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts, runs.to_pylist()):
            body = text.as_buffer().to_pybytes() if text.is_valid else None
            if cut:
                (words,) = each_slice(pa.array([body], pa.binary()), alphanumeric())
                edges = [(int(words.start[r["start"]]), int(words.end[r["end"] - 1])) for r in sorted(cut, key=lambda r: r["start"])]
                kept, at = [], 0
                for a, b in edges:
                    kept.append(body[at : max(a, at)])
                    at = max(b, at)
                body = b"".join([*kept, body[at:]])
            out.append(body)
        return pa.array(out, pa.binary())

    found = find_benchmark(docs, benchmark, text_column, window)
    text = without(F.col("row")[text_column].cast("binary"), F.col("found.runs")).cast("string")
    return found.select(*(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document belongs to benchmark items, and which."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
    )
