"""Remove passages whose exact word sequence occurs more than once in a corpus.

A *window* is a run of ``window`` consecutive words of one text.  Every word
covered by a window that also starts somewhere else, in the same or another
text, is removed.  Repeats are found from fixed anchors and then extended:

1. Each text is cut into non-overlapping blocks of half a window, so every
   window contains a whole block.  The blocks form the index; every rolling run
   of words of the same length probes it.
2. Only windows around a block that was hit can repeat.  Their own hashes are
   compared across the corpus, which extends each hit word by word to the full
   length of the exact repeat.

Texts are dealt into chunks of bounded size and hashes into buckets.  A chunk
sends a bucket each of its distinct hashes once, packed into one row, so a
passage shared by many texts costs one hash per chunk, and no pairs of texts are
ever listed.  Blocks are compared by about 32 bits plus the bucket, which may
only admit extra candidates; windows are compared by 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.llm.textwords import Words, each_slice, space_separated, window_hashes
from voltlake.sources.tables import read_table

CHUNK_BYTES = 8 << 20
"""Text handled by one task at a time; a larger value sends fewer, longer rows."""

_REQUEST = "bucket int, chunk int, hashes binary, asked binary"
_REPLY = "chunk int, step int, bucket int, hit binary"
_HIGH = np.uint64(32)


class _Chunk:
    """The words of all texts of one chunk and what is known about their repeats."""

    def __init__(self, texts: pa.ChunkedArray, window: int, buckets: int):
        self.slices: list[Words] = [
            w for part in texts.chunks for w in each_slice(part, space_separated())
        ]
        sizes = [np.diff(w.first) for w in self.slices]
        self.first = np.concatenate([[0], np.cumsum(np.concatenate([*sizes, [0]]))[:-1]]).astype(np.int64)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *(w.hashes for w in self.slices)])
        self.window, self.block, self.buckets = window, (window + 1) // 2, buckets
        self.text_start = np.repeat(self.first[:-1], np.diff(self.first))

    def _parts(self, keys: np.ndarray) -> list[tuple[int, slice]]:
        """Buckets of sorted keys; each holds a contiguous range of them."""
        bucket = ((keys >> _HIGH) * np.uint64(self.buckets)) >> _HIGH
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(keys)]])
        return [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of all rolling runs; which are blocks to ask about; which repeat here; where each block is."""
        at, value = window_hashes(self.hashes, self.first, self.block)
        keys, times = np.unique(value, return_counts=True)
        aligned = (at - self.text_start[at]) % self.block == 0
        place = np.searchsorted(keys, value[aligned])
        asked = np.zeros(len(keys), bool)
        asked[place] = True
        return keys, asked & (times == 1), times > 1, np.stack([at[aligned], place])

    def candidates(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window around a block that occurs elsewhere."""
        keys, asked, repeated, (at, place) = self.blocks()
        repeated |= self._answers(replies, 1, keys, asked)
        hit = np.zeros(len(self.hashes) + self.block, bool)
        hit[at] = repeated[place]
        start, value = window_hashes(self.hashes, self.first, self.window)
        inside = start - self.text_start[start]
        near = hit[start + (-inside) % self.block]
        return start[near], value[near]

    def covered(self, replies: pa.Table) -> np.ndarray:
        """Which words lie in a window that occurs more than once."""
        start, value = self.candidates(replies)
        keys, place, times = np.unique(value, return_inverse=True, return_counts=True)
        repeated = (times > 1) | self._answers(replies, 2, keys, np.ones(len(keys), bool))
        start = start[repeated[place]]
        depth = np.zeros(len(self.hashes) + 1, np.int32)
        np.add.at(depth, start, 1)
        np.subtract.at(depth, start + self.window, 1)
        return np.cumsum(depth)[:-1] > 0

    def _answers(self, replies: pa.Table, step: int, keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
        given = {
            bucket: np.frombuffer(hit, np.uint8)
            for s, bucket, hit in zip(*(replies[c].to_pylist() for c in ("step", "bucket", "hit")))
            if s == step
        }
        found = np.zeros(len(keys), bool)
        for bucket, part in self._parts(keys):
            if bucket in given:
                places = part.start + np.flatnonzero(asked[part])
                found[places] = np.unpackbits(given[bucket], count=len(places))
        return found

    def requests(self, chunk: int, keys: np.ndarray, asked: np.ndarray, kind: type) -> pa.Table:
        parts = self._parts(keys)
        return pa.table(
            {
                "bucket": pa.array([b for b, _ in parts], pa.int32()),
                "chunk": pa.array([chunk] * len(parts), pa.int32()),
                "hashes": pa.array([keys[p].astype(kind).tobytes() for _, p in parts], pa.binary()),
                "asked": pa.array([np.packbits(asked[p]).tobytes() for _, p in parts], pa.binary()),
            }
        )


def _seen_twice(step: int, kind: type):
    """For one bucket: tell each chunk which of the hashes it asked about another chunk has too."""

    def reply(requests: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, kind) for x in requests["hashes"].to_pylist()]
        everything = np.sort(np.concatenate(sent))
        shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
        shared = np.append(shared, everything[:1])  # never empty; the extra last entry is not searched
        hits = []
        for keys, asked in zip(sent, requests["asked"].to_pylist()):
            wanted = keys[np.unpackbits(np.frombuffer(asked, np.uint8), count=len(keys)).astype(bool)]
            place = np.searchsorted(shared[:-1], wanted)
            hits.append(np.packbits((place < len(shared) - 1) & (shared[place] == wanted)).tobytes())
        return pa.table(
            {
                "chunk": requests["chunk"],
                "step": pa.array([step] * len(sent), pa.int32()),
                "bucket": requests["bucket"],
                "hit": pa.array(hits, pa.binary()),
            }
        )

    return reply


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.flatnonzero(keep)
    first = np.searchsorted(kept, words.first)
    size = words.end[kept] - words.start[kept] + 1
    last = first[1:][np.diff(first) > 0] - 1
    size[last] -= 1
    to = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(words.start[kept] - to[:-1], size) + np.arange(to[-1])
    out = words.data.take(source, mode="clip") if len(source) else np.empty(0, np.uint8)
    spaced = np.ones(len(kept), bool)
    spaced[last] = False
    out[to[1:][spaced] - 1] = 0x20
    offsets = to[first].astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes())]
    ).cast(pa.binary())


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """One row per text: its id, ``kept_text``, ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space and compared exactly.  A null or
    empty text has no words and an empty ``kept_text``; rows with equal or null
    ids are separate texts; an empty table gives an empty result.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(F.col(text_column)))).first()[0] or 0
    chunks = max(math.ceil(total / chunk_bytes), spark.sparkContext.defaultParallelism)
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    dealt = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn(
        "chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int")
    ).repartition(chunks, "chunk")
    by_chunk = dealt.groupBy("chunk")

    def probe(key: tuple, texts: pa.Table) -> pa.Table:
        chunk = _Chunk(texts["text"], window, chunks)
        keys, asked, _, _ = chunk.blocks()
        return chunk.requests(key[0].as_py(), keys, asked, np.uint32)

    def extend(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(texts["text"], window, chunks)
        keys = np.unique(chunk.candidates(replies)[1])
        return chunk.requests(key[0].as_py(), keys, np.ones(len(keys), bool), np.uint64)

    def strip(texts: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(texts["text"], window, chunks)
        covered, seen, kept = chunk.covered(replies), 0, []
        for words in chunk.slices:
            kept.append(_joined(words, ~covered[seen : seen + len(words.hashes)]))
            seen += len(words.hashes)
        gone = np.concatenate([[0], np.cumsum(covered)])
        return pa.table(
            {
                "id": texts["id"],
                "kept_text": pa.chunked_array(kept, pa.binary()),
                "n_words": np.diff(chunk.first),
                "n_removed": gone[chunk.first[1:]] - gone[chunk.first[:-1]],
            }
        )

    hits = by_chunk.applyInArrow(probe, _REQUEST).groupBy("bucket").applyInArrow(_seen_twice(1, np.uint32), _REPLY)
    repeats = (
        by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extend, _REQUEST)
        .groupBy("bucket").applyInArrow(_seen_twice(2, np.uint64), _REPLY)
    )
    result = T.StructType(
        [
            T.StructField("id", docs.schema[id_column].dataType),
            T.StructField("kept_text", T.BinaryType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    return by_chunk.cogroup(hits.unionByName(repeats).groupBy("chunk")).applyInArrow(strip, result).select(
        F.col("id").alias(id_column), F.col("kept_text").cast("string").alias("kept_text"), "n_words", "n_removed"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 or more words that the corpus repeats."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
