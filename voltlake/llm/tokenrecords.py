"""Write token ids as length-delimited binary records, and read them in any order.

A record file is a row of frames.  All numbers are little-endian:

    length of the payload   8 bytes
    checksum of the length  4 bytes
    payload                 1 byte with the width of an id, 2 or 4, and then the ids
    checksum of the payload 4 bytes

A checksum is a CRC-32 that is masked, so that a payload which itself holds
checksums stays well protected.  The frames need no index to be read from the
start.  For shuffled reads, a Parquet table beside the files says where each
sequence lies.  Only files named there belong to the result: a task that was lost
or repeated may leave a file that no row of the index names.

Files are written by the tasks themselves, so the folder must be one that
``pyarrow.fs`` can open on every executor, such as a shared mount, HDFS or S3.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltlake.session import new_folder
from voltlake.sources.tables import read_table

HEAD, TAIL = 12, 4
"""Bytes of a frame before and after the payload."""

REMEMBERED_WORDS = 400_000
"""Encoded words that a worker keeps, which bounds its memory."""

TEXT_AT_ONCE = 1 << 20
"""Characters that are encoded together, unless a single text has more."""

BYTES_AT_ONCE = 8 << 20
"""Neighbouring records are read together up to this size."""

# Words with the white space before them.  Every cut falls between a letter or digit and a punctuation mark,
# or before a space or line break that follows another character, and so never inside a token.
_WORD = re.compile(r" ?[^\W_]+(?=[ \n.,;:!?]|\Z)|\n(?=[^\W_])|\s*\S+(?:[^\S \n]\s*(?:\S+|\Z))*|\s+")

# White space before a space belongs to it; texts that have some are not cut at spaces.
_SPACES = [chr(i) + " " for i in range(0x3001) if chr(i).isspace()]
_ASCII_SPACES = [pair for pair in _SPACES if pair.isascii()]

INDEX = "file string, number int, offset long, bytes long, first_token long, n_tokens long"
_INDEX_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A payload with its length and checksums."""
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        [length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little")]
    )


def unframe(data: bytes | memoryview) -> Iterator[bytes]:
    """The payloads of consecutive frames; raises ``ValueError`` if any byte was changed or is missing."""
    at, data = 0, memoryview(data)
    while at < len(data):
        length = data[at : at + 8]
        if len(length) < 8 or masked_checksum(length) != int.from_bytes(data[at + 8 : at + HEAD], "little"):
            raise ValueError(f"the length of the record at byte {at} is damaged")
        end = at + HEAD + int.from_bytes(length, "little")
        payload = bytes(data[at + HEAD : end])
        if end + TAIL > len(data) or masked_checksum(payload) != int.from_bytes(data[end : end + TAIL], "little"):
            raise ValueError(f"the record at byte {at} is damaged")
        yield payload
        at = end + TAIL


def _looked_up(known: dict[str, bytes], parts: list[str], find: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """The ids of each string; ``find`` encodes those that are not known, which are remembered while there is room."""
    found = list(map(known.get, parts))
    new = list({part for part, ids in zip(parts, found) if ids is None})
    if new:
        fresh = dict(zip(new, find(new)))
        found = [fresh[part] if ids is None else ids for part, ids in zip(parts, found)]
        if len(known) < REMEMBERED_WORDS:
            known.update(fresh)
    return found


def _joined(ids: list[bytes], sizes: Iterable[int]) -> list[bytes]:
    ends = list(accumulate(sizes, initial=0))
    return [b"".join(ids[low:high]) for low, high in zip(ends, ends[1:])]


class TextEncoder:
    """Ids of texts under a tokenizer file of the ``tokenizers`` library.

    A byte-level tokenizer never joins a space to the word before it.  So texts are
    cut at spaces, and what follows a space is encoded once and then remembered.
    What is new is cut further into words and punctuation, which recur more often.
    With any other tokenizer, whole texts are encoded.
    """

    def __init__(self, description: str, end_id: int = 0):
        self.description, self.end_id = description, end_id
        self.after_space: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return TextEncoder, (self.description, self.end_id)

    @classmethod
    def load(cls, file: str, end_id: int = 0) -> TextEncoder:
        with open(file, encoding="utf-8") as f:
            return cls(f.read(), end_id)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Built on first use, so that only workers hold it."""
        return Tokenizer.from_str(self.description)

    @cached_property
    def code(self) -> str:
        """How ``array`` names the least width that holds every id."""
        return "H" if max(self.tokenizer.get_vocab_size(), self.end_id + 1) <= 1 << 16 else "I"

    @cached_property
    def by_word(self) -> bool:
        rules = json.loads(self.description)
        split = rules.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        added = rules.get("added_tokens") or []
        simple = all(re.fullmatch(r"<\|\w+\|>", t["content"]) and not t["lstrip"] and not t["rstrip"] for t in added)
        return plain and simple and not rules.get("normalizer")

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_words(self, words: list[str]) -> list[bytes]:
        """Words of ASCII letters go straight to the merges, which write the space before a word as ``Ġ``."""
        merges = self.tokenizer.model
        plain = [word.isascii() and (word[1:] if word[0] == " " else word).isalpha() for word in words]
        others = iter(self._library([word for word, simple in zip(words, plain) if not simple]))
        return [
            array(self.code, [t.id for t in merges.tokenize(word.replace(" ", "Ġ"))]).tobytes() if simple else next(others)
            for word, simple in zip(words, plain)
        ]

    def _in_words(self, texts: list[str]) -> list[bytes]:
        cut = [_WORD.findall(text) for text in texts]
        return _joined(_looked_up(self.words, [word for words in cut for word in words], self._new_words), map(len, cut))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, in the machine's order."""
        if not self.by_word:
            return self._library(texts)
        heads, rest, sizes = [], [], []
        for text in texts:
            spaces = _ASCII_SPACES if text.isascii() else _SPACES
            head, *parts = [text] if any(pair in text for pair in spaces) else text.split(" ")
            heads.append(head)
            rest += parts
            sizes.append(len(parts))
        tails = _looked_up(self.after_space, rest, lambda parts: self._in_words([" " + part for part in parts]))
        return [head + tail for head, tail in zip(self._in_words(heads), _joined(tails, sizes))]


def _encoded(texts: pa.Array, encoder: TextEncoder) -> Iterator[bytes]:
    """The ids of each text; a few texts are encoded together."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= TEXT_AT_ONCE:
            yield from encoder.encode(held)
            held, size = [], 0
    yield from encoder.encode(held)


def write_records(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode texts, write their ids as records under ``folder``, and return the offset index.

    Each text gives one record: its ids and ``end_id``; a null or empty text gives
    ``end_id`` alone.  Records follow the order of the ids, nulls first, over all
    files by ``number`` and within each.  Rows that repeat an id all get a record.
    The index has the id, ``file``, ``number``, ``offset`` and ``bytes`` of the frame,
    ``first_token`` (tokens of all records before it) and ``n_tokens``.  Other
    columns are ignored.  No rows give no files and an empty index.
    """
    spark, encoder = docs.sparkSession, docs.sparkSession.sparkContext.broadcast(TextEncoder.load(tokenizer_file, end_id))
    target = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        number, stream, at, tokens = TaskContext.get().partitionId(), None, 0, 0
        name = f"part-{number:06d}-{uuid.uuid4().hex}.records"
        for batch in batches:
            if stream is None:
                store, path = fs.FileSystem.from_uri(target)
                store.create_dir(path, recursive=True)
                stream = store.open_output_stream(f"{path}/{name}")
            end = array(encoder.value.code, [end_id])
            width, rows = bytes([end.itemsize]), []
            for ids in _encoded(batch.column(1), encoder.value):
                record = frame(b"".join([width, ids, end.tobytes()]))
                stream.write(record)
                n = len(ids) // end.itemsize + 1
                rows.append((name, number, at, len(record), tokens, n))
                at, tokens = at + len(record), tokens + n
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(_INDEX_TYPES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)
        if stream is not None:
            stream.close()

    names = ["id", *(column.split()[0] for column in INDEX.split(", "))]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    index_folder = f"{target}/index"
    ordered.mapInArrow(write, f"id {kind}, {INDEX}").write.parquet(index_folder)
    index = spark.read.parquet(index_folder)
    sizes = index.groupBy("number").agg(F.sum("n_tokens").alias("n")).orderBy("number").collect()  # one row per file
    starts = zip((r.number for r in sizes), accumulate((r.n for r in sizes), initial=0))
    before = F.broadcast(spark.createDataFrame(list(starts), "number int, before long"))
    return index.join(before, "number").select(
        F.col("id").alias(id_column), "file", "number", "offset", "bytes", (F.col("before") + F.col("first_token")).alias("first_token"), "n_tokens"
    )


def token_ids(payload: bytes) -> np.ndarray:
    """The ids of one record."""
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


def _runs(files: list[str], offsets: list[int], sizes: list[int]) -> Iterator[tuple[int, int]]:
    """First and end of the rows whose records lie side by side in one file."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        follows = i > first and files[i] == files[i - 1] and offsets[i] == offsets[i - 1] + sizes[i - 1]
        if i > first and (not follows or held + size > BYTES_AT_ONCE):
            yield first, i
            first, held = i, 0
        held += size
    if sizes:
        yield first, len(sizes)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The rows of an offset index with the ``tokens`` read from the files, as bytes, 4 for each id.

    The index may be filtered, sampled or shuffled first: every record is fetched
    by its offset, and records that lie side by side are fetched together.  A
    damaged record raises ``ValueError``.
    """
    target = folder.rstrip("/")
    names = [*index.columns, "tokens"]
    places = [names.index(c) for c in ("file", "offset", "bytes")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            files, offsets, sizes = (batch.column(i).to_pylist() for i in places)
            for first, end in _runs(files, offsets, sizes):
                if files[first] != name:
                    store, path = fs.FileSystem.from_uri(target)
                    name, source = files[first], store.open_input_file(f"{path}/{files[first]}")
                data = source.read_at(sum(sizes[first:end]), offsets[first])
                part = pa.array([token_ids(payload).astype("<u4").tobytes() for payload in unframe(data)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, part], names)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{columns}, tokens binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as records, and describe what the files hold."""
    target = new_folder(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_records(read_table(spark, folder, "documents"), tokenizer, target, end_id=2)
    return read_records(index, target).select(
        "doc_id",
        F.col("first_token").alias("start"),
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
