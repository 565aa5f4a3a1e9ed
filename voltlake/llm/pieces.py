"""Encode text with a SentencePiece vocabulary of merges, and decode it without loss.

Encoding keeps an agenda of the neighbouring pieces that the vocabulary can
merge, best score first.  With dropout, each candidate taken from the agenda is
skipped if a hash says so that is keyed by the seed, the text and the place of the
word in it.  Every occurrence of a word is thus cut on its own, always in the same
way for the same seed, and all segmentations decode to the text itself.

A piece never reaches over the start of a word, so words are segmented one by
one.  A cut depends only on the word and on which of its candidates are skipped, so
it is remembered with both and serves every occurrence that skips the same ones.
Characters outside the vocabulary become byte
pieces.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.textwords import mix
from voltlake.sources.tables import read_table

SPACE = "▁"
REMEMBERED_WORDS = 900_000
"""Segmented words that a worker keeps, which bounds its memory."""

_WORD = re.compile(f" *[^ \n{SPACE}]+| +|\n|{SPACE}")
_NEVER = 1 << 30
_SLOT_BITS = 21

LONG_WORD = 40
"""Words of more characters than this are segmented one at a time."""

MOST_STEPS = 24
"""Words that take more candidates than this are cut anew whenever they skip one."""

WORDS_AT_ONCE = 20_000

TEXT_AT_ONCE = 1 << 20
"""Characters of text that are split into words at the same time, unless a single text has more."""


_STEP = 0x9E3779B97F4A7C15
_STEPS_AHEAD = np.arange(LONG_WORD, dtype=np.uint64)


def _skipped(keys: np.ndarray, step: int | np.ndarray, limit: int) -> np.ndarray:
    """Whether the candidate that each word takes at this step is skipped."""
    ahead = np.atleast_1d(step).astype(np.uint64) + np.uint64(1)
    return mix(keys + ahead * np.uint64(_STEP)) >> np.uint64(32) < np.uint64(limit)


@dataclass
class Vocabulary:
    """Pieces with their ids, and their ranks by score; ``texts`` has the bytes that each id stands for.

    ``known`` has the ids of remembered words, and ``steps`` how many candidates lead to them.  A word
    that skips some is remembered as the word followed by a line break and a character for each step it skips.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]
    known: dict[str, bytes] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ids, self.ranks, self.byte_ids, self.texts)

    @cached_property
    def merges(self) -> _Merges:
        """Built on first use, so that only workers hold its tables."""
        return _Merges(self.ranks)

    @cached_property
    def by_rank(self) -> np.ndarray:
        return np.array([self.ids[p] for p in self.ranks], np.int32)

    def segment(self, word: str, key: int = 0, dropout: float = 0.0) -> list[str]:
        """The pieces of one word, in which spaces are written as ``SPACE``; the agenda is a heap."""
        return self._segment(word, key, dropout)[0]

    def _segment(self, word: str, key: int, dropout: float) -> tuple[list[str], int]:
        """As ``segment``, and the number of candidates taken from the agenda."""
        parts, rank, limit = list(word), self.ranks, int(dropout * (1 << 32))
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(rank[p], i, i + 1, p) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in rank]
        heapq.heapify(agenda)
        step, skips = 0, []
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if after[left] != right or not parts[left] or parts[left] + parts[right] != piece:
                continue
            if limit and step % LONG_WORD == 0:
                skips = _skipped(np.uint64(key) + _STEPS_AHEAD * np.uint64(_STEP), step, limit).tolist()
            step += 1
            if limit and skips[(step - 1) % LONG_WORD]:
                continue
            parts[left], parts[right] = piece, ""
            after[left] = new = after[right]
            if new < len(parts):
                before[new] = left
                if (p := piece + parts[new]) in rank:
                    heapq.heappush(agenda, (rank[p], left, new, p))
            if (old := before[left]) >= 0 and (p := parts[old] + piece) in rank:
                heapq.heappush(agenda, (rank[p], old, left, p))
        return [p for p in parts if p], step

    def _numbered(self, pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return struct.pack(f"={len(ids)}i", *ids)

    def _cut(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[list[bytes], list[int]]:
        """Ids of each word under its own key, and its steps; the ordinary words all at once."""
        ids, steps = [b""] * len(words), [0] * len(words)

        def cut_alone(i: int) -> None:
            pieces, steps[i] = self._segment(words[i].replace(" ", SPACE), int(keys[i]), dropout)
            ids[i] = self._numbered(pieces)

        ordinary = []
        for i, word in enumerate(words):
            if word == SPACE:
                ids[i] = struct.pack("=3i", *(self.byte_ids[b] for b in SPACE.encode()))
            elif len(word) > LONG_WORD:
                cut_alone(i)
            else:
                ordinary.append(i)
        ordinary.sort(key=lambda i: len(words[i]))
        for start in range(0, len(ordinary), WORDS_AT_ONCE):
            part = ordinary[start : start + WORDS_AT_ONCE]
            symbols, size, taken = self.merges.run(
                [words[i].replace(" ", SPACE) for i in part], keys[part], int(dropout * (1 << 32))
            )
            ends = np.cumsum(size).tolist()
            plain = np.logical_and.reduceat(symbols < len(self.by_rank), np.cumsum(size) - size).tolist()
            found = self.by_rank[np.minimum(symbols, len(self.by_rank) - 1)].tobytes()
            for i, low, high, simple, n in zip(part, [0, *ends], ends, plain, taken.tolist()):
                if simple:
                    ids[i], steps[i] = found[4 * low : 4 * high], n
                else:
                    cut_alone(i)
        return ids, steps

    def encode(self, texts: list[str], seed: int = 0, dropout: float = 0.0) -> list[np.ndarray]:
        """Piece ids of each text."""
        ids, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= TEXT_AT_ONCE or end == len(texts):
                ids += self._encode_some(texts[start:end], seed, dropout)
                start, size = end, 0
        return ids

    def _encode_some(self, texts: list[str], seed: int, dropout: float) -> list[np.ndarray]:
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        words = [w for own in split for w in own]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.steps.clear()
        new = [word for word in set(words) if word not in self.known]
        ids, steps = self._cut(new, np.zeros(len(new), np.uint64), 0.0)
        self.known.update(zip(new, ids))
        self.steps.update(zip(new, steps))
        found = list(map(self.known.__getitem__, words))
        if dropout:
            keys = np.concatenate([np.empty(0, np.uint64), *(_occurrence_keys(t, len(own), seed) for t, own in zip(texts, split))])
            self._skip_merges(words, found, keys, dropout)
        ends = np.cumsum([0, *map(len, split)]).tolist()
        return [np.frombuffer(b"".join(found[low:high]), np.int32) for low, high in zip(ends, ends[1:])]

    def _skip_merges(self, words: list[str], found: list[bytes], keys: np.ndarray, dropout: float) -> None:
        """Replace the ids in ``found`` of every word that skips merges under its key."""
        limit, names, going = int(dropout * (1 << 32)), words, np.arange(len(words))
        last = np.full(len(words), -1)
        while len(going):
            steps = np.fromiter(map(self.steps.__getitem__, names), np.int64, len(names))
            last = _next_skip(keys[going], last, steps, limit)
            skips = np.flatnonzero(last >= 0)
            going, last = going[skips], last[skips]
            names = [f"{names[i]}\n{chr(step)}" for i, step in zip(skips.tolist(), last.tolist())]
            ids = list(map(self.known.get, names))
            for i, own in zip(going.tolist(), ids):
                found[i] = own
            known = np.fromiter((own is not None for own in ids), bool, len(ids))
            self._cut_anew(going[~known], words, found, keys, dropout)
            going, last, names = going[known], last[known], [name for name, own in zip(names, ids) if own is not None]

    def _cut_anew(self, places: np.ndarray, words: list[str], found: list[bytes], keys: np.ndarray, dropout: float) -> None:
        """Cut words under their keys, and remember them with the steps that they skipped."""
        names = [words[i] for i in places.tolist()]
        ids, steps = self._cut(names, keys[places], dropout)
        for i, own in zip(places.tolist(), ids):
            found[i] = own
        taken = np.array(steps, np.int64)
        few = np.flatnonzero(taken <= MOST_STEPS)
        step = np.arange(MOST_STEPS)
        skipped = _skipped(keys[places[few], None], step, int(dropout * (1 << 32))) & (step < taken[few, None])
        for row, column in zip(*(x.tolist() for x in np.nonzero(skipped))):
            names[few[row]] += f"\n{chr(column)}"
        for i in few.tolist():
            self.known[names[i]], self.steps[names[i]] = ids[i], steps[i]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _occurrence_keys(text: str, words: int, seed: int) -> np.ndarray:
    """A key for each word of a text, from the seed, the text and the word's place."""
    return mix(np.arange(words, dtype=np.uint64) + np.uint64(xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed)))


def _next_skip(keys: np.ndarray, last: np.ndarray, steps: np.ndarray, limit: int) -> np.ndarray:
    """The first step after ``last`` that each word skips, or -1 if it skips none of its ``steps``."""
    found, step, going = np.full(len(keys), -1), last + 1, np.arange(len(keys))
    while True:
        going = going[step[going] < steps[going]]
        if not len(going):
            return found
        skipped = _skipped(keys[going], step[going], limit)
        found[going[skipped]] = step[going[skipped]]
        going = going[~skipped]
        step[going] += 1


class _Merges:
    """Segments many words side by side: each round takes one candidate from every word's agenda.

    Symbols are ranks of pieces.  A character that is no piece is numbered after
    them and never merges.
    """

    def __init__(self, ranks: dict[str, int]):
        self.size = len(ranks)
        self.characters = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, rank in ranks.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = rank
        splits = ((ranks.get(p[:i]), ranks.get(p[i:]), r) for p, r in ranks.items() for i in range(1, len(p)))
        left, right, rank = np.array([x for x in splits if x[0] is not None and x[1] is not None], np.int64).reshape(-1, 3).T
        pairs = left * self.size + right
        self.tables = []
        while len(pairs):  # pairs whose slot is taken go to the next table
            slots, first = np.unique(self._slot(pairs, len(self.tables)), return_index=True)
            keys, values = np.full(1 << _SLOT_BITS, -1), np.full(1 << _SLOT_BITS, _NEVER, np.int32)
            keys[slots], values[slots] = pairs[first], rank[first]
            self.tables.append((keys, values))
            pairs, rank = np.delete(pairs, first), np.delete(rank, first)

    @staticmethod
    def _slot(pairs: np.ndarray, table: int) -> np.ndarray:
        return (pairs * (0x9E3779B97F4A7C1 + 2 * table)) >> 20 & (1 << _SLOT_BITS) - 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``_NEVER``."""
        pairs = left.astype(np.int64) * self.size + right
        found = np.full(pairs.shape, _NEVER, np.int32)
        for table, (keys, values) in enumerate(self.tables):
            slot = self._slot(pairs, table)
            hit = keys[slot] == pairs
            found[hit] = values[slot[hit]]
        found[(left < 0) | (right < 0) | (left >= self.size) | (right >= self.size)] = _NEVER
        return found

    def segment(self, words: list[str], key: int | np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in a row, and how many each word has; ``key`` is one for all words or one for each."""
        return self.run(words, key, limit)[:2]

    def run(self, words: list[str], key: int | np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``segment``, and the number of candidates that each word took from its agenda."""
        key = np.zeros(len(words), np.uint64) + np.asarray(key, np.uint64)
        length = np.array([len(w) for w in words])
        width = int(length.max()) + 1  # the last column stays empty, also as the neighbour before the first
        inside = np.arange(width) < length[:, None]
        parts = np.full(inside.shape, -1, np.int32)
        parts[inside] = self.characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        agenda = np.full(parts.shape, _NEVER, np.int32)
        agenda[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        after = np.minimum(np.arange(width) + 1, width - 1) + np.zeros_like(parts)
        before = np.arange(width) - 1 + np.zeros_like(parts)
        done, who, taken = np.empty_like(parts), np.arange(len(words)), np.zeros(len(words), np.int64)
        for step in count():
            if not len(who):
                break
            left = agenda.argmin(1)
            rows = np.arange(len(who))
            best = agenda[rows, left]
            going = best < _NEVER
            if not going.all():
                done[who[~going]], taken[who[~going]] = parts[~going], step
                parts, agenda, after, before, who, key, left, best = (x[going] for x in (parts, agenda, after, before, who, key, left, best))
                rows = rows[: len(who)]
            skipped = _skipped(key, step, limit)
            agenda[rows[skipped], left[skipped]] = _NEVER
            rows, left, best = rows[~skipped], left[~skipped], best[~skipped]
            right, old = after[rows, left], before[rows, left]
            new = after[rows, right]
            parts[rows, left], parts[rows, right] = best, -1
            after[rows, left], before[rows, new] = new, left
            agenda[rows, right] = _NEVER
            agenda[rows, left] = self._rank(best, parts[rows, new])
            agenda[rows, old] = self._rank(parts[rows, old], best)
        return done[done >= 0], (done >= 0).sum(1), taken


def load(model_file: str | None = None) -> Vocabulary:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, texts, byte_ids = {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                raise ValueError(f"piece {piece!r} reaches over the start of a word")
            ids[piece] = i
            texts.append(piece.replace(SPACE, " ").encode())
    if not any(byte_ids):
        raise ValueError("the model has no byte pieces, so decoding would lose characters")
    by_score = sorted(ids, key=lambda piece: (-model.get_score(ids[piece]), ids[piece]))
    return Vocabulary(ids, {piece: rank for rank, piece in enumerate(by_score)}, byte_ids, texts)


def encode(spark: SparkSession, text: Column, vocabulary: Vocabulary, seed: int = 0, dropout: float = 0.0) -> Column:
    """``ids`` of a text's pieces, and whether they decode to it; a null text has no pieces."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        words, texts = shared.value, [t or "" for t in texts.to_pylist()]
        ids = words.encode(texts, seed, dropout)
        same = [words.decode(found) == text for found, text in zip(ids, texts)]
        sizes = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = pa.ListArray.from_arrays(sizes, pa.array(np.concatenate([np.empty(0, np.int32), *ids]), pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "lossless"])

    return F.arrow_udf(encode_batch, "struct<ids:array<int>,lossless:boolean>").asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that was encoded; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def decode_batch(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

    return F.arrow_udf(decode_batch, "string")(ids)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in pieces, with one in ten merges skipped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", encode(spark, F.col("text"), load(), seed=1, dropout=0.1).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.ids", "found.lossless")
