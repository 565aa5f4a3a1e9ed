"""Ranked lexical search: the documents that score highest for each query, exactly.

A term adds to a document's score its weight, which falls with the number of
documents that hold it, times an impact, which rises with its occurrences in the
document and falls with the document's length.

Each document gets a sketch: its terms are hashed to coordinates, and a coordinate
keeps the largest impact of its terms.  Looked up for all terms of a query, the
sketch gives an upper bound of the score.  Documents are scored exactly in order of
falling bounds, until no bound reaches the last of the best scores found so far.

Texts are read twice: once for the counts that weights and impacts need, and once
for the search.  Only the best documents of each task are shuffled.  Terms are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.llm.textwords import Words, alphanumeric, each_slice
from voltlake.sources.tables import read_table

BLOCK_BYTES = 4 << 20
"""Query text that is held in memory at once; more queries are searched block by block."""

COORDINATES = 1024
"""Width of a sketch."""

_ROWS, _RESCORED = 2048, 64
_SHARES = 64


@dataclass
class Queries:
    """Queries as sorted hashes of their terms; ``places`` has each query's terms as places in ``terms``."""

    ids: list
    places: list[np.ndarray]
    terms: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def read(cls, rows: pa.Table) -> Queries:
        """Rows that share an id are one query; a term counts once."""
        own = defaultdict(list)
        for name, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
            own[name] += [np.unique(w.hashes) for w in each_slice(pa.array([text], pa.binary()), alphanumeric(), fold=True)]
        each = [np.unique(np.concatenate(found)) for found in own.values()]
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *each]))
        return cls(list(own), [np.searchsorted(terms, found) for found in each], terms)


class TermCounts:
    """How often each document of a slice holds each of its terms."""

    def __init__(self, words: Words):
        self.lengths = np.diff(words.first)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.pairs, self.times = np.unique(document * len(self.terms) + term, return_counts=True)

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Where terms stand in ``self.terms``, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def holding(self, terms: np.ndarray) -> np.ndarray:
        """The number of documents that hold each term."""
        documents = np.bincount(self.pairs % max(1, len(self.terms)), minlength=len(self.terms) + 1)
        return documents[self.place(terms)]

    def impacts(self, documents: int, tokens: int) -> np.ndarray:
        """The impact of each pair in a corpus of so many documents and terms."""
        m = 50 + 50 * self.lengths * documents // max(1, tokens)
        return 1_000_000_000 * self.times // (1000 * self.times + 20 * m[self.pairs // max(1, len(self.terms))])


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[np.ndarray | None, Words]]:
    """Ids (if there is a column before the text) and words of a few documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part, at = batch.slice(start, _ROWS), 0
            for words in each_slice(part.column(column), alphanumeric(), fold=True):
                n = len(words.first) - 1
                yield part.column(0).slice(at, n), words
                at += n


def corpus_counts(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms in all, and the documents that hold each term of the queries.

    ``texts`` has one binary column.  Each task sends one row per term that it has seen.
    """
    shared = texts.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, documents, tokens = shared.value, 0, 0
        holding = np.zeros(len(terms), np.int64)
        for _, words in _slices(batches, 0):
            counts = TermCounts(words)
            documents += int((counts.lengths > 0).sum())
            tokens += len(words.hashes)
            holding += counts.holding(terms)
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append([-2, -1], seen)), pa.array(np.append([documents, tokens], holding[seen]))], ["term", "n"]
        )

    found = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    by_term = dict(zip(found["term"].to_pylist(), found["n"].to_pylist()))
    holding = np.array([by_term.get(i, 0) for i in range(len(queries.terms))], np.int64)
    return by_term.get(-2, 0), by_term.get(-1, 0), holding


class _Search:
    """The best documents of one task for every query."""

    def __init__(self, queries: Queries, documents: int, tokens: int, best: int, coordinates: int):
        self.queries, self.documents, self.tokens, self.n = queries, documents, tokens, best
        self.coordinates = coordinates
        self.slots = (queries.terms % np.uint64(coordinates)).astype(np.int64)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]

    def sketches(self, counts: TermCounts, impacts: np.ndarray) -> np.ndarray:
        """The largest impact at each coordinate (rows) of each document (columns)."""
        width = len(counts.lengths)
        document, term = np.divmod(counts.pairs, max(1, len(counts.terms)))
        slot = (counts.terms % np.uint64(self.coordinates)).astype(np.int64)[term]
        sketch = np.zeros(self.coordinates * width)
        np.maximum.at(sketch, slot * width + document, impacts)
        return sketch.reshape(self.coordinates, width)

    def add(self, ids: np.ndarray, words: Words) -> None:
        counts = TermCounts(words)
        if not len(counts.terms):
            return
        impacts, place = counts.impacts(self.documents, self.tokens), counts.place(self.queries.terms)
        sketch = self.sketches(counts, impacts)
        for query, terms in enumerate(self.queries.places):
            bounds = self.queries.weights[terms].astype(float) @ sketch[self.slots[terms]]
            terms = terms[place[terms] >= 0]
            self._rescore(query, ids, bounds, counts, impacts, place[terms], self.queries.weights[terms])

    def _rescore(self, query, ids, bounds, counts, impacts, terms, weights) -> None:
        """Score documents exactly while their bounds reach the last of the best."""
        best_ids, best = self.found[query]
        last = best[-1] if len(best) == self.n else 1
        order = np.flatnonzero(bounds >= last)
        order = order[np.argsort(-bounds[order], kind="stable")]
        for start in range(0, len(order), _RESCORED):
            some = order[start : start + _RESCORED]
            if bounds[some[0]] < last:
                break
            pairs = some[:, None] * len(counts.terms) + terms
            at = np.minimum(np.searchsorted(counts.pairs, pairs), len(counts.pairs) - 1)
            exact = np.where(counts.pairs[at] == pairs, impacts[at], 0) @ weights
            some, exact = some[exact >= last], exact[exact >= last]
            best_ids, best = np.append(best_ids, ids[some]), np.append(best, exact)
            kept = np.lexsort((best_ids, -best))[: self.n]
            best_ids, best = best_ids[kept], best[kept]
            last = best[-1] if len(best) == self.n else 1
        self.found[query] = best_ids, best


def _search(docs: DataFrame, queries: Queries, best: int, coordinates: int) -> DataFrame:
    """The best documents of every task as ``query`` (place in ``queries``), ``doc_id`` and ``score``."""
    documents, tokens, holding = corpus_counts(docs.select("text"), queries)
    queries.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Search(shared.value, documents, tokens, best, coordinates)
        for ids, words in _slices(batches, 1):
            task.add(ids.to_numpy(), words)
        sizes = [len(ids) for ids, _ in task.found]
        columns = [np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*task.found)] or [np.empty(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), *map(pa.array, columns)], ["query", "doc_id", "score"]
        )

    return docs.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    best: int = 50,
    coordinates: int = COORDINATES,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
) -> DataFrame:
    """The ``best`` documents of each query by ``rank`` from 1, with their ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in either
    case.  Documents that share no term with a query are not listed; of equal scores
    the smaller id comes first.  Document ids are whole numbers and must not repeat
    or be null.  A null text has no terms.  Queries that share an id are one query.
    Empty tables give no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    items = queries.select(F.col(query_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    ranked = None
    for block in range(blocks):
        some = Queries.read(items.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        names = spark.createDataFrame(list(enumerate(some.ids)), f"query long, id {items.schema['id'].dataType.simpleString()}")
        found = _top(_search(texts, some, best, coordinates), best).join(F.broadcast(names), "query")
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked.select(F.col("id").alias(query_column), F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(id_column), "score")


def _top(found: DataFrame, best: int) -> DataFrame:
    """The best documents of each query, first within shares of the tasks, so that no task gets all rows of a query."""

    def first(rows: DataFrame, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)

    shared = found.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(_SHARES)))
    return first(first(shared, "query", "share").drop("rank", "share"), "query")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that resemble each benchmark item most."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
