"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

Vectors become integers, and a score is an exact integer inner product, found with
the method of the Four Russians.  Eight dimensions form a group.  For each anchor
and group, a table holds the sums of all 256 subsets of the anchor's components.
Candidates are stored by bit plane, eight dimensions to a byte, so that a byte
looks up what a group adds to the score in one plane; the planes are then shifted
and added.

Anchors and candidates are dealt into blocks of bounded size, and each task scores
one block of anchors against one of candidates.  The first pass scores rows of an
anchor's own label and keeps the best as positives, the second scores the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.session import written
from voltlake.sources.tables import read_table

CANDIDATES_AT_ONCE, ANCHORS_AT_ONCE = 1 << 20, 1 << 18
"""Most rows of a block, about 100 MB each with 64 dimensions."""

LEAST_CANDIDATES = 1 << 12
"""Small tables are not cut into smaller blocks than this."""

_ROWS, _TILE = 4096, 64
_LOWEST = -np.iinfo(np.int64).max


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Integers (rows by dimensions) as bytes (rows by planes by groups of eight dimensions)."""
    return np.stack([np.packbits(values >> plane & 1, axis=1, bitorder="little") for plane in range(planes)], axis=1)


def unpack(packed: np.ndarray) -> np.ndarray:
    """The integers of packed rows; the highest plane holds the sign."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = np.left_shift(np.int64(1), np.arange(packed.shape[1]))
    weights[-1] = -weights[-1]
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of all subsets of every anchor's components there."""
    groups = anchors.shape[1] // 8
    most = int(np.abs(anchors).sum(axis=1).max(initial=0))
    tables = np.zeros((groups, 256, len(anchors)), np.int32 if most < 1 << 31 else np.int64)
    for group in range(groups):
        for bit in range(8):
            tables[group, 1 << bit : 2 << bit] = tables[group, : 1 << bit] + anchors[:, 8 * group + bit]
    return tables


def scores(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products of all packed candidates (rows) with the anchors of the tables (columns)."""
    total = np.zeros((len(packed), tables.shape[2]), np.int64)
    plane_sum, part = np.empty(total.shape, tables.dtype), np.empty(total.shape, tables.dtype)
    highest = packed.shape[1] - 1
    for plane in range(highest, -1, -1):
        plane_sum[:] = 0
        for group, table in enumerate(tables):
            plane_sum += np.take(table, packed[:, plane, group], axis=0, out=part, mode="clip")
        total <<= 1
        total += -plane_sum if plane == highest else plane_sum
    return total


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and packed vectors of a block, by ascending id."""
    table = table.sort_by("vec_id").combine_chunks()
    packed = np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint8)
    planes = table["planes"][0].as_py()
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), packed.reshape(len(table), planes, -1)


def _scored(anchors: pa.Table, candidates: pa.Table, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a few anchors and candidates at a time: places of the anchors, ids of the candidates, and their scores."""
    if not len(anchors) or not len(candidates):
        return
    _, anchor_labels, anchor_packed = _block(anchors)
    ids, labels, packed = _block(candidates)
    for label in np.unique(anchor_labels):
        mine = np.flatnonzero(anchor_labels == label)
        others = np.flatnonzero((labels == label) == same_label)
        for tile in range(0, len(mine), _TILE):
            which = mine[tile : tile + _TILE]
            tables = subset_sums(unpack(anchor_packed[which]))
            for start in range(0, len(others), _ROWS):
                part = others[start : start + _ROWS]
                yield which, ids[part], scores(tables, packed[part])


class _Best:
    """The ``n`` highest values of each row with their ids; equal values by ascending id."""

    def __init__(self, rows: int, n: int):
        self.ids, self.values = np.zeros((rows, n), np.int64), np.full((rows, n), _LOWEST)

    def add(self, row: int, ids: np.ndarray, values: np.ndarray) -> None:
        n = self.ids.shape[1]
        above = values >= self.values[row, -1]
        ids, values = np.append(self.ids[row], ids[above]), np.append(self.values[row], values[above])
        if len(values) > 4 * n:
            above = values >= np.partition(values, -n)[-n]
            ids, values = ids[above], values[above]
        order = np.lexsort((ids, -values))[:n]
        self.ids[row], self.values[row] = ids[order], values[order]

    def table(self, anchor: np.ndarray, positive: np.ndarray | None, positive_score: np.ndarray | None) -> pa.Table:
        """All rows that were added; the arrays say what each row stands for."""
        row, place = np.nonzero(self.values > _LOWEST)
        none = pa.nulls(len(row), pa.int64())
        return pa.table(
            {
                "anchor_id": anchor[row],
                "positive_id": none if positive is None else positive[row],
                "positive_score": none if positive_score is None else positive_score[row],
                "other_id": self.ids[row, place],
                "score": self.values[row, place],
            }
        )


_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def _positives(n: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        best = _Best(len(anchors), n)
        anchor_ids = np.sort(anchors["vec_id"].to_numpy())
        for which, ids, values in _scored(anchors, candidates, same_label=True):
            for column, anchor in enumerate(which.tolist()):
                other = ids != anchor_ids[anchor]
                best.add(anchor, ids[other], values[other, column])
        return best.table(anchor_ids, None, None)

    return find


def _negatives(n: int, low: int, high: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("vec_id").combine_chunks()
        own = pa.concat_arrays(anchors["positives"].chunks) if len(anchors) else pa.array([], anchors["positives"].type)
        first = own.offsets.to_numpy()
        positive, limit = (own.flatten().field(name).to_numpy() for name in ("other_id", "score"))
        best = _Best(len(positive), n)
        for which, ids, values in _scored(anchors, candidates, same_label=False):
            hundredfold = 100 * values
            for column, anchor in enumerate(which.tolist()):
                places = range(first[anchor], first[anchor + 1])
                limits = limit[places.start : places.stop]
                mine = hundredfold[:, column]
                near = np.flatnonzero((mine >= low * limits.min()) & (mine <= high * limits.max()))
                for place in places:
                    fits = near[(mine[near] >= low * limit[place]) & (mine[near] <= high * limit[place])]
                    best.add(place, ids[fits], values[fits, column])
        return best.table(np.repeat(anchors["vec_id"].to_numpy(), np.diff(first)), positive, limit)

    return find


def _first(found: DataFrame, n: int, *key: str) -> DataFrame:
    """The ``n`` rows of each key that score highest, numbered from 1."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def packed_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label``, and the vector as ``floor(scale * x)`` in bit planes (``planes``, ``packed``).

    Rows with a null id, label or vector, or with a null or non-finite component,
    are left out.  Shorter vectors are filled up with zeros.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    whole = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    values = whole.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
    widest, low, high = values.agg(
        F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    groups = max(1, math.ceil((widest or 0) / 8))
    planes = 1 + max(max(high or 0, 0).bit_length(), max(-1 - (low or 0), 0).bit_length())

    @F.arrow_udf("binary")
    def in_planes(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        dense = np.zeros((len(vectors), 8 * groups), np.int64)
        dense[np.arange(8 * groups) < sizes[:, None]] = vectors.flatten().to_numpy()
        return pa.array([row.tobytes() for row in pack(dense, planes)], pa.binary())

    return values.select("vec_id", "label", F.lit(planes).alias("planes"), in_planes("vector").alias("packed"))


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Ids must not repeat.  A positive is one of the ``positives`` rows that score
    highest among those with the anchor's label.  Its negatives are the highest that
    score from ``low`` to ``high`` percent of it; of equal scores the smaller id comes
    first.  An anchor without a row that fits gives no rows, and so does an empty
    table.  See ``packed_vectors`` for the rows that take no part.
    """
    vectors = written(packed_vectors(rows, scale).withColumn("anchor", is_anchor), "packed-vectors")
    n, n_anchors = vectors.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    size = min(CANDIDATES_AT_ONCE, max(LEAST_CANDIDATES, math.ceil(n / tasks)))
    blocks, anchor_blocks = max(1, math.ceil(n / size)), max(1, math.ceil(n_anchors / ANCHORS_AT_ONCE))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(other, every)

    # Named anew, since a cogroup confuses columns that both sides have from one source.
    renamed = vectors.select(*(F.col(c).alias(c) for c in ("vec_id", "label", "planes", "packed")))
    candidates = dealt(renamed, "block", blocks, "anchor_block", anchor_blocks).groupBy("block", "anchor_block")

    def scored(anchors: DataFrame, find) -> DataFrame:
        placed = dealt(anchors, "anchor_block", anchor_blocks, "block", blocks)
        return placed.groupBy("block", "anchor_block").cogroup(candidates).applyInArrow(find, _FOUND)

    anchors = vectors.filter("anchor").drop("anchor")
    best = _first(scored(anchors, _positives(positives)), positives, "anchor_id")
    own = best.groupBy("anchor_id").agg(F.collect_list(F.struct("other_id", "score")).alias("positives"))
    known = written(anchors.join(own, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = _first(scored(known, _negatives(negatives, low, high)), negatives, "anchor_id", "positive_id")
    return found.select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("other_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh gets a wrong label first, as noisy labels do."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)
