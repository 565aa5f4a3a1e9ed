"""Reject low-quality and toxic documents with weak labels and a hashed linear scorer.

Several overlapping labellers vote on a bounded sample of documents: people's
annotations and a few cheap heuristics.  Expectation-maximisation estimates how
often each labeller is right on good and on bad documents, without knowing which
is which, and so how likely every sampled document is bad.  Those posteriors
train a linear scorer on hashed word beginnings and endings, which then scores
all documents by how much a word speaks against them on average, so that a long
text is judged like a short one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.samples import bounded_sample
from voltlake.llm.textwords import Words, each_slice, mix, space_separated
from voltlake.sources.tables import read_table

SAMPLE_SIZE = 8000
"""Annotated documents the scorer is trained on."""

MOST_BADNESS = 0.3
"""Documents at least this likely to be bad are rejected."""

LEAST_EVIDENCE = 0.01
"""Average evidence of a word that is too little to tell texts apart."""

BUCKET_BITS = 22
BEGINNINGS = (3, 4, 5, 6, 8)
ENDINGS = (1, 2, 3)
ABSTAIN, GOOD, BAD = -1, 0, 1


def votes(text: str, annotation: int) -> list[int]:
    """What each labeller says of one text."""
    words, letters = text.split(), sum(c.isalpha() for c in text)
    if not words:
        return [annotation, ABSTAIN, ABSTAIN, ABSTAIN, ABSTAIN]
    solid = sum(map(len, words))
    return [
        annotation,
        int(letters < 0.8 * solid),
        int(sum(c.isupper() for c in text) > 0.3 * max(1, letters)),
        int(sum(a == b for a, b in zip(words, words[1:])) > 0.1 * len(words)),
        int(sum(not any(map(str.isalnum, w)) for w in words) > 0.1 * len(words)),
    ]


def posteriors(ballots: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely each document is bad, and each labeller's chance to say "bad" of good and of bad ones.

    The first guess is the first labeller's vote, or that of the majority where it abstains.
    A prior as strong as a fifth of the documents says that the first labeller is mostly
    right, since votes alone cannot tell who is right if the others have little to say.
    """
    said, voted = ballots == BAD, ballots != ABSTAIN
    majority = (said.sum(1) + 0.1) / (voted.sum(1) + 1)
    chance = np.where(voted[:, 0], np.where(said[:, 0], 0.9, 0.1), majority)
    weight = np.full(ballots.shape[1], 5.0)
    weight[0] = max(5.0, 0.2 * len(ballots))
    expected = np.full((2, ballots.shape[1]), 0.1)
    expected[:, 0] = 0.01, 0.99
    for _ in range(rounds):
        share = np.stack([1 - chance, chance])
        rates = (share @ said + weight * expected) / (share @ voted + weight)
        prior = np.clip(share.mean(1), 1e-3, None)
        odds = np.log(prior[1] / prior[0]) + (said * np.log(rates[1] / rates[0]) + (voted & ~said) * np.log((1 - rates[1]) / (1 - rates[0]))).sum(1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance, rates


def _edges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of the beginnings and endings of all words, and of words said five times in a row."""
    size = words.end - words.start
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lower = np.where((padded >= 65) & (padded <= 90), padded + 32, padded).astype(np.uint64)
    texts, features = [], []

    def add(chosen: np.ndarray, first: np.ndarray, length: int, kind: int) -> None:
        value = np.full(len(first), kind, np.uint64)
        for i in range(length):
            value = (value << np.uint64(8)) ^ lower[first + i] ^ (value >> np.uint64(56))
        texts.append(text[chosen])
        features.append(mix(value * np.uint64(16) + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS))

    for length in BEGINNINGS:
        chosen = np.flatnonzero(size >= length)
        add(chosen, words.start[chosen], length, length)
    for length in ENDINGS:
        chosen = np.flatnonzero(size >= length)
        add(chosen, words.end[chosen] - length, length, 8 + length)
    same = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    again = np.flatnonzero(same[3:] & same[2:-1] & same[1:-2] & same[:-3])
    add(again, again, 0, 15)
    return np.concatenate(texts), np.concatenate(features).astype(np.int64)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and feature, each pair once, for a few texts at a time."""
    seen = 0
    for words in each_slice(texts, space_separated()):
        text, feature = _edges(words)
        pairs = np.unique(text << BUCKET_BITS | feature)
        yield (pairs >> BUCKET_BITS) + seen, pairs & (1 << BUCKET_BITS) - 1
        seen += len(words.first) - 1


@dataclass
class Scorer:
    """Evidence that each chosen feature gives against a text, and how the average of a text's words becomes a chance.

    A text joined from others has an average between theirs, so it is not rejected if they are all accepted.
    """

    weights: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    @classmethod
    def of_buckets(cls, buckets: np.ndarray, weights: np.ndarray, slope: float, bias: float) -> Scorer:
        """A scorer whose other features weigh nothing."""
        every = np.zeros(1 << BUCKET_BITS, np.float32)
        every[buckets] = weights
        return cls(every, slope, bias)

    def __reduce__(self) -> tuple:
        """Few features are chosen, so only those are sent to workers."""
        buckets = np.flatnonzero(self.weights)
        return Scorer.of_buckets, (buckets, self.weights[buckets], self.slope, self.bias)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Logarithm of the evidence that a word of each text gives on average."""
        found = [np.empty(0)]
        for words in each_slice(texts, space_separated()):
            text, feature = _edges(words)
            size = np.diff(words.first)
            found.append(np.bincount(text, self.weights[feature], len(size)) / np.maximum(size, 1))
        return np.log(np.concatenate(found) + LEAST_EVIDENCE)

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is bad."""
        return _chance(self.slope * self.evidence(texts) + self.bias)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _calibrated(scorer: Scorer, texts: pa.Array, bad: np.ndarray, ridge: float = 1.0) -> Scorer:
    """Fit slope and bias by Newton's method; the ridge keeps them finite if the evidence separates all texts."""
    inputs = np.stack([scorer.evidence(texts), np.ones(len(texts))], axis=1)
    penalty, found = np.array([ridge, 1e-3]), np.zeros(2)
    for _ in range(50):
        chance = _chance(inputs @ found)
        curve = (inputs * (chance * (1 - chance) + 1e-6)[:, None]).T @ inputs + np.diag(penalty)
        found += np.clip(np.linalg.solve(curve, inputs.T @ (bad - chance) - penalty * found), -5, 5)
    return Scorer(scorer.weights, max(0.0, float(found[0])), float(found[1]))


def train(texts: list[bytes], bad: np.ndarray, epochs: int = 20, seed: int = 11) -> Scorer:
    """Fit a scorer to the chance that each text is bad.

    Only features are used that are found in at least four texts, nearly all of
    them bad.
    """
    everything = pa.array(texts, pa.binary())
    in_bad, in_all = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for row, feature in _features(everything):
        in_bad += np.bincount(feature, bad[row] > 0.5, 1 << BUCKET_BITS)
        in_all += np.bincount(feature, minlength=1 << BUCKET_BITS)
    chosen = (in_all >= 4) & (in_bad >= 0.95 * in_all)
    kept = [np.stack([row, feature])[:, chosen[feature]] for row, feature in _features(everything)]
    row, feature = np.concatenate([np.empty((2, 0), np.int64), *kept], axis=1)
    order = np.argsort(row, kind="stable")
    row, feature = row[order], feature[order]
    at = np.searchsorted(row, np.arange(len(texts) + 1))
    weights, bias = np.where(chosen, 0.5, 0.0), -2.0
    random = np.random.default_rng(seed)
    for epoch in range(epochs):
        rate = 0.2 * (1 - epoch / epochs)
        for i in random.permutation(len(texts)):
            own = feature[at[i] : at[i + 1]]
            error = 1 / (1 + np.exp(-np.clip(weights[own].sum() + bias, -30, 30))) - bad[i]
            weights[own] -= rate * error / max(1, len(own)) ** 0.5
            bias -= 0.1 * rate * error
    return _calibrated(Scorer(np.maximum(weights, 0).astype(np.float32)), everything, bad)


def _train_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the scorer of all annotated texts, or none without any text."""
    received = [b for b in batches if b.num_rows]
    if not received:
        return
    sample = pa.Table.from_batches(received).sort_by("text")
    texts, annotations = sample["text"].to_pylist(), sample["annotation"].to_pylist()
    del received, sample
    ballots = np.array([votes(t.decode("utf-8", "replace"), a) for t, a in zip(texts, annotations)])
    scorer = train(texts, posteriors(ballots)[0])
    yield pa.RecordBatch.from_pylist([{"scorer": pickle.dumps(scorer)}], pa.schema({"scorer": pa.binary()}))


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Scorer | None:
    """Train on a bounded sample of the annotated documents, in one task; None without any.

    ``labels`` has ``doc_id``, ``quality`` (1 good) and ``toxic`` (1 toxic); a null
    says nothing.  An id annotated more than once is bad if any annotation says so.
    """
    says_bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), BAD).when(F.coalesce("quality", "toxic").isNotNull(), GOOD)
    annotated = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(says_bad).alias("annotation")).filter("annotation IS NOT NULL")
    chosen = bounded_sample(annotated, F.col("doc_id"), F.col("annotation"), sample_size)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    sample = rows.join(F.broadcast(chosen), "doc_id").select("text", "annotation").limit(2 * sample_size).coalesce(1)
    trained = sample.mapInArrow(_train_once, "scorer binary").first()
    return pickle.loads(trained.scorer) if trained else None


def badness(spark: SparkSession, text: Column, scorer: Scorer | None) -> Column:
    """How likely a text is low-quality or toxic; 0 for a null text or without a scorer."""
    if scorer is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(scorer)
    score = F.arrow_udf(lambda texts: pa.array(shared.value.score(texts), pa.float64()), "double").asNondeterministic()
    return F.when(text.isNull(), F.lit(0.0)).otherwise(score(text.cast("binary")))


def drop_bad(docs: DataFrame, labels: DataFrame, most: float = MOST_BADNESS) -> DataFrame:
    """The documents whose badness is below ``most``, with their columns unchanged."""
    scorer = fit(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), badness(docs.sparkSession, F.col("text"), scorer).alias("bad"))
    return scored.filter(F.col("bad") < most).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document from 0 to 1, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scorer = fit(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (1 - badness(spark, F.col("text"), scorer)).alias("quality"))
    return scored.select("doc_id", "quality", (F.col("quality") > 1 - MOST_BADNESS).alias("kept"))
