"""Identify the language of a text from averaged hashed subword embeddings.

Every run of three or four bytes of a text is hashed to an embedding.  Their mean
goes through a linear softmax.  Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled texts.  Part of the
sample is held back to fit a temperature, which makes scores comparable with
accuracies, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.samples import bounded_sample
from voltlake.llm.textwords import SLICE_BYTES, fold_table, text_buffers
from voltlake.sources.tables import read_table

SAMPLE_SIZE = 2000
"""Labelled texts the model is trained on."""

BUCKETS = 1 << 13
DIMENSIONS = 16
UNDETERMINED = "und"


def _subwords(data: np.ndarray, length: int) -> np.ndarray:
    """The embedding of each run of ``length`` bytes; digits are alike, as are the cases of A-Z."""
    table = fold_table().astype(np.uint32)
    table[0x30:0x3A] = 0x30
    code = table[data]
    n = len(code) - length + 1
    value = code[:n].copy()
    for i in range(1, length):
        value = value * np.uint32(0x01000193) ^ code[i : i + n]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(19)


def _histogram(text: bytes) -> np.ndarray:
    """How often each embedding occurs in a text, as shares."""
    data = np.frombuffer(text, np.uint8)
    runs = [_subwords(data, n) for n in (3, 4) if len(data) >= n]
    counts = np.bincount(np.concatenate([np.empty(0, np.uint32), *runs]).astype(np.int64), minlength=BUCKETS)
    return (counts / max(1, counts.sum())).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` holds each embedding's contribution to the logit of every language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = _softmax(logits / self.temperature)
        return chance.argmax(axis=1), chance.max(axis=1)

    def logits(self, texts: pa.Array) -> np.ndarray:
        data, at = text_buffers(texts)
        total, runs = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for row in range(len(texts)):
            for start in range(at[row], at[row + 1], SLICE_BYTES):
                for length in (3, 4):
                    part = data[start : min(start + SLICE_BYTES + length - 1, at[row + 1])]
                    if len(part) >= length:
                        counts = np.bincount(_subwords(part, length).astype(np.int64), minlength=BUCKETS)
                        total[row] += counts @ self.weights
                        runs[row] += len(part) - length + 1
        return total / np.maximum(runs, 1)[:, None] + self.bias


def train(texts: list[bytes], labels: list[str], epochs: int = 30, seed: int = 7) -> LanguageModel:
    """Fit a model; every fifth text calibrates it and is not trained on."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    shares = np.stack([_histogram(t) for t in texts])
    wanted = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    order = random.permutation(len(texts))
    held, fitted = order[::5], np.delete(order, np.s_[::5])
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // 32)):
            mean = shares[batch] @ embedding
            error = (_softmax(mean @ layer + bias) - wanted[batch]) / max(1, len(batch))
            embedding -= 200 * rate * (shares[batch].T @ (error @ layer.T))
            layer -= rate * (mean.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
    model = LanguageModel(languages, (embedding @ layer).astype(np.float64), bias.astype(np.float64))
    return _calibrated(model, shares[held] @ model.weights + model.bias, wanted[held].argmax(axis=1))


def _calibrated(model: LanguageModel, logits: np.ndarray, truth: np.ndarray, accuracy: float = 0.99) -> LanguageModel:
    """Choose the likeliest temperature, and the lowest score above which predictions reach ``accuracy``."""
    rows = np.arange(len(truth))
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[rows, truth], 1e-12)).mean()
    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    guess, score = model.predict(logits)
    best_first = np.argsort(-score)
    right = np.cumsum(guess[best_first] == truth[best_first]) / np.arange(1, len(truth) + 1)
    good = np.flatnonzero(right >= accuracy)
    model.least_score = float(score[best_first[good[-1]]]) if len(good) else 1.0
    return model


def fit(docs: DataFrame, text_column: str = "text", label_column: str = "lang", sample_size: int = SAMPLE_SIZE) -> LanguageModel | None:
    """Train on a bounded sample of the labelled rows; None without any."""
    rows = docs.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).filter("text IS NOT NULL AND label IS NOT NULL")
    sample = bounded_sample(rows, F.col("text"), F.col("label"), sample_size).select(F.col("text").cast("binary"), "label").toArrow().sort_by("text")
    return train(sample["text"].to_pylist(), sample["label"].to_pylist()) if len(sample) else None


def identify(spark: SparkSession, text: Column, model: LanguageModel | None) -> Column:
    """``language``, ``score`` and ``rejected`` of a text.

    A null text, or one without a letter, is undetermined with score 0 and
    rejected; so is every text if there is no model.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        best, score = known.predict(known.logits(texts)) if len(texts) else (np.empty(0, int), np.empty(0))
        names = pa.array([known.languages[i] for i in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score < known.least_score)], ["language", "score", "rejected"])

    kind = "struct<language:string,score:double,rejected:boolean>"
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).cast(kind)
    if model is None:
        return unknown
    found = F.arrow_udf(predict, kind).asNondeterministic()(text.cast("binary"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit(docs.filter(part != 1))
    held_out = F.coalesce(part == 1, F.lit(False)).alias("held_out")
    found = docs.select("doc_id", held_out, identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")
