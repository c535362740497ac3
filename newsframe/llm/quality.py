"""Quality classifier: learned vectors of hashed words and character n-grams.

Each document is the average of the vectors of its words and of its byte n-grams, hashed into
one table; a softmax layer over that average gives the class. Vectors and layer are trained
together by stochastic gradient descent in NumPy. After training the product of the two is
one number per table row, so scoring a text of any length is a table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.language import byte_grams
from newsframe.llm.samples import held_out, labelled_sample
from newsframe.llm.words import mix, pieces, split_words, sums_by_text, with_fields
from newsframe.sources.tables import read_table

#: A document counts as good from this score on.
GOOD_FROM = 0.3


def hashed_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the features of each text, and the bounds of each text's: its words, then its four-byte sequences.

    A word that repeats the one before it has the feature 0, whichever word it is.
    """
    words = split_words(texts)
    hashes = words.hashes(1)
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (np.diff(words.text_of) == 0)
    hashes[stutter] = 0
    grams, first = byte_grams(texts)
    rows = [(h >> np.uint64(64 - bits)).astype(np.int64) for h in (hashes, mix(grams.astype(np.uint64), 2))]
    n_words, n_grams = words.counts, np.diff(first)
    bounds = np.concatenate([[0], np.cumsum(n_words + n_grams)])
    out = np.empty(bounds[-1], np.int64)
    for values, counts, starts in ((rows[0], n_words, bounds[:-1]), (rows[1], n_grams, bounds[:-1] + n_words)):
        own = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
        out[np.arange(len(values)) + np.repeat(starts - own, counts)] = values
    return out, bounds


@dataclass
class SubwordClassifier:
    """``logit[row]`` is a feature's pull towards label 1; a text's score is the logistic of their mean plus ``bias``."""

    logit: np.ndarray
    bias: float
    bits: int

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[int], bits: int = 18, width: int = 8, epochs: int = 8, rate: float = 8.0, batch: int = 32, seed: int = 3) -> SubwordClassifier:
        """Train on all of ``texts``; with one class or none, every text gets that class's share."""
        y = np.array(labels, np.int64)
        share = (y.sum() + 1) / (len(y) + 2)
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / width, 1 / width, (1 << bits, width)).astype(np.float32)
        layer = np.zeros((width, 2), np.float32)
        bias = np.log([1 - share, share])
        if len(set(labels)) < 2:
            return cls(np.zeros(1 << bits, np.float32), float(bias[1] - bias[0]), bits)
        docs = []
        for piece in pieces([pa.record_batch([texts], ["text"])]):
            features, first = hashed_features(piece.column("text"), bits)
            for a, b in zip(first[:-1], first[1:], strict=True):
                rows, n = np.unique(features[a:b], return_counts=True)
                docs.append((rows.astype(np.int32), (n / max(1, b - a)).astype(np.float32)))
        steps, done = epochs * -(-len(docs) // batch), 0
        for _ in range(epochs):
            order = random.permutation(len(docs))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                step = rate * (1 - done / steps)
                done += 1
                mean = np.stack([docs[i][1] @ vectors[docs[i][0]] for i in chosen])
                z = mean @ layer + bias
                p = np.exp(z - z.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(len(chosen)), y[chosen]] -= 1
                back = p @ layer.T
                layer -= (step / len(chosen)) * (mean.T @ p).astype(np.float32)
                bias -= 0.05 * p.mean(axis=0)
                for i, g in zip(chosen, back, strict=True):
                    rows, weight = docs[i]
                    vectors[rows] -= (step * weight)[:, None] * g.astype(np.float32)
        return cls(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]), bits)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        rows, first = hashed_features(texts, self.bits)
        z = sums_by_text(self.logit[rows].astype(np.float64), first) / np.maximum(1, np.diff(first)) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def score_quality(docs: DataFrame, model: SubwordClassifier, text: str = "text", good_from: float = GOOD_FROM) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``good_from`` on) to every row of ``docs``.

    Null and empty texts have no features and get the score of the training labels' balance.
    Existing columns of those names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            score = shared.value.score(batch.column(text))
            yield batch.append_column("score", pa.array(score)).append_column("predicted", pa.array((score >= good_from).astype(np.int32)))

    return docs.mapInArrow(label, with_fields(docs, "score double, predicted int"))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> SubwordClassifier:
    """Learn ``labels.quality`` from at most ``sample_rows`` labelled documents, half of each class if there are as many."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts, quality = labelled_sample(docs, "quality", sample_rows, labels=known)
    return SubwordClassifier.fit(texts, quality)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", held_out(5, 0))
    model = fit_quality_classifier(docs.where(~F.col("held_out")), read_table(spark, tables, "labels"))
    return score_quality(docs.select("doc_id", "text", "held_out"), model).drop("text")
