"""Score the quality of texts by the labels of their nearest labelled neighbours.

A text becomes a vector of weighted terms, reduced to a few latent dimensions. The
labelled vectors are few and go to every task, where blocks of documents are multiplied
with all of them. The nearest ones vote with a weight that grows with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.text import find_words, text_batches

#: Labelled documents that the model learns from and compares with; more are left out by hash of their id.
LABELLED_ROWS = 3000
NEIGHBOURS = 15
DIMENSIONS = 48
THRESHOLD = 0.7

_BUCKETS = 2048
#: Words back at which a word's return counts as a term of its own.
_RETURNS = 8
_TERMS = _BUCKETS + _RETURNS
_SHARPNESS = 8
_CODES = np.random.default_rng(11).integers(0, _BUCKETS, (3, 256), dtype=np.int64)


def term_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the share of each term: hashed runs of three bytes, and words that return soon."""
    n = len(offsets) - 1
    out = np.zeros((n, _TERMS), dtype=np.float32)
    text = np.repeat(np.arange(n), np.diff(offsets))
    if len(data) > 2:
        term = (_CODES[0][data[:-2]] + _CODES[1][data[1:-1]] + _CODES[2][data[2:]]) % _BUCKETS
        inside = text[2:] == text[:-2]
        out[:, :_BUCKETS] = np.bincount((text[2:] * _BUCKETS + term)[inside], minlength=n * _BUCKETS).reshape(n, _BUCKETS)
        out[:, :_BUCKETS] /= np.maximum(np.diff(offsets), 1)[:, None]
    words = find_words(data, offsets)
    sizes = np.maximum(np.bincount(words.text, minlength=n), 1)
    for back in range(1, _RETURNS + 1):
        same = (words.hash[back:] == words.hash[:-back]) & (words.text[back:] == words.text[:-back])
        out[:, _BUCKETS + back - 1] = np.bincount(words.text[back:][same], minlength=n) / sizes
    return out


@dataclass
class NeighbourModel:
    """Term weights, the projection to latent dimensions, and the labelled vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        """Weigh terms by rarity and find the main directions by repeated projection."""
        weights = (np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))) + 1).astype(np.float32)
        table = cls._weighted(shares, weights)
        basis = np.random.default_rng(5).normal(size=(table.shape[1], DIMENSIONS)).astype(np.float32)
        for _ in range(6 if len(table) else 0):
            basis = np.linalg.qr(table.T @ (table @ basis))[0]
        return cls(weights, basis, cls._unit(table @ basis), labels.astype(np.float32))

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    @classmethod
    def _weighted(cls, shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return cls._unit(np.sqrt(shares) * weights)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest vectors, weighted by similarity; 0 where nothing is similar."""
        if not len(self.vectors):
            return np.zeros(len(shares))
        similar = np.maximum(self._unit(self._weighted(shares, self.weights) @ self.projection) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, similar.shape[1])
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(similar, near, axis=1).astype(np.float64) ** _SHARPNESS
        return (votes * self.labels[near]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-30)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> NeighbourModel:
    """Learn from at most ``rows`` labelled documents outside the held-out quarter.

    Rows without an id, a text or a label of 0 or 1 teach nothing.
    """
    known = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id").select("text", F.col("label").cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_batches(batch.column(0)):
                shares = term_shares(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(shares)), pa.array([x.tobytes() for x in shares], pa.binary())], ["label", "shares"])

    found = sample.mapInArrow(run, "label int, shares binary").toArrow().sort_by([("label", "ascending"), ("shares", "ascending")])
    shares = np.frombuffer(b"".join(found.column("shares").to_pylist()), dtype=np.float32).reshape(-1, _TERMS)
    return NeighbourModel.fit(shares, found.column("label").to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 on).

    A null or empty text is similar to nothing and scores 0. Repeated rows and null ids are
    scored like any other row; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = [model.scores(term_shares(data, offsets)) for _, data, offsets in text_batches(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
