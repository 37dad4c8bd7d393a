"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum of the random vectors
of its neighbours over the whole corpus, gathered in one pass without any training. Words that are
widespread in the labelled sample have vectors of their own, all others share some. Vectors are
pooled per document, and a two-layer network, fitted on a bounded sample of labelled documents and
calibrated by a temperature on held-back ones, turns them into the probability of good quality.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKENS = re.compile(r"[^\W_]+|[^\w\s]+")
# The vector table has a row for each of so many words that the most labelled texts hold. All other words
# share some rows by their hash, which bounds the table's size whatever the corpus holds.
OWN_ROWS, SHARED_ROWS, WIDTH = 12_288, 4096, 32
ROWS = OWN_ROWS + SHARED_ROWS
_HIDDEN, _STEPS, _RATE = 32, 600, 0.01


class _RowOf(dict):
    """Table row of each token, remembered for up to a million tokens; ``own`` are the tokens with their own."""

    def __init__(self, own: dict[str, int]):
        super().__init__()
        self.own = own

    def __missing__(self, token: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        row = self.own.get(token)
        if row is None:
            row = OWN_ROWS + zlib.crc32(token.encode()) % SHARED_ROWS
        self[token] = row
        return row


def _rows(text: str, row_of: _RowOf) -> np.ndarray:
    tokens = _TOKENS.findall(text.lower())
    return np.fromiter(map(row_of.__getitem__, tokens), np.int64, len(tokens))


def own_rows(labelled: DataFrame) -> dict[str, int]:
    """Table rows of the ``OWN_ROWS`` words that the most texts of the labelled sample hold, ties by the word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Counter(word for t in batch.column(0) for word in set(_TOKENS.findall(t.as_py().lower())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts.keys(), pa.string()), pa.array(texts.values(), pa.int64())], names=["word", "texts"])

    words = (labelled.select("text").mapInArrow(count, "word string, texts long").groupBy("word")
             .agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "word").limit(OWN_ROWS))
    return {row.word: i for i, row in enumerate(words.collect())}


def word_vectors(docs: DataFrame, own: dict[str, int], text: str = "text") -> np.ndarray:
    """Table of ``ROWS`` unit vectors learnt from all texts of ``docs``; zero where no word falls."""
    rows_of_words = docs.sparkSession.sparkContext.broadcast(own)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(7)
        place = draw.integers(0, WIDTH, (2, ROWS))
        sign = draw.choice([-1.0, 1.0], (2, ROWS))
        row_of, total = _RowOf(rows_of_words.value), np.zeros(ROWS * WIDTH)
        for batch in batches:
            # A gap between texts keeps them from being each other's neighbours.
            rows = [_rows(value.as_py(), row_of) for value in batch.column(0)]
            for some in (rows[i:i + 500] for i in range(0, len(rows), 500)):
                chain = np.concatenate([part for row in some for part in (row, [-1])]).astype(np.int64)
                for word, near in ((chain[1:], chain[:-1]), (chain[:-1], chain[1:])):
                    real = (word >= 0) & (near >= 0)
                    word, near = word[real] * WIDTH, near[real]
                    for k in range(2):
                        total += np.bincount(word + place[k][near], sign[k][near], ROWS * WIDTH)
        table = total.reshape(ROWS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)],
                                         names=["row", *(f"v{i}" for i in range(WIDTH))])

    names = [f"v{i}" for i in range(WIDTH)]
    sums = (docs.select(F.coalesce(docs[text], F.lit("")).alias("text"))
            .mapInArrow(gather, "row long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)))
    table = np.zeros((ROWS, WIDTH), np.float32)
    for row in sums.collect():
        table[row[0]] = row[1:]
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pool(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean, spread and mean steps to the next and next but one word vector of a document."""
    out = np.zeros(4 * WIDTH, np.float32)
    n, parts = len(rows), out.reshape(4, WIDTH)
    for at in range(0, n, 100_000):  # long texts by parts, so that memory stays bounded
        vectors = table[rows[at:at + 100_002]]
        own = vectors[:100_000]
        parts[0] += own.sum(axis=0)
        parts[1] += (own * own).sum(axis=0)
        for k in (1, 2):
            steps = len(vectors[k:][:len(own)])
            parts[1 + k] += np.abs(own[:steps] - vectors[k:k + steps]).sum(axis=0)
    out /= max(n, 1)
    parts[1] = np.sqrt(np.maximum(parts[1] - parts[0] ** 2, 0))
    return out


@dataclass
class QualityModel:
    own: dict[str, int]
    table: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ a + b) @ c + d

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _fit_layers(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Full-batch Adam on the cross-entropy, with a slight pull towards zero."""
    draw = np.random.default_rng(3)
    layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], _HIDDEN)), np.zeros(_HIDDEN),
              draw.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(())]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, _STEPS + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum()]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * layers[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - _RATE * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labelled: DataFrame, text: str = "text") -> QualityModel:
    """A model from word vectors of all ``docs`` and the ``text`` and ``label`` (1 for good) of a sample.

    The sample's pooled vectors come to the driver, so it must be bounded. A fifth of it is held back for
    the temperature. Without labels of both kinds every text gets about the share of good ones.
    """
    own = own_rows(labelled)
    table = word_vectors(docs, own, text)
    shared = docs.sparkSession.sparkContext.broadcast((own, table))

    def pooled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = shared.value
        row_of = _RowOf(own)
        for batch in batches:
            found = [pool(_rows(t.as_py(), row_of), table).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([zlib.crc32(f) for f in found], pa.int64()), batch.column(1), pa.array(found, pa.binary())],
                names=["draw", "label", "pooled"])

    # Sorted, so that a rerun fits the same network.
    rows = sorted(labelled.mapInArrow(pooled, "draw long, label int, pooled binary").collect())
    x = np.array([np.frombuffer(r.pooled, np.float32) for r in rows], float).reshape(len(rows), 4 * WIDTH)
    y = np.array([r.label for r in rows], float)
    good = (y.sum() + 1) / (len(y) + 2)
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(4 * WIDTH), np.ones(4 * WIDTH))
    if len(set(y.tolist())) < 2:
        flat = [np.zeros((4 * WIDTH, _HIDDEN)), np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.log(good / (1 - good))]
        return QualityModel(own, table, centre, scale, flat, 1.0)
    held = np.arange(len(y)) % 5 == 0
    model = QualityModel(own, table, centre, scale, _fit_layers(((x - centre) / scale)[~held], y[~held]), 1.0)
    logits, truth = model.logits(x[held]), 2 * y[held] - 1
    losses = {t: np.logaddexp(0, -truth * logits / t).mean() for t in np.geomspace(0.5, 8, 40)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of each whole text.

    NULL and empty texts are scored by their empty pool. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        row_of = _RowOf(model.own)
        for batch in batches:
            pooled = np.array([pool(_rows(t.as_py(), row_of), model.table) for t in batch.column(1)])
            scores = model.probability(pooled.reshape(batch.num_rows, 4 * WIDTH))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, score double")
