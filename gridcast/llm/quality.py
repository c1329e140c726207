"""Text quality: a byte-level convolutional network in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.training_sample import labelled_sample
from gridcast.llm.word_hashing import slices, text_bytes

# A filter sees WIDTH bytes and moves by STRIDE; a chunk is two neighbouring halves, so chunks overlap by half.
WIDTH, STRIDE, HALF = 16, 4, 128
LEAD = WIDTH - STRIDE
CHANNELS, FILTERS, BATCH, RATE = 6, 32, 32, 0.01
# Texts seen in training; small samples are passed more often, within these bounds.
STEPS, EPOCH_BOUNDS = 16_000, (6, 40)
# Text scored at once, and the half chunks of it that the filters read at once, which take some 100 times their size.
SCORED_BYTES, SCORED_HALVES = 500_000, 2000


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, and each text's first half chunk and number of them.

    Every text is padded with zero bytes to whole halves.  The first LEAD
    bytes are zero too, so that the last filter of one text sees none of the next.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    halves = -(-(sizes + LEAD) // HALF)
    bounds = np.concatenate([[0], np.cumsum(halves)])
    padded = np.zeros(bounds[-1] * HALF + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(bounds[:-1] * HALF + LEAD - offsets[:-1], sizes)] = data
    return padded, bounds, halves


@dataclass
class ByteNetwork:
    """Byte embeddings, filters, and a logistic layer over the mean and the maximum of the pooled chunks."""

    embedding: np.ndarray  # 256 x CHANNELS
    filters: np.ndarray  # WIDTH * CHANNELS x FILTERS
    shift: np.ndarray
    weights: np.ndarray  # 2 * FILTERS
    bias: np.ndarray

    def _pooled(self, texts: pa.Array) -> tuple:
        """Largest response of each filter in each chunk, and what the gradient needs."""
        padded, bounds, halves = _chunks(texts)
        windows = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[: bounds[-1] * HALF : STRIDE]
        inputs = self.embedding[windows].reshape(len(windows), -1)
        response = (inputs @ self.filters + self.shift).reshape(bounds[-1], HALF // STRIDE, -1)
        place = response.argmax(1)
        half = np.take_along_axis(response, place[:, None], 1)[:, 0]
        after = np.minimum(np.arange(bounds[-1]) + 1, np.repeat(bounds[1:], halves) - 1)
        second = half[after] > half
        winner = np.where(second, after[:, None], np.arange(bounds[-1])[:, None])
        chunk = np.maximum(np.where(second, half[after], half), 0)
        return chunk, winner, place, inputs, windows, bounds, halves

    def _half_maxima(self, padded: np.ndarray, n_halves: int) -> np.ndarray:
        """Largest response of each filter in each half chunk, a bounded stretch at a time."""
        strides, found = self.filters.reshape(WIDTH // STRIDE, STRIDE * CHANNELS, -1), [np.empty((0, len(self.shift)), np.float32)]
        for first in range(0, n_halves, SCORED_HALVES):
            count = min(SCORED_HALVES, n_halves - first)
            seen = self.embedding[padded[first * HALF : (first + count) * HALF + LEAD]].reshape(-1, STRIDE * CHANNELS)
            response = sum(seen[k : k + count * HALF // STRIDE] @ part for k, part in enumerate(strides))
            found.append(response.reshape(count, HALF // STRIDE, -1).max(1) + self.shift)
        return np.concatenate(found)

    def logits(self, texts: pa.Array) -> np.ndarray:
        padded, bounds, halves = _chunks(texts)
        half = self._half_maxima(padded, bounds[-1])
        after = np.minimum(np.arange(bounds[-1]) + 1, np.repeat(bounds[1:], halves) - 1)
        chunk = np.maximum(np.maximum(half, half[after]), 0)
        mean, most = np.add.reduceat(chunk, bounds[:-1]) / halves[:, None], np.maximum.reduceat(chunk, bounds[:-1])
        return np.hstack([mean, most]) @ self.weights + self.bias[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts).astype(float), -30, 30)))

    def gradients(self, texts: pa.Array, truth: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the weighted logistic loss, for each array of the network in order."""
        chunk, winner, place, inputs, windows, bounds, halves = self._pooled(texts)
        text = np.repeat(np.arange(len(texts)), halves)
        mean, most = np.add.reduceat(chunk, bounds[:-1]) / halves[:, None], np.maximum.reduceat(chunk, bounds[:-1])
        pooled = np.hstack([mean, most])
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias[0], -30, 30))) - truth) * weight / len(texts)
        into_mean, into_most = self.weights[:FILTERS], self.weights[FILTERS:]
        back = error[text, None] * (into_mean / halves[text, None] + into_most * (chunk == most[text])) * (chunk > 0)
        filters = np.broadcast_to(np.arange(FILTERS), back.shape)
        rows = winner * (HALF // STRIDE) + place[winner, filters]
        used, at = np.unique(rows, return_inverse=True)
        response = np.zeros((len(used), FILTERS), np.float32)
        np.add.at(response, (at.reshape(rows.shape), filters), back)
        to_input = (response @ self.filters.T).reshape(-1, CHANNELS)
        symbols = windows[used].reshape(-1)
        embedding = np.stack([np.bincount(symbols, to_input[:, c], 256) for c in range(CHANNELS)], 1)
        return [embedding, inputs[used].T @ response, response.sum(0), pooled.T @ error, np.array([error.sum()])]


def fit_byte_network(texts: pa.Array, good: np.ndarray, seed: int = 11) -> ByteNetwork:
    """Trains all layers together with Adam on whole texts, both labels weighing the same."""
    rng = np.random.default_rng(seed)
    start = [(256, CHANNELS, 0.5), (WIDTH * CHANNELS, FILTERS, 0.2), (1, FILTERS, 0.0), (1, 2 * FILTERS, 0.1), (1, 1, 0.0)]
    arrays = [rng.normal(0, 1, (a, b)).astype(np.float32) * np.float32(scale) for a, b, scale in start]
    arrays[2:] = [a[0] for a in arrays[2:]]
    first, second = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    share, steps = len(good) * np.array([0.5 / (~good).sum(), 0.5 / good.sum()]), 0
    epochs = int(np.clip(STEPS / len(good), *EPOCH_BOUNDS))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            truth, steps = good[batch], steps + 1
            rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            for a, g, m, v in zip(arrays, ByteNetwork(*arrays).gradients(texts.take(pa.array(batch)), truth, share[truth.astype(int)]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return ByteNetwork(*arrays)


def score_quality(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, per_class: int = 1000, threshold: float = 0.7) -> DataFrame:
    """Adds ``quality_score`` (0 to 1, higher is better) and ``good`` (at least ``threshold``) to each row of ``docs``.

    The network learns from ``labelled_docs`` (``doc_id, text``) with
    ``labels`` (``doc_id, quality``), up to ``per_class`` texts of either
    label, and reads whole texts.  Null and empty texts get the score of an
    empty chunk; without labels of both kinds every score is 0.5.  The two
    columns replace any of those names.
    """
    sample = labelled_sample(labelled_docs, labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label")), [0, 1], per_class)
    good = np.asarray(sample.column("label")) == 1 if sample.num_rows else np.empty(0, bool)
    trained = good.any() and not good.all()
    network = docs.sparkSession.sparkContext.broadcast(fit_byte_network(sample.column("text").combine_chunks(), good) if trained else None)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if network.value is None:
            return pd.Series(np.full(len(texts), 0.5))
        batch = pa.record_batch({"text": pa.array(texts, pa.string(), from_pandas=True)})
        return pd.Series(np.concatenate([np.empty(0), *(network.value.scores(part.column("text")) for part in slices(batch, max_bytes=SCORED_BYTES))]))

    return docs.withColumn("quality_score", score("text")).withColumn("good", F.col("quality_score") >= threshold)
