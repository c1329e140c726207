"""Toxicity: subword-bag embeddings averaged into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.byte_grams import BUCKET_BITS, SIZES, word_grams
from gridcast.llm.training_sample import labelled_sample, release_memory
from gridcast.llm.word_hashing import slices, split_words

# A passage is two neighbouring steps of this many bytes; passages overlap by half and cover the whole text.
STEP = 64
DIMENSIONS, BATCH, RATE = 8, 64, 0.3
# Texts seen in training; small samples are passed more often, within these bounds.
STEPS, EPOCHS = 45_000, (12, 120)
CLEAN_WEIGHT = 2.0


@dataclass
class Passages:
    """Texts as n-grams: a row of ``grams`` for each size, and where the steps of each text begin."""

    grams: list[np.ndarray]  # bucket of the n-gram from each byte on; 2**BUCKET_BITS where no word holds it
    ends: np.ndarray  # of the text of each step
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        words = split_words(texts, lower=True)
        steps = -(-np.diff(words.offsets) // STEP)
        bounds = np.concatenate([[0], np.cumsum(steps)])
        text = np.repeat(np.arange(len(texts)), steps)
        starts = words.offsets[text] + (np.arange(len(text)) - bounds[text]) * STEP
        return cls([np.where(valid, bucket, 2**BUCKET_BITS).astype(np.int32) for bucket, valid in word_grams(words)], words.offsets[text + 1], starts, bounds)

    def logits(self, table: np.ndarray) -> np.ndarray:
        """Mean of ``table`` over the n-grams of each passage."""
        if not len(self.starts):
            return np.empty(0)
        total, count = 0, 0
        for grams in self.grams:
            total, count = total + table[grams], count + (grams < 2**BUCKET_BITS).astype(np.float32)
        sums = np.stack([np.add.reduceat(total, self.starts), np.add.reduceat(count, self.starts)])
        both = sums.copy()
        both[:, :-1] += sums[:, 1:] * (self.ends[1:] == self.ends[:-1])
        return both[0] / np.maximum(both[1], 1)

    def bag(self, passage: int) -> np.ndarray:
        own = slice(self.starts[passage], min(self.starts[passage] + 2 * STEP, self.ends[passage]))
        found = np.concatenate([grams[own] for grams in self.grams])
        return found[found < 2**BUCKET_BITS]


@dataclass
class SubwordModel:
    """Embeddings times softmax weights, which leaves one logit for each n-gram bucket, and the calibration of the result."""

    table: np.ndarray
    slope: float = 1.0
    bias: float = 0.0
    by_length: bool = False  # each passage of a clean text may look toxic, so the odds are divided by their number

    def top_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Logit of the most suspect passage of each text, 0 without any, and the number of passages."""
        passages, top = Passages.of(texts), np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(passages.bounds))
        if len(filled):
            top[filled] = np.maximum.reduceat(passages.logits(self.table), passages.bounds[filled])
        return top, np.diff(passages.bounds)

    def scores(self, texts: pa.Array) -> np.ndarray:
        top, passages = self.top_logits(texts)
        return _probability(self.slope * top + self.bias - self.by_length * _log_count(passages))


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _log_count(passages: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(passages, 1))


def fit_subword_model(texts: pa.Array, positive: np.ndarray, seed: int = 3, toxic_share: float | None = None) -> SubwordModel:
    """Trains n-gram embeddings and softmax weights together, by gradient steps on single passages.

    Only whole texts are labelled.  The first epochs take random passages of
    each text, the later ones the passage that the model finds most suspect,
    which is the one a text's score comes from.  A fifth of the texts is held
    back to calibrate the probability, for a corpus of which ``toxic_share`` is toxic
    and with an allowance for length if a share is given.
    """
    rng, buckets = np.random.default_rng(seed), 2**BUCKET_BITS
    embedding = rng.normal(0, 0.1, (buckets + 1, DIMENSIONS)).astype(np.float32)
    embedding[-1] = 0
    weights, bias = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32), 0.0
    moved = np.full(buckets, 1e-4, np.float32)
    held = np.arange(len(texts)) % 5 == 4
    if not (positive & held).any() or not (~positive & held).any():
        held[:] = False
    taught, truths = texts.filter(pa.array(~held)), positive[~held]
    parts = [Passages.of(part.column("text")) for part in slices(pa.record_batch({"text": taught}))]
    share = np.array([0.5 / max(1, (~truths).sum()), 0.5 / max(1, truths.sum())]) * len(truths)
    epochs = int(np.clip(STEPS / max(1, len(truths)), *EPOCHS))
    for epoch in range(epochs):
        # Passages are noted by their place: their n-grams would take more memory than all else.
        table, picked, truth, start = embedding @ weights, [], [], 0
        for part in parts:
            logit = part.logits(table)
            for i in np.flatnonzero(np.diff(part.bounds)):
                first, last = part.bounds[i], part.bounds[i + 1]
                chosen = rng.integers(first, last, 6)
                if 4 * epoch >= epochs:
                    chosen = [first + logit[first:last].argmax(), chosen[0]][: 1 if truths[start + i] else 2]
                picked += [(part, int(p)) for p in set(chosen)]
                truth += [truths[start + i]] * (len(picked) - len(truth))
            start += len(part.bounds) - 1
        order = rng.permutation([i for i, (part, passage) in enumerate(picked) if len(part.bag(passage))])
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            bags = [part.bag(passage) for part, passage in (picked[i] for i in batch)]
            sizes = np.array([len(bag) for bag in bags])
            ids, label = np.concatenate(bags), np.array([truth[i] for i in batch])
            mean = np.add.reduceat(embedding[ids], np.cumsum(sizes) - sizes) / sizes[:, None]
            error = (_probability(mean @ weights + bias) - label) * share[label.astype(int)]
            touched, place = np.unique(ids, return_inverse=True)
            step = np.bincount(place, np.repeat(error / sizes, sizes)).astype(np.float32)
            moved[touched] += step**2
            embedding[touched] -= RATE * (step / np.sqrt(moved[touched]))[:, None] * weights
            weights -= (0.02 * RATE * (error @ mean) / len(batch)).astype(np.float32)
            bias -= 0.02 * RATE * float(error.mean())
    prior = 0.0 if toxic_share is None else float(np.log(toxic_share / (1 - toxic_share)))
    model = SubwordModel(embedding @ weights, 1.0, bias + prior, toxic_share is not None)
    if held.any():
        found = [model.top_logits(part.column("text")) for part in slices(pa.record_batch({"text": texts.filter(pa.array(held))}))]
        top, passages = (np.concatenate(x) for x in zip(*found, strict=True))
        toxic, clean = (1, CLEAN_WEIGHT) if toxic_share is None else (toxic_share, 1 - toxic_share)
        model.slope, model.bias = _calibrated(top, positive[held], toxic, clean, -model.by_length * _log_count(passages))
    return model


def _calibrated(logit: np.ndarray, truth: np.ndarray, toxic: float, clean: float, offset: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic fit on top of ``offset``; all toxic texts together weigh ``toxic``, all clean ones ``clean``."""
    weight = np.where(truth, toxic / truth.sum(), clean / (~truth).sum())
    x, fit = np.stack([logit, np.ones(len(logit))]), np.zeros(2)
    for _ in range(50):
        p = _probability(fit @ x + offset)
        slope = x @ (weight * (p - truth)) + 1e-3 * fit
        fit -= np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def score_toxicity(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, per_class: int = 2000, threshold: float = 0.5, true_share: bool = False) -> DataFrame:
    """Adds ``toxic_score`` (0 to 1) and ``toxic`` (score at least ``threshold``) to each row of ``docs``.

    The model learns from ``labelled_docs`` (``doc_id, text``) with ``labels``
    (``doc_id, toxic``), up to ``per_class`` texts of either label.  A text's
    score is that of its worst passage, so length doesn't hide an insult.
    Null and empty texts get the score of an empty passage; without labels of
    both kinds every score is 0.  The two columns replace any of those names.

    Scores rank texts as if toxic ones were common, which finds most of them.
    With ``true_share`` a score is the probability at the share of toxic texts
    among all ``labels``, and long texts need a more suspect passage.  This is
    for dropping texts, where a clean one lost counts as much as a toxic one kept.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = labelled_sample(labelled_docs, known, [0, 1], per_class)
    positive = np.asarray(sample.column("label")) == 1 if sample.num_rows else np.empty(0, bool)
    trained = positive.any() and not positive.all()
    share = known.where("doc_id is not null and label in (0, 1)").distinct().agg(F.avg("label")).first()[0] if trained and true_share else None
    fitted = fit_subword_model(sample.column("text").combine_chunks(), positive, toxic_share=share) if trained else None
    del sample
    release_memory()
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        if model.value is None:
            return pd.Series(np.zeros(len(texts)))
        batch = pa.record_batch({"text": pa.array(texts, pa.string(), from_pandas=True)})
        return pd.Series(np.concatenate([np.empty(0), *(model.value.scores(part.column("text")) for part in slices(batch))]))

    scored = docs.withColumn("toxic_score", score("text"))
    return scored.withColumn("toxic", F.col("toxic_score") >= threshold)
