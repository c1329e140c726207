"""A linear-chain conditional random field over sparse features, in NumPy.

Chains lie one after another; ``bounds`` marks where each begins.  Every token
has a fixed number of features, each an index into one table of weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """``emission[feature, tag]`` and ``transition[before, after]``; a chain begins and ends beside tag 0."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each tag for each token (tokens x tags)."""
        out = np.zeros((len(features), self.emission.shape[1]), np.float32)
        for column in features.T:
            out += self.emission[column]
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def fit_chains(features: np.ndarray, tags: np.ndarray, n_features: int, n_tags: int, steps: int = 150, rate: float = 0.1,
               ridge: float = 1e-5) -> ChainModel:
    """Maximizes the likelihood of ``tags`` (chains x tokens) given ``features`` (chains x tokens x features).

    All chains have one length.  Gradients come from the forward and backward
    sums over all tag sequences; Adam takes the steps.  The result is the same
    in every run.
    """
    chains, length, width = features.shape
    flat = features.reshape(-1, width)
    weights = [np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags))]
    one_hot = np.eye(n_tags)[tags]
    padded = np.pad(tags, ((0, 0), (1, 1)))
    seen_pairs = np.zeros((n_tags, n_tags))
    np.add.at(seen_pairs, (padded[:, :-1].ravel(), padded[:, 1:].ravel()), 1)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        emission, transition = weights
        score = sum(emission[flat[:, i]] for i in range(width)).reshape(chains, length, n_tags)
        ahead, behind = np.empty_like(score), np.empty_like(score)
        ahead[:, 0] = transition[0] + score[:, 0]
        behind[:, -1] = transition[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + transition, 1) + score[:, t]
            u = length - 1 - t
            behind[:, u] = _log_sum(transition + (score[:, u + 1] + behind[:, u + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1] + transition[:, 0], 1)[:, None, None]
        expected = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:, :-1, :, None] + transition + (score + behind)[:, 1:, None, :] - total[..., None]).sum((0, 1))
        pairs[0] += expected[:, 0].sum(0)
        pairs[:, 0] += expected[:, -1].sum(0)
        missing = (one_hot - expected).reshape(-1, n_tags)
        gradient = np.stack([sum(np.bincount(flat[:, i], missing[:, tag], n_features) for i in range(width)) for tag in range(n_tags)], 1)
        for i, g in enumerate((gradient, seen_pairs - pairs)):
            g = g / chains - ridge * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weights[i] = weights[i] + rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return ChainModel(weights[0].astype(np.float32), weights[1].astype(np.float32))


def _viterbi(scores: np.ndarray, bounds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Best tags of each chain; all chains advance side by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    came_from = np.zeros(scores.shape, np.int8)
    total = np.tile(transition[0], (len(lengths), 1))
    for t in range(steps):
        n = active[t]
        if t:
            through = total[:n, :, None] + transition
            came_from[first[:n] + t] = through.argmax(1)
            total[:n] = through.max(1)
        total[:n] += scores[first[:n] + t]
    state = (total + transition[:, 0]).argmax(1)
    path = np.zeros(len(scores), np.int8)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        path[first[:n] + t] = state[:n]
        state[:n] = came_from[first[:n] + t, state[:n]]
    return path


def best_tags(model: ChainModel, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The most likely tags of each chain (Viterbi).

    A token whose tag 0 leads by more than all transitions around it can give
    has tag 0 on every best path.  Such tokens cut chains into short stretches,
    and only those are searched; the result is that of whole chains.
    """
    t = model.transition
    gain = (t[:, :, None] + t[None, :, :] - t[:, :1, None] - t[None, :1, :]).max()
    lead = scores[:, 0] - scores[:, 1:].max(1)
    places = np.flatnonzero(~(lead > gain))
    if not len(places):
        return np.zeros(len(scores), np.int8)
    chain = np.searchsorted(bounds, places, "right")
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(chain) != 0)]))
    tags = np.zeros(len(scores), np.int8)
    tags[places] = _viterbi(scores[places], np.append(begins, len(places)), t)
    return tags
