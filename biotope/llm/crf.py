"""A linear-chain conditional random field over word languages, in NumPy.

A word's label depends on its own features (prefixes, suffixes, letter trigrams and the word
itself as a learned lexicon, all hashed into one weight table) and on the label before it.
Chains are handled side by side, one step of all chains at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from biotope.llm import text_arrays as ta

BUCKETS = 1 << 16
#: Words of a chain. Longer texts are several chains, so none of their words is left out.
CHAIN = 96


@dataclass
class Model:
    """Weights of hashed features (BUCKETS x labels) and of label transitions (from x to)."""

    labels: list[str]
    features: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, one after the other, and where each word's features begin.

    Per word: itself, up to three leading and three trailing bytes, and its byte trigrams.
    """
    n, size = len(starts), ends - starts
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    trigrams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16
    counts = np.maximum(size - 2, 0) + 4
    begins = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), np.uint32)
    head, tail = trigrams[starts], trigrams[np.maximum(ends - 3, 0)]
    short = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[np.minimum(size, 3)]
    out[begins] = (ta.word_hashes(data, starts, ends) >> np.uint64(32)).astype(np.uint32)
    out[begins + 1] = (head & short) * np.uint32(0x9E3779B1) + np.uint32(11)
    out[begins + 2] = (np.where(size >= 3, tail, head & short) * np.uint32(0x85EBCA77)) + np.uint32(12)
    out[begins + 3] = ((np.where(size >= 2, tail >> 8, head & short)) * np.uint32(0xC2B2AE3D)) + np.uint32(13)
    inner = np.maximum(size - 2, 0)
    out[ta.ranges(begins + 4, inner)] = trigrams[ta.ranges(starts, inner)] * np.uint32(0x27D4EB2F)
    return (out ^ out >> 15) % np.uint32(BUCKETS), begins if n else np.zeros(0, np.int64)


def emissions(model: Model, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Score of every label for every word: the mean weight of its features, times four."""
    if not len(begins):
        return np.zeros((0, len(model.labels)), np.float32)
    sums = np.add.reduceat(model.features[buckets], begins, axis=0)
    return 4 * sums / np.diff(begins, append=len(buckets))[:, None].astype(np.float32)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, pairs: bool = False):
    """Probability of every label at every word by forward-backward. Chains lie one after the
    other in ``scores``. With ``pairs``, also the expected number of each transition."""
    labels = scores.shape[1]
    order = np.argsort(-lengths, kind="stable")
    first, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(steps), "left")  # chains longer than the step
    move = np.exp(transitions).astype(np.float32)
    seen = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    for t in range(steps):
        at = first[:alive[t]] + t
        now = seen[at] if t == 0 else seen[at] * (forward[at - 1] @ move)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(steps - 2, -1, -1):
        at = first[:alive[t + 1]] + t
        ahead = seen[at + 1] * backward[at + 1]
        now = ahead @ move.T
        if pairs:
            joint = forward[at][:, :, None] * move * ahead[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    both /= np.maximum(both.sum(axis=1, keepdims=True), 1e-30)
    return (both, expected) if pairs else both


def chains(word_counts: np.ndarray) -> np.ndarray:
    """Lengths of the chains that texts of so many words are cut into."""
    parts = -(-word_counts // CHAIN)
    skip = ta.ranges(np.zeros(len(parts), np.int64), parts) * CHAIN
    return np.minimum(np.repeat(word_counts, parts) - skip, CHAIN)


def train(texts: list[bytes], languages: list[str], epochs: int = 4, seed: int = 5) -> Model:
    """Fit a model to texts of one language each.

    Texts are cut into phrases of 3 to 40 words, which are shuffled into chains, so that the model
    sees language changes inside a chain and learns transitions as well as words.
    """
    random = np.random.default_rng(seed)
    labels = sorted(set(languages))
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, offsets = ta.words(data, np.cumsum([0, *map(len, texts)]))
    truth = np.repeat([labels.index(x) for x in languages], np.diff(offsets))
    cuts = np.unique(np.concatenate([offsets, np.cumsum(random.integers(3, 41, len(starts) // 3 + 1))]))
    cuts = cuts[cuts <= len(starts)]
    phrases = np.flatnonzero(np.diff(cuts) > 0)
    buckets, begins = word_features(data, starts, ends)
    counts = np.diff(begins, append=len(buckets))
    model = Model(labels, np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels),) * 2, np.float32))
    history, history_moves = np.full_like(model.features, 1e-4), np.full_like(model.transitions, 1e-4)
    for _ in range(epochs):
        random.shuffle(phrases)
        for some in np.array_split(phrases, max(1, len(starts) // 20_000)):
            words = ta.ranges(cuts[some], cuts[some + 1] - cuts[some])
            if not len(words):
                continue
            features = buckets[ta.ranges(begins[words], counts[words])]
            edges = np.cumsum(counts[words]) - counts[words]
            lengths = chains(np.array([len(words)]))
            found, moves = marginals(emissions(model, features, edges), lengths, model.transitions, pairs=True)
            wrong = -found
            wrong[np.arange(len(words)), truth[words]] += 1
            step = np.zeros_like(model.features)
            each = np.repeat(4 * wrong / counts[words][:, None], counts[words], axis=0)
            for k in range(len(labels)):
                step[:, k] = np.bincount(features, each[:, k], BUCKETS)
            inside = np.ones(len(words), bool)
            inside[np.cumsum(lengths) - lengths] = False
            at = np.flatnonzero(inside)
            real = np.zeros_like(moves)
            np.add.at(real, (truth[words[at - 1]], truth[words[at]]), 1)
            for weights, change, past in ((model.features, step, history), (model.transitions, (real - moves).astype(np.float32), history_moves)):
                past += change * change
                weights += 0.3 * change / np.sqrt(past)
    return model
