"""A small causal self-attention language model over subword ids, trained and run in NumPy.

The next subword is predicted in two steps: the model gives the probability of
its class from the context, and corpus counts give its probability within the
class.  Classes hold subwords of one kind (those that begin a word, those that
go on with it) and of similar frequency, with about equal total counts.

Texts are scored in overlapping windows: the last half of each window is
predicted, the first half only serves as context, so each subword is scored
once and depends on nothing but its own text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from supplyshare.llm.fitting import Adam

WINDOW, SCORED = 16, 8
DIMENSIONS = 16
CLASSES = 32
STEPS, BATCH = 500, 512
# Windows for each step of the further training: every step updates all weights, so few large ones take less time.
FURTHER_BATCH = 2048
# Step size of the first training, and of the further one on the corpus.
FIRST_RATE, FURTHER_RATE = 0.01, 0.002

_HIDDEN = np.float32(-1e9)
# Exponentials of greater numbers may not fit.
_HIGHEST = np.float32(60)


def frequency_classes(counts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each subword, and the log-probability of each subword within its class."""
    smoothed = counts + 0.5
    order = np.lexsort((-smoothed, kinds))
    total = np.cumsum(smoothed[order])
    classes = np.empty(len(counts), np.int32)
    classes[order] = np.minimum(CLASSES - 1, (total - smoothed[order]) * CLASSES / total[-1])
    sizes = np.bincount(classes, smoothed, CLASSES)
    return classes, np.log(smoothed / sizes[classes]).astype(np.float32)


class _Windows:
    """Windows over a stream of inputs that holds several texts; ``starts`` and ``ends`` delimit them."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        counts = -(-(ends - starts) // SCORED)
        text = np.repeat(np.arange(len(starts)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.text = text
        self.begin = starts[text]
        self.end = ends[text]
        self.first = self.begin + number * SCORED

    def __len__(self) -> int:
        return len(self.text)

    def positions(self, part: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stream positions of the windows, which of them lie in the text, and which scored ones do."""
        at = self.first[part, None] + np.arange(SCORED - WINDOW, SCORED)
        inside = (at >= self.begin[part, None]) & (at < self.end[part, None])
        return np.where(inside, at, self.begin[part, None]), inside, inside[:, WINDOW - SCORED :]


@dataclass
class AttentionModel:
    """Weights of the model: embeddings, query, key and value maps, distance bias, and the class layer."""

    embed: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.embed, self.query, self.key, self.value, self.distance, self.layer, self.bias]

    def vector(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([a.reshape(-1) for a in self.arrays()])

    def with_vector(self, vector: np.ndarray) -> AttentionModel:
        """A model of the same shape with these weights."""
        cuts = np.cumsum([a.size for a in self.arrays()])[:-1]
        return AttentionModel(*[part.reshape(a.shape).astype(np.float32) for part, a in zip(np.split(vector, cuts), self.arrays(), strict=True)])

    def _bias_table(self) -> np.ndarray:
        """Attention bias by distance, with later inputs hidden, for each scored place and window place."""
        gap = np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW)
        return np.where(gap >= 0, self.distance[np.maximum(gap, 0)], _HIDDEN)

    def _attend(self, queries: np.ndarray, keys: np.ndarray, inside: np.ndarray) -> np.ndarray:
        weights = queries @ keys.transpose(0, 2, 1)
        weights += self._bias_table()
        weights += np.where(inside, np.float32(0), _HIDDEN)[:, None, :]
        weights -= weights.max(axis=2, keepdims=True)
        np.exp(weights, out=weights)
        weights /= weights.sum(axis=2, keepdims=True)
        return weights

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log-probability of the class that follows each input, summed per text."""
        windows = _Windows(starts, ends)
        totals = np.zeros(len(starts))
        queries, keys, values, distances = self.embed @ self.query, self.embed @ self.key, self.embed @ self.value, self._bias_table()
        ones = np.ones(CLASSES, np.float32)
        # So few windows at once fit into the processor's cache.
        for start in range(0, len(windows), 1024):
            part = slice(start, start + 1024)
            at, inside, scored = windows.positions(part)
            tokens = inputs[at]
            last = tokens[:, WINDOW - SCORED :]
            weights = queries[last] @ keys[tokens].transpose(0, 2, 1)
            weights += distances
            if not inside.all():
                weights += np.where(inside, np.float32(0), _HIDDEN)[:, None, :]
            np.exp(np.clip(weights, None, _HIGHEST, out=weights), out=weights)
            hidden = weights @ values[tokens]
            # Places beyond the end of a text see nothing, and are not scored.
            hidden /= np.maximum(weights.sum(axis=2, keepdims=True), np.float32(1e-30))
            hidden += self.embed[last]
            logits = hidden.reshape(-1, DIMENSIONS) @ self.layer
            logits += self.bias
            np.clip(logits, -_HIGHEST, _HIGHEST, out=logits)
            target = logits[np.arange(len(logits)), classes[at[:, WINDOW - SCORED :]].reshape(-1)]
            found = (target - np.log(np.exp(logits, out=logits) @ ones)).reshape(-1, SCORED)
            totals += np.bincount(windows.text[part], (found * scored).sum(axis=1), len(starts))
        return totals

    def train(self, steps: Adam, inputs: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray, random: np.random.Generator) -> int:
        """Take a step for each batch of windows, in random order and each window once; returns their number."""
        windows = _Windows(starts, ends)
        order = random.permutation(len(windows))
        for start in range(0, len(order), FURTHER_BATCH):
            steps.update(self.gradients(inputs, classes, *windows.positions(order[start : start + FURTHER_BATCH])))
        return len(order)

    def gradients(self, inputs: np.ndarray, classes: np.ndarray, at: np.ndarray, inside: np.ndarray, scored: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over the scored places of some windows."""
        x = self.embed[inputs[at]]
        last = x[:, WINDOW - SCORED :]
        queries, keys, values = last @ self.query, x @ self.key, x @ self.value
        weights = self._attend(queries, keys, inside)
        hidden = last + weights @ values
        logits = hidden @ self.layer + self.bias
        error = np.exp(logits - logits.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        np.put_along_axis(error, (where := classes[at[:, WINDOW - SCORED :]][..., None]), np.take_along_axis(error, where, 2) - 1, 2)
        error *= scored[..., None] / np.float32(max(1, scored.sum()))
        back = error @ self.layer.T
        to_weights = back @ values.transpose(0, 2, 1)
        to_scores = weights * (to_weights - (to_weights * weights).sum(axis=2, keepdims=True))
        to_queries, to_keys, to_values = to_scores @ keys, to_scores.transpose(0, 2, 1) @ queries, weights.transpose(0, 2, 1) @ back
        to_x = to_keys @ self.key.T + to_values @ self.value.T
        to_x[:, WINDOW - SCORED :] += back + to_queries @ self.query.T
        embed = np.zeros_like(self.embed)
        np.add.at(embed, inputs[at].reshape(-1), to_x.reshape(-1, DIMENSIONS))
        gap = np.maximum(np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW), 0)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        return [
            embed,
            flat(last).T @ flat(to_queries),
            flat(x).T @ flat(to_keys),
            flat(x).T @ flat(to_values),
            np.bincount(gap.reshape(-1), to_scores.sum(axis=0).reshape(-1), WINDOW).astype(np.float32),
            flat(hidden).T @ flat(error),
            flat(error).sum(axis=0),
        ]


def fit(inputs: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray, subwords: int, seed: int = 3) -> AttentionModel:
    """Train on a stream of inputs and the classes that follow them; without windows, the model stays untrained."""
    random = np.random.default_rng(seed)

    def start(*shape: int, scale: float = 0.25) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    d = DIMENSIONS
    model = AttentionModel(start(subwords, d, scale=0.1), start(d, d), start(d, d), start(d, d), np.zeros(WINDOW, np.float32), start(d, CLASSES), np.zeros(CLASSES, np.float32))
    windows = _Windows(starts, ends)
    steps = Adam(model.arrays(), FIRST_RATE)
    for _ in range(STEPS if len(windows) else 0):
        steps.update(model.gradients(inputs, classes, *windows.positions(random.integers(len(windows), size=BATCH))))
    return model
