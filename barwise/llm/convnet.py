"""A small convolutional network over bytes, trained and applied in numpy.

Filters of several widths slide over fixed-length windows of bytes, each
filter's largest response in a window is kept (max pooling), and a softmax layer
maps these to label probabilities.  A filter is a table of one weight per offset
and byte value, so applying it is a table lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    labels: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, filters)
    output: np.ndarray  # (all filters + 1, labels); the last row is the bias
    pairs: list[list[np.ndarray]] = field(default_factory=list, repr=False)  # made on first use

    def pooled(self, windows: np.ndarray, positions: bool = False):
        """Largest response of each filter per window, and where it first occurs if asked for."""
        by_place = np.ascontiguousarray(windows.T).astype(np.intp)  # places first, so that pooling runs over long rows
        values, places = [], []
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            response = np.take(table[0], by_place[:span], axis=0, mode="clip")
            for k in range(1, len(table)):
                response += np.take(table[k], by_place[k : k + span], axis=0, mode="clip")
            best = response.max(axis=0)
            values.append(best)
            if positions:
                order = np.arange(span, dtype=np.int16)[:, None, None]
                places.append(np.where(response == best, order, np.int16(span - 1)).min(axis=0).astype(np.intp))
        return np.concatenate(values, axis=1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Label probabilities per window.

        Weights of two neighbouring bytes are summed beforehand into one table
        by byte pair, which halves the lookups.
        """
        if not self.pairs:
            for table in self.filters:
                steps = [(table[k][:, None] + table[k + 1][None]).reshape(65536, -1) for k in range(0, len(table) - 1, 2)]
                self.pairs.append(steps + [np.repeat(table[-1], 256, axis=0)] * (len(table) % 2))
        by_place = windows.T.astype(np.int64)
        keys = by_place << 8
        keys[:-1] |= by_place[1:]
        values = []
        for table, steps in zip(self.filters, self.pairs, strict=True):
            span = windows.shape[1] - len(table) + 1
            response = np.take(steps[0], keys[:span], axis=0, mode="clip")
            for k, step in enumerate(steps[1:], 1):
                response += np.take(step, keys[2 * k : 2 * k + span], axis=0, mode="clip")
            values.append(response.max(axis=0))
        return softmax(np.tanh(np.concatenate(values, axis=1)) @ self.output[:-1] + self.output[-1])


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def untrained(labels: Sequence[str], filters: int = 8, seed: int | np.random.Generator = 7) -> ByteNetwork:
    """A network with random weights for these labels."""
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.2, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    return ByteNetwork(list(labels), tables, random.normal(0, 0.1, (filters * len(WIDTHS) + 1, len(labels))).astype(np.float32))


def mean_network(networks: Sequence[ByteNetwork], weights: Sequence[float]) -> ByteNetwork:
    """The weighted mean of networks that were trained from the same one on different rows."""
    if len(networks) == 1:
        return networks[0]
    mean = lambda tables: np.average(tables, axis=0, weights=weights).astype(np.float32)
    return ByteNetwork(networks[0].labels, [mean(same) for same in zip(*[n.filters for n in networks], strict=True)], mean([n.output for n in networks]))


def fit(
    windows: np.ndarray, labels: np.ndarray, filters: int = 8, epochs: int = 4, seed: int = 7, start: ByteNetwork | None = None, size: int = 64
) -> ByteNetwork:
    """Fit a network by Adam on windows (rows of bytes) and their labels, `size` at a time.

    Training goes on from `start` if given, which must know all labels.
    """
    random = np.random.default_rng(seed)
    if start is None:
        net = untrained(np.unique(np.asarray(labels, dtype=str)).tolist(), filters, random)
    else:
        net = ByteNetwork(start.labels, [t.copy() for t in start.filters], start.output.copy())
        filters = net.filters[0].shape[-1]
    target = np.searchsorted(net.labels, np.asarray(labels, dtype=str))
    weights = [*net.filters, net.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        shuffled = random.permutation(len(windows))
        for at in range(0, len(shuffled), size):
            chosen = shuffled[at : at + size]
            batch = windows[chosen]
            raw, places = net.pooled(batch, positions=True)
            hidden = np.tanh(raw)
            error = softmax(hidden @ net.output[:-1] + net.output[-1])
            error[np.arange(len(batch)), target[chosen]] -= 1
            error /= len(batch)
            back = (error @ net.output[:-1].T) * (1 - hidden**2)
            gradients = []
            for i, table in enumerate(net.filters):
                gradient = np.zeros_like(table)
                part = back[:, i * filters : (i + 1) * filters]
                for k in range(len(table)):
                    seen = batch[np.arange(len(batch))[:, None], places[i] + k]
                    np.add.at(gradient[k], (seen, np.arange(filters)), part)
                gradients.append(gradient)
            gradients.append(np.vstack((hidden.T @ error, error.sum(axis=0))))
            step += 1
            for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net
