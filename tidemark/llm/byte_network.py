"""A convolutional network over bytes, in numpy.

Byte embeddings pass through filters of several widths; each filter keeps its largest response in a
window, and a softmax layer turns these into class probabilities. A filter's response is a sum of one
number for each byte it covers, so windows are scored by table look-ups instead of multiplications.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WIDTHS = (3, 5)
FILTERS = 12
EMBEDDING = 8
#: Windows of a text that a training step looks at together.
DRAWN = 3


def windows(texts: Sequence[str | None], length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows that cover each whole text in UTF-8, and the text of each window.

    Windows start every ``stride`` bytes; the last ends with the text. Short texts are padded with zeros,
    and an empty text has one window of zeros.
    """
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    counts = 1 + np.maximum(0, -(-(sizes - length) // stride))
    text = np.repeat(np.arange(len(encoded)), counts)
    starts = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * stride
    starts = np.minimum(starts, np.maximum(sizes[text] - length, 0))
    padded = np.frombuffer(b"".join(part.ljust(length, b"\0") for part in encoded), np.uint8)
    places = np.maximum(sizes, length)
    firsts = np.cumsum(places) - places
    if not len(text):
        return np.empty((0, length), np.uint8), text
    return np.lib.stride_tricks.sliding_window_view(padded, length)[firsts[text] + starts], text


class ByteNetwork:
    """Class probabilities for windows of bytes."""

    def __init__(self, classes: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"embedding": scaled(256, EMBEDDING) * 16, "output": scaled(len(WIDTHS) * FILTERS, classes)}
        self.weights["bias"] = np.zeros(classes, np.float32)
        for width in WIDTHS:
            self.weights[f"filter{width}"] = scaled(width * EMBEDDING, FILTERS).reshape(width, EMBEDDING, FILTERS)

    def _responses(self, codes: np.ndarray, width: int) -> np.ndarray:
        tables = self.weights["embedding"] @ self.weights[f"filter{width}"]
        places = codes.shape[1] - width + 1
        total = tables[0].take(codes[:, :places], axis=0)
        for at in range(1, width):
            total += tables[at].take(codes[:, at : at + places], axis=0)
        return total

    def _pooled(self, codes: np.ndarray) -> np.ndarray:
        return np.tanh(np.concatenate([self._responses(codes, width).max(axis=1) for width in WIDTHS], axis=1))

    def probabilities(self, codes: np.ndarray, at_once: int = 64) -> np.ndarray:
        """A row of class probabilities for each window."""
        pooled = [self._pooled(codes[at : at + at_once]) for at in range(0, len(codes), at_once)]
        if not pooled:
            return np.empty((0, len(self.weights["bias"])), np.float32)
        return _softmax(np.concatenate(pooled) @ self.weights["output"] + self.weights["bias"])

    def fit(self, codes: np.ndarray, text: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of whole texts; every class is drawn equally often.

        ``text`` (ascending) numbers the text of each window and ``labels`` has one class for each text. A step
        draws a few windows of each of its texts and compares their pooled result with the text's class.
        """
        draw = np.random.default_rng(1)
        chance = 1 / np.bincount(labels)[labels]
        order = draw.choice(len(labels), (steps, batch), p=chance / chance.sum())
        held = np.bincount(text, minlength=len(labels))
        firsts = np.cumsum(held) - held
        means = {name: np.zeros_like(value) for name, value in self.weights.items()}
        squares = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step, rows in enumerate(order, 1):
            drawn = firsts[rows, None] + (draw.random((batch, DRAWN)) * held[rows, None]).astype(np.int64)
            slope = self._slopes(codes[drawn.ravel()], labels[rows])
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for name, value in slope.items():
                means[name] += 0.1 * (value - means[name])
                squares[name] += 0.001 * (value**2 - squares[name])
                mean, square = means[name] / (1 - 0.9**step), squares[name] / (1 - 0.999**step)
                self.weights[name] -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)

    def _slopes(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss of texts with ``DRAWN`` windows each.

        Only the window position of a filter's largest response matters. The geometric mean of the windows'
        probabilities, scaled to sum to one, is the softmax of their mean features.
        """
        embedding, count = self.weights["embedding"], len(codes)
        best = {width: self._responses(codes, width).argmax(axis=1) for width in WIDTHS}
        peaks = []
        for width, at in best.items():
            covered = embedding[codes[np.arange(count)[:, None, None], at[:, :, None] + np.arange(width)]]
            peaks.append((width, at, covered))
        tops = [np.einsum("nfwe,wef->nf", covered, self.weights[f"filter{width}"]) for width, _, covered in peaks]
        pooled = np.tanh(np.concatenate(tops, axis=1))
        together = pooled.reshape(len(labels), DRAWN, -1).mean(axis=1)
        error = _softmax(together @ self.weights["output"] + self.weights["bias"])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = {"output": together.T @ error, "bias": error.sum(axis=0), "embedding": np.zeros_like(embedding)}
        back = np.repeat(error @ self.weights["output"].T / DRAWN, DRAWN, axis=0) * (1 - pooled**2)
        for number, (width, at, covered) in enumerate(peaks):
            part = back[:, number * FILTERS : (number + 1) * FILTERS]
            slopes[f"filter{width}"] = np.einsum("nf,nfwe->wef", part, covered)
            used = codes[np.arange(count)[:, None, None], at[:, :, None] + np.arange(width)]
            np.add.at(slopes["embedding"], used, np.einsum("nf,wef->nfwe", part, self.weights[f"filter{width}"]))
        return slopes


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
