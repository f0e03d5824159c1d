"""64-bit fingerprints of words and byte strings, computed for many texts at a time.

``Rolling`` holds running sums of a polynomial over a run of bytes, so the
fingerprint of any stretch of them is one subtraction and one product.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, grown on demand."""
    have = _powers.get("n", 0)
    if have < n:
        size = max(n, 2 * have, 1 << 18)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


class Rolling:
    """Fingerprints of stretches of ``data``."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all stretches of ``size`` bytes, by their start."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def shingle_sets(texts: list[str | None], size: int, chunk: int = 1 << 18) -> list[np.ndarray]:
    """For each text the sorted fingerprints of its distinct runs of ``size`` words.

    ASCII capitals count as small letters.  A text of fewer words has one run,
    all of it; a text without words has none.  Texts are worked on in chunks of some
    ``chunk`` bytes, as the arrays for a chunk are many times its size.
    """
    sets: list[np.ndarray] = []
    waiting: list[bytes] = []
    n = 0
    for i, text in enumerate(texts):
        waiting.append((text or "").encode())
        n += len(waiting[-1]) + 1
        if n >= chunk or i == len(texts) - 1:
            sets += _chunk_sets(waiting, size)
            waiting, n = [], 0
    return sets


def _chunk_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.concatenate([[False], ~_IS_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = Rolling(data).of(starts, ends)
    first = np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        runs[:len(words) - k] = runs[:len(words) - k] * np.uint64(_BASE) + words[k:]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            h = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                h = h * np.uint64(_BASE) + w
            sets.append(mix(h) if b > a else h[:0])
    return sets
