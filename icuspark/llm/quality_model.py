"""Quality scores from random-indexing word vectors and a small calibrated network.

Every token has a fixed sparse random index vector.  A token's word vector is
the sum of the index vectors of its neighbours over the whole corpus, which
needs one pass and merges by addition.  Tokens are hashed into ``BUCKETS``
places, so the table of vectors has a fixed size however large the vocabulary.

A document is pooled into the mean vector of its tokens, the mean vector of its
distinct tokens and its length.  A two-layer network turns these into a
probability, with a temperature fitted on texts that took no part in the
training of the weights.

The network is fitted on at most ``MAX_TRAINING_ROWS`` labelled documents;
word vectors and scores cover all documents and whole texts.

Edge cases: NULL and empty texts are pooled to zeros and scored like others;
without labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuspark.session import let_workers_import

MAX_TRAINING_ROWS = 20_000
BUCKETS = 1 << 14
SIZE = 32
NONZEROS = 4
REACH = 2
# Stands between texts, so that words of one are no neighbours of another's.
BLANK = BUCKETS
HIDDEN = 32
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
# Marks that stand beside a token: written in capitals, same as the token before.
CAPITALS, AGAIN = 0, 1


class _Buckets(dict):
    """Token -> bucket, remembered; the first buckets are kept for the marks."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bucket = self[token] = 2 + zlib.crc32(token.lower().encode()) % (BUCKETS - 2)
        return bucket


_buckets = _Buckets()


def token_ids(text: str | None) -> np.ndarray:
    """Buckets of a text's tokens and marks in order."""
    tokens = TOKEN.findall(text or "")
    ids = np.array([_buckets[t] for t in tokens], np.int64)
    capitals = np.array([len(t) > 1 and t.isupper() for t in tokens], bool)
    again = np.append(False, ids[1:] == ids[:-1])[:len(ids)]
    marks = np.stack([ids, np.where(capitals, CAPITALS, -1), np.where(again, AGAIN, -1)], 1).ravel()
    return marks[marks >= 0]


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every bucket's index vector; that of ``BLANK`` is all zeros."""
    rng = np.random.default_rng(17)
    places = rng.permuted(np.tile(np.arange(SIZE), (BUCKETS, 1)), axis=1)[:, :NONZEROS]
    signs = rng.choice([-1.0, 1.0], (BUCKETS, NONZEROS))
    return np.vstack([places, np.zeros((1, NONZEROS), int)]), np.vstack([signs, np.zeros((1, NONZEROS))])


def _add_contexts(total: np.ndarray, ids: np.ndarray, places: np.ndarray, signs: np.ndarray) -> None:
    for reach in range(1, REACH + 1):
        for token, near in ((ids[:-reach], ids[reach:]), (ids[reach:], ids[:-reach])):
            for k in range(NONZEROS):
                total += np.bincount(token * SIZE + places[near, k], signs[near, k], len(total))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit word vectors of all buckets (``BUCKETS`` x ``SIZE``), learned from every text.

    Each task adds up the contexts of its texts; Spark adds the tasks' sums by
    bucket.  The sums are whole numbers and no context reaches into another
    text, so the result does not depend on how texts are dealt to tasks.  It has
    a fixed size.
    """
    let_workers_import(docs.sparkSession)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total, waiting, n = np.zeros((BUCKETS + 1) * SIZE), [], 0
        gap = np.full(REACH, BLANK)
        for batch in batches:
            for value in batch.column(0):
                # Texts are added up one by one when long, otherwise many at a time.
                waiting += [token_ids(value.as_py()), gap]
                n += len(waiting[-2])
                if n > 1_000_000:
                    _add_contexts(total, np.concatenate(waiting), places, signs)
                    waiting, n = [], 0
        _add_contexts(total, np.concatenate([gap, *waiting]), places, signs)
        total = total.reshape(BUCKETS + 1, SIZE)[:BUCKETS]
        used = np.flatnonzero(np.abs(total).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(total[used, i]) for i in range(SIZE)]],
                                         names=["bucket", *[f"v{i}" for i in range(SIZE)]])

    names = [f"v{i}" for i in range(SIZE)]
    sums = (docs.select(text).mapInArrow(contexts, "bucket long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]))
    vectors = np.zeros((BUCKETS, SIZE))
    for row in sums.collect():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooler(vectors: np.ndarray) -> Callable[[str], Column]:
    """Column function: text -> pooled features."""
    vectors = vectors.astype(np.float32)

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), 2 * SIZE + 1), np.float32)
        for i, text in enumerate(texts):
            counts = np.bincount(token_ids(text.as_py()), minlength=1)
            used = np.flatnonzero(counts)
            if len(used):
                own = vectors[used]
                out[i, :SIZE] = counts[used] @ own / counts.sum()
                out[i, SIZE:-1] = own.mean(0)
                out[i, -1] = np.log1p(counts.sum()) / 10
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * out.shape[1], pa.int32()),
                                        pa.array(out.ravel()))

    return pool


class Network:
    """Two layers, then a temperature."""

    def __init__(self, n_inputs: int):
        rng = np.random.default_rng(5)
        self.mean, self.scale = np.zeros(n_inputs), np.ones(n_inputs)
        self.parts = [rng.normal(0, n_inputs**-0.5, (n_inputs, HIDDEN)), np.zeros(HIDDEN),
                      rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.parts
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.01) -> "Network":
        """Weights from nine tenths of the rows, the temperature from the rest."""
        rng = np.random.default_rng(11)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        order = rng.permutation(len(x))
        rest, own = order[:max(1, len(x) // 10)], order[max(1, len(x) // 10):]
        m, v, t = [0 * p for p in self.parts], [0 * p for p in self.parts], 0
        for _ in range(epochs):
            rng.shuffle(own)
            for rows in np.array_split(own, max(1, len(own) // 256)):
                w1, b1, w2, b2 = self.parts
                a = (x[rows] - self.mean) / self.scale
                h = np.tanh(a @ w1 + b1)
                error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -40, 40))) - y[rows]) / max(1, len(rows))
                back = np.outer(error, w2) * (1 - h**2)
                slopes = [a.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                t += 1
                for i, s in enumerate(slopes):
                    m[i], v[i] = 0.9 * m[i] + 0.1 * s, 0.999 * v[i] + 0.001 * s * s
                    self.parts[i] = self.parts[i] - rate * m[i] / (1 - 0.9**t) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
        z = self.logits(x[rest])
        loss = lambda temperature: np.logaddexp(0, np.where(y[rest] > 0, -z, z) / temperature).mean()
        self.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
        return self


def fit_network(pooled: DataFrame, labels: DataFrame) -> Network | float:
    """The network fitted on ``pooled`` (``doc_id``, ``features``) and its labels.

    ``labels`` has at most ``MAX_TRAINING_ROWS`` rows, which bounds what is
    broadcast and collected.  With labels of one kind only, that share is returned.
    """
    rows = (pooled.join(F.broadcast(labels), F.col("doc_id") == F.col("labelled_id"))
            .select("label", "features").toPandas())
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return float(y.mean()) if len(y) else 0.5
    return Network(2 * SIZE + 1).fit(np.stack(rows["features"]).astype(float), y)


def scorer(network: Network | float) -> Callable[[str], Column]:
    """Column function: pooled features -> probability of good quality."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        if isinstance(network, float):
            return pa.array(np.full(len(features), network))
        x = features.values.to_numpy(zero_copy_only=False).reshape(len(features), -1)
        return pa.array(network.probabilities(x.astype(float)))

    return score
