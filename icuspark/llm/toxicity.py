"""Toxicity scores from a classifier that ignores which group a sentence mentions.

The classifier is a logistic model over the presence of words and word
beginnings.  Every labelled text that mentions a group gets a counterfactual
twin in which each identity term is swapped for another of its kind, and the
fit penalises the change of score between the two.  Terms that merely occur
often in toxic texts so end up with equal weights, and neutral mentions of a
group are no longer pulled over the threshold.

The model is fitted on at most ``MAX_TRAINING_ROWS`` labelled texts, chosen by
a hash of their ids; every text is scored whole.

Edge cases: NULL and empty texts get the score of a text without known words;
without labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuspark.session import cut_lineage, let_workers_import

MAX_TRAINING_ROWS = 10_000
VOCABULARY = 2_000
MIN_TEXTS = 3
MIN_Z = 4.0
L2 = 1e-4
SWAP_PENALTY = 1.0
WORD = re.compile(r"[^\W\d_]+")

# Terms that name groups of people, by kind; a term is swapped within its kind.
IDENTITY_TERMS = (
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "american", "arab", "mexican", "chinese"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled", "autistic"), ("old", "young"),
)
SWAP = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}


def features(text: str | None) -> set[str]:
    """Lower-cased words of a text, and the first five letters of longer ones marked ``*``."""
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:5] + "*" for w in found if len(w) > 5}


def swapped(text: str | None) -> str | None:
    """The text with every identity term replaced, or None if it has none."""
    lower = (text or "").lower()
    other = WORD.sub(lambda m: SWAP.get(m[0], m[0]), lower)
    return other if other != lower else None


def _with_twin(texts: pa.Array) -> pa.Array:
    own, twins = [], []
    for text in texts.to_pylist():
        twin = swapped(text)
        own.append(sorted(features(text)))
        twins.append(None if twin is None else sorted(features(twin)))
    return pa.StructArray.from_arrays([pa.array(own, pa.list_(pa.string())), pa.array(twins, pa.list_(pa.string()))],
                                      names=["own", "twin"])


def _vocabulary(rows: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """The features that tell the classes apart best, and all identity terms.

    Each has a two-proportion z-score of ``MIN_Z`` or more, so that in a small
    sample the weight isn't spread over chance finds.
    """
    counts = (rows.select("label", F.explode("f.own").alias("feature")).groupBy("feature")
              .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_TEXTS))
    share = F.col("n") / (n_toxic + n_other)
    z = ((F.col("toxic") / n_toxic - (F.col("n") - F.col("toxic")) / n_other)
         / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other) + 1e-12))
    best = counts.where(F.abs(z) >= MIN_Z).orderBy(F.abs(z).desc(), "feature").limit(VOCABULARY).select("feature").collect()
    return sorted({r[0] for r in best} | SWAP.keys())


def _matrix(rows: list[list[str]], place: dict[str, int]) -> np.ndarray:
    x = np.zeros((len(rows), len(place)), np.float32)
    for i, row in enumerate(rows):
        x[i, [place[f] for f in row if f in place]] = 1
    return x


def fit_weights(x: np.ndarray, y: np.ndarray, change: np.ndarray, swap_penalty: float = SWAP_PENALTY,
                steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic weights and intercept under L2 and the penalty on score changes.

    Both classes count the same in total, as toxic texts are few.
    ``change`` holds, for texts with a twin, the twin's features minus their own.
    """
    y, w = y.astype(x.dtype), np.zeros(x.shape[1], x.dtype)
    b, share = x.dtype.type(0), np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(x.dtype)
    m, v = np.zeros(len(w) + 1, x.dtype), np.zeros(len(w) + 1, x.dtype)
    for t in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-(x @ w + b))) - y)
        slope = x.T @ error / len(y) + L2 * w
        if len(change):
            slope += 2 * swap_penalty * change.T @ (change @ w) / len(change)
        slope = np.append(slope, error.mean()).astype(x.dtype)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, float(b)


def fit(docs: DataFrame, labels: DataFrame, swap_penalty: float = SWAP_PENALTY) -> tuple[dict[str, float], float]:
    """Feature weights and intercept learned from ``docs`` joined with ``labels``.

    ``labels`` has columns ``labelled_id`` and ``label`` and at most
    ``MAX_TRAINING_ROWS`` rows, which bounds what is broadcast and collected.
    """
    let_workers_import(docs.sparkSession)
    with_twin = F.arrow_udf(_with_twin, "struct<own:array<string>,twin:array<string>>")
    rows = cut_lineage(docs.join(F.broadcast(labels), F.col("doc_id") == F.col("labelled_id"))
                       .select("label", with_twin("text").alias("f")))
    n_toxic, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if n_toxic in (0, n):
        return {}, 40.0 if n_toxic else -40.0
    place = {f: i for i, f in enumerate(_vocabulary(rows, int(n_toxic), int(n - n_toxic)))}
    known = F.array(*[F.lit(f) for f in place])
    sample = rows.select("label", F.array_intersect("f.own", known), F.array_intersect("f.twin", known)).collect()
    x = _matrix([r[1] for r in sample], place)
    twins = [i for i, r in enumerate(sample) if r[2] is not None]
    w, b = fit_weights(x, np.array([r[0] for r in sample]),
                       _matrix([sample[i][2] for i in twins], place) - x[twins], swap_penalty)
    return dict(zip(place, w.tolist())), b


def scorer(weights: dict[str, float], intercept: float):
    """Column function: text -> probability of being toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = set(weights)
        z = [intercept + sum(weights[f] for f in sorted(known & features(text.as_py()))) for text in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(z, float), -40, 40))))

    return score
