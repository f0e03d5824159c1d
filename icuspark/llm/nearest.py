"""Nearest neighbours by inner product from a multi-index over binary codes.

Vectors become codes of ``BITS`` bits, the signs after rotations that were
learned so that the signs lose little of the vectors.  The table is dealt into
shards of bounded size.  Each shard holds one index per ``SUBSTRING`` bits of
the code.  If two codes differ in fewer than s (r + 1) bits, at least one of
their s substrings differs in r bits at most, so probing all substring values
within r bits finds every code in that radius.  A search widens r until at
least ``CANDIDATES`` codes of the shard lie within the radius, then ranks them
by the inner product of the original vectors in double precision.

Inner products of vectors of different length are no angles.  Each vector
therefore gets one more component that brings it to the length of the longest
of its shard, and shards hold vectors of similar length.

The rotations are learned on at most ``SAMPLE`` vectors chosen by a hash;
every vector is indexed.  Queries are a stated share of the table and meet the
shards in blocks; each shard returns its k best per query.

Edge cases: vectors that are NULL, empty, all zeros, of another dimension than
most, or with a NULL or non-finite component take no part; equal vectors are
ranked by id; a table with fewer candidates than k returns them all.  Repeated
rows count once.  Rows that share an id but not the vector are all found, and
the smallest of their vectors is the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuspark.session import cut_lineage, let_workers_import

BITS = 128
SUBSTRING = 8
CANDIDATES = 1_024
SHARD_ROWS = 8_192
SAMPLE = 10_000
_VALUES = np.arange(1 << SUBSTRING)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``norm`` of the vectors that take part."""
    v = F.col(vector).cast("array<double>")
    rows = table.select(F.col(vec_id).alias("vec_id"), v.alias("vector"))
    good = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & good).withColumn(
        "norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).where("norm > 0")
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n").collect()
    return rows.where(F.size("vector") == (size[0][0] if size else 0))


def learn_rotations(sample: np.ndarray, bits: int = BITS, steps: int = 30) -> np.ndarray:
    """Rotations whose signs lie close to the vectors themselves, side by side (dimension x bits)."""
    rng = np.random.default_rng(3)
    n = sample.shape[1]
    parts = []
    while sum(p.shape[1] for p in parts) < bits:
        rotation = np.linalg.qr(rng.normal(size=(n, n)))[0]
        for _ in range(steps):
            u, _, vt = np.linalg.svd(np.sign(sample @ rotation).T @ sample)
            rotation = (u @ vt).T
        parts.append(rotation)
    return np.hstack(parts)[:, :bits]


def _codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


class ShardIndex:
    """Multi-index over the codes of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotations: np.ndarray):
        # Equal vectors share a code place; their ids are kept in order.
        order = np.argsort(ids, kind="stable")
        self.vectors, first, own = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
        grouped = np.argsort(own.ravel(), kind="stable")
        ids, own = ids[order][grouped], own.ravel()[grouped]
        new = np.append(True, (ids[1:] != ids[:-1]) | (own[1:] != own[:-1]))
        self.ids, own = ids[new], own[new]
        self.starts = np.searchsorted(own, np.arange(len(self.vectors) + 1))
        squares = (self.vectors**2).sum(1)
        filled = np.column_stack([self.vectors, np.sqrt(np.maximum(0, squares.max() - squares))])
        self.rotations, self.codes = rotations, _codes(filled, rotations)
        self.words = np.ascontiguousarray(self.codes).view(np.uint64)
        self.order = np.argsort(self.codes, axis=0, kind="stable").astype(np.int32)
        self.cuts = [np.searchsorted(self.codes[self.order[:, j], j], np.arange((1 << SUBSTRING) + 1))
                     for j in range(self.codes.shape[1])]
        self.probes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def probe(self, j: int, value: int) -> tuple[np.ndarray, np.ndarray]:
        """The shard's codes by how far their substring ``j`` is from ``value``, and where each distance ends.

        Joined from the index's buckets at the first query that has this substring.
        """
        if (j, value) not in self.probes:
            cuts, near = self.cuts[j], np.argsort(_APART[value], kind="stable")
            sizes = np.diff(cuts)[near]
            self.probes[j, value] = (np.concatenate([self.order[cuts[v]:cuts[v + 1], j] for v in near]),
                                     np.bincount(_APART[value][near], sizes, SUBSTRING + 1).cumsum().astype(int))
        return self.probes[j, value]

    def candidates(self, code: np.ndarray, wanted: int) -> np.ndarray:
        """At least ``wanted`` codes, all within the smallest radius that holds as many, or the whole shard."""
        wanted = min(wanted, len(self.codes))
        found, word = np.zeros(len(self.codes), bool), code.view(np.uint64)
        probes = [self.probe(j, int(part)) for j, part in enumerate(code)]
        for reach in range(SUBSTRING + 1):
            for rows, ends in probes:
                found[rows[ends[reach - 1] if reach else 0:ends[reach]]] = True
            near = np.flatnonzero(found)
            if len(near) < wanted:
                continue
            apart = np.bitwise_count(self.words[near] ^ word).sum(1)
            # Every code up to this distance has been met.
            complete = len(code) * (reach + 1) - 1
            within = np.bincount(apart, minlength=complete + 1)[:complete + 1].cumsum()
            if within[-1] >= wanted:
                return near[apart <= np.searchsorted(within, wanted)]
        return np.arange(len(found))

    def nearest(self, own_id: int, query: np.ndarray, k: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        # The query's own rows are taken out below, so as many more are looked for.
        reach = k + np.count_nonzero(self.ids == own_id)
        near = self.candidates(_codes(np.append(query, 0)[None], self.rotations)[0], max(wanted, reach))
        scores = self.vectors[near] @ query
        best = np.argsort(-scores, kind="stable")
        limit = scores[best[min(reach, len(best)) - 1]]
        best = best[scores[best] >= limit]
        parts = [self.ids[self.starts[near[i]]:self.starts[near[i] + 1]][:reach] for i in best]
        ids = np.concatenate(parts)
        scores = np.repeat(scores[best], [len(p) for p in parts])
        ids, scores = ids[ids != own_id], scores[ids != own_id]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding", shard_rows: int = SHARD_ROWS,
                       candidates: int = CANDIDATES) -> DataFrame:
    """For each vector that ``is_query`` (a condition on ``vec_id``) picks, its ``k`` nearest others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    let_workers_import(table.sparkSession)
    rows = cut_lineage(usable_vectors(table, vec_id, vector).withColumn("band", F.round(2 * F.log2("norm")).cast("int")))
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()])
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return table.sparkSession.createDataFrame([], result)
    sample = np.column_stack([sample, np.zeros(len(sample))])
    rotations = learn_rotations(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    # A band of lengths spans a factor of 1.4, so there are few of them in any table.
    bands = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).orderBy("band").collect()
    shards = [int(b["n"] // shard_rows) + 1 for b in bands]
    firsts = np.cumsum([0, *shards])
    place = F.lit(None).cast("long")
    for band, first, n in zip(bands, firsts, shards):
        place = F.when(F.col("band") == band["band"], int(first) + F.pmod(F.xxhash64("vec_id"), F.lit(n))).otherwise(place)
    indexed = rows.select(place.alias("shard"), "vec_id", "vector")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(int(firsts[-1]) - 1).cast("long"))).alias("shard"), "vec_id", "vector")

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(asked):
            matrix = lambda t: np.stack(t["vector"].combine_chunks().to_numpy(zero_copy_only=False))
            index = ShardIndex(own["vec_id"].to_numpy(), matrix(own), rotations)
            for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked)):
                ids, scores = index.nearest(query_id, query, k, candidates)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (indexed.groupBy("shard").cogroup(queries.groupBy("shard"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
