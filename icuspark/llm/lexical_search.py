"""Ranked lexical search: hashed sketches bound every score, exact scoring stops at a threshold.

Each document has a sketch, a row of counters.  Every term falls on the two
counters that its hash names, and a counter keeps the largest count among its
terms.  The lower of a term's counters is therefore never below the term's own
count, and a query that looks up all its terms gets an upper bound of the
document's score.  Sketches
grow with the number of distinct terms, so texts of any length share few
counters.

A search takes a batch of queries over the whole index.  Every task looks up all
queries for a block of documents at once, then scores documents exactly in
descending order of their bounds until a bound falls below the last of the
``k`` best.  The results are those of scoring every document.  Tasks hand on
``k`` rows for a query at most.

The score is BM25-like, in whole numbers: with ``N`` documents that have terms,
``L`` terms in all of them, ``n`` in the document, ``tf`` occurrences in it and
``df`` documents that hold the term, a term adds ``w * (10^9 tf // (1000 tf + 20 m))``
where ``w = floor(1000 ln((2N + 2) / (2df + 1)))`` and ``m = 50 + 50 n N // L``.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII; only A-Z are lower-cased.

Edge cases: NULL and empty texts have no terms, are not counted and are never
found; queries without terms find nothing; rows of one query id are one query;
repeated documents are ranked one by one; equal scores are ranked by document
id, NULL last.  Other columns of both tables are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuspark.session import checkpoint_dir, let_workers_import
from icuspark.sources.sinks import stage_table

COUNTERS_PER_TERM = 16
FULL = 255  # a counter that holds this or more
BATCH_TERMS = 100_000  # terms of the queries that travel to the tasks together
BLOCK = 1 << 20  # looked-up counters held at a time
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _width(n_distinct: int) -> int:
    return 1 << (COUNTERS_PER_TERM * n_distinct).bit_length()


def _places(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each hash in a sketch whose width is a power of two."""
    last = np.uint64(width - 1)
    return hashes & last, (hashes * np.uint64(0x9E3779B1) >> np.uint64(20)) & last


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of documents (id, UTF-8 text), handed on some hundred at a time."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            ids, texts = batch.slice(start, 500).columns
            rows = []
            for doc_id, text in zip(ids, texts):
                found = Counter(terms(text.as_py()))
                if not found:
                    continue
                counts = np.fromiter(found.values(), np.uint32, len(found))
                hashes = np.fromiter(map(crc32, found), np.uint64, len(found))
                sketch = np.zeros(_width(len(found)), np.uint8)
                for places in _places(hashes, len(sketch)):
                    np.maximum.at(sketch, places, np.minimum(counts, FULL).astype(np.uint8))
                rows.append((doc_id.as_py(), int(counts.sum()), pack(b" ".join(found)), counts.tobytes(), pack(sketch.tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 3)],
                                                 names=["doc_id", "n_terms", "terms", "counts", "sketch"])


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (integer ``doc_id``, ``text``): one row per document that has terms."""
    let_workers_import(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        _describe, "doc_id long, n_terms long, terms binary, counts binary, sketch binary")
    return stage_table(rows, f"{checkpoint_dir(docs.sparkSession)}/icuspark-stage")


@dataclass
class Queries:
    """A batch of queries: their ids, all distinct terms, and which of these each query has."""
    ids: list
    terms: list[bytes]
    members: list[np.ndarray]


def _query_batches(queries: DataFrame) -> Iterator[Queries]:
    """Queries in batches of about ``BATCH_TERMS`` terms; rows are read one partition at a time."""
    ids, sets, size = [], [], 0

    def batch() -> Queries:
        names = sorted(set().union(*sets))
        place = {name: i for i, name in enumerate(names)}
        return Queries(ids, names, [np.array(sorted(place[t] for t in s), np.int64) for s in sets])

    for row in queries.select("item_id", F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        found = set(terms(row[1]))
        if ids and ids[-1] == row[0]:
            sets[-1] |= found
            continue
        if size > BATCH_TERMS:
            yield batch()
            ids, sets, size = [], [], 0
        ids.append(row[0])
        sets.append(found)
        size += len(found)
    if ids:
        yield batch()


def _document_counts(index: DataFrame, names: list[bytes]) -> np.ndarray:
    """How many documents hold each of the terms."""
    place = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, unpack = np.zeros(len(place), np.int64), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for held in batch.column(0):
                total[[place[t] for t in place.keys() & unpack(held.as_py()).split()]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    total = np.zeros(len(names), np.int64)
    for term, n in found:
        total[term] = n
    return total


def _ranker(queries: Queries, weights: list[int], n_docs: int, n_terms: int, k: int) -> Callable:
    hashes = np.array([crc32(t) for t in queries.terms], np.uint64)
    weight = np.array(weights, np.float64)[:, None]
    own_terms = [[(queries.terms[i], weights[i]) for i in own] for own in queries.members]

    def bounds(sketches: list[bytes], m: np.ndarray) -> Iterator[np.ndarray]:
        """For each query the upper bounds of all documents, whose sketches are equally long."""
        counters = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        one, other = _places(hashes, counters.shape[1])
        tf = np.minimum(counters.T[one], counters.T[other]).astype(np.float64)
        # The factor stands above all rounding of the sums.
        most = np.where(tf == FULL, 1e6, 1e9 * tf / (1000 * tf + 20 * m)) * weight * (1 + 1e-9)
        for own in queries.members:
            yield most[own].sum(axis=0)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.ids]
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            ids, size, held, counts, sketches = (batch.column(i) for i in range(5))
            ids = ids.to_pylist()
            m = 50 + 50 * size.to_numpy() * n_docs // n_terms
            widths = np.array([_width(n // 4) for n in pa.compute.binary_length(counts).to_pylist()])
            for width in np.unique(widths):
                alike = np.flatnonzero(widths == width)
                step = max(1, BLOCK // max(width, len(hashes)))
                for block in np.split(alike, range(step, len(alike), step)):
                    tf_of = {}

                    def score(at: int, own: list[tuple[bytes, int]]) -> int:
                        if at not in tf_of:
                            tf_of[at] = dict(zip(unpack(held[at].as_py()).split(), np.frombuffer(counts[at].as_py(), np.uint32).tolist()))
                        tf, extra = tf_of[at], 20 * int(m[at])
                        return sum(w * (10**9 * tf[t] // (1000 * tf[t] + extra)) for t, w in own if t in tf)

                    for top, own, bound in zip(best, own_terms, bounds([unpack(sketches[i].as_py()) for i in block], m[block])):
                        least = top[0][0] if len(top) == k else 1
                        near = np.flatnonzero(bound >= least)
                        for i in near[np.argsort(-bound[near])]:
                            if len(top) == k and bound[i] < top[0][0]:
                                break
                            at = block[i]
                            row = (score(at, own), ids[at] is not None, -(ids[at] or 0))
                            if row[0] > 0 and len(top) < k:
                                heapq.heappush(top, row)
                            elif row[0] > 0:
                                heapq.heappushpop(top, row)
        rows = [(no, -doc if known else None, score) for no, top in enumerate(best) for score, known, doc in top]
        columns = zip(*rows) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return rank


def search(index: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of every query (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``."""
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    id_type = queries.schema["item_id"].dataType
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    results = [empty.withColumn("item_id", F.col("item_id").cast(id_type))]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for batch in _query_batches(queries) if n_docs else ():
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                   for df in _document_counts(index, batch.terms).tolist()]
        found = index.select("doc_id", "n_terms", "terms", "counts", "sketch").mapInArrow(
            _ranker(batch, weights, n_docs, n_terms, k), "query long, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(batch.ids)), f"no long, item_id {id_type.simpleString()}")
        results.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                       .join(F.broadcast(names), F.col("query") == F.col("no"))
                       .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)
