"""Documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

The documents by n-grams matrix is never built whole.  Its overlap counts come
from blocks, and bounds that follow from the set sizes keep almost everything
out of them.  Two sets of Jaccard similarity t or more share at least the t-th
part of either set, so at most n - ceil(t n) of a set's n n-grams may be foreign
to the other.

1. Documents with equal sets are one class; all further work is on classes.
2. Column blocks of the matrix, cut by n-gram, count for every class the
   n-grams that no other class has, looking at its first n-grams in hash order.
   A class with too many of them has no partner.  Most documents end here.
3. The others put their n-grams in order of document frequency, the rarest
   first.  Partners share one of the first n - ceil(t n) + 1, so classes that
   share none of these are never compared.  Groups of classes that do are the
   row blocks.
4. Within a row block the product is summed up over blocks of columns; pairs
   that can't reach the bound any more are discarded.  A block returns a
   spanning forest of the links, never all pairs of a family of copies.  A
   large family is first compared with a bounded part of itself, then only the
   classes left unconnected meet the rest.

Classes and n-grams are told apart by 64-bit fingerprints.

Edge cases: texts without words have empty sets and no links; rows without an
id take part, and a component's id is its smallest one; repeated rows fall into
one class; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuspark.session import cut_lineage, let_workers_import

from .components import connected_components, shuffled
from .fingerprints import mix, shingle_sets

WORDS = 5
PERCENT = 75
BLOCK_ENTRIES = 500_000
TILE = 1024
# Sets of a tile that are compared with all others at a time, which bounds a worker's memory.
TILE_ROWS = 256


def spare(n):
    """How many n-grams of a set of ``n`` its partner may lack (works on numbers, arrays and columns)."""
    return n - F.ceil(n * PERCENT / 100) if not isinstance(n, (int, np.ndarray, np.integer)) else n - -(-n * PERCENT // 100)


def _class_key(grams: np.ndarray) -> int:
    """Fingerprint of a whole set."""
    return int(mix(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].view(np.int64))


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    data = values.tobytes()
    width = values.dtype.itemsize
    return pa.array([data[a * width:b * width] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers packed in each binary value, without copying them."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _sign(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts.to_pylist(), WORDS)
    return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([_class_key(s) for s in sets], pa.int64())], names=["n", "key"])


def _grams(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts.to_pylist(), WORDS)], pa.binary())


def _first_grams(n_blocks: int):
    """Emits column blocks of the classes' first n-grams: sorted n-grams with their owners.

    An n-gram that several classes of a batch hold is sent with two of them, which
    is enough to know it is shared.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_class_key(s): s for s in shingle_sets(batch.column(0).to_pylist(), WORDS) if len(s)}
            if not sets:
                continue
            first = [s[:spare(len(s)) + 1 + len(s) // 10] for s in sets.values()]
            keys = np.repeat(np.array(list(sets), np.int64), [len(s) for s in first])
            grams = np.concatenate(first)
            low, high, grams = _owners(grams, keys)
            more = low != high
            grams, keys = np.concatenate([grams, grams[more]]), np.concatenate([low, high[more]])
            block = (grams % np.uint64(n_blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(n_blocks + 1))
            used = np.flatnonzero(np.diff(cuts))
            own = [np.unique(keys[order[cuts[b]:cuts[b + 1]]], return_inverse=True) for b in used]
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int64()),
                pa.array([grams[order[cuts[b]:cuts[b + 1]]].tobytes() for b in used], pa.binary()),
                pa.array([k.tobytes() for k, _ in own], pa.binary()),
                pa.array([i.astype(np.uint16 if len(k) < 65536 else np.uint32).tobytes() for k, i in own], pa.binary()),
            ], names=["block", "grams", "keys", "owners"])

    return emit


def _owners(grams: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest and largest owner of every distinct n-gram, and the n-grams."""
    order = np.argsort(grams, kind="stable")
    grams, keys = grams[order], keys[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return np.minimum.reduceat(keys, starts), np.maximum.reduceat(keys, starts), grams[starts]


def _count_own(table: pa.Table, n_parts: int) -> pa.Table:
    """For one column block: how many n-grams each class has for itself, packed by parts of the classes."""
    grams = _arrays(table["grams"], np.uint64)
    keys = []
    for g, k, i in zip(grams, _arrays(table["keys"], np.int64), table["owners"]):
        i = i.as_buffer()
        keys.append(k[np.frombuffer(i, np.uint16 if i.size * 4 == g.nbytes else np.uint32)])
    low, high, _ = _owners(np.concatenate(grams), np.concatenate(keys))
    key, own = np.unique(low[low == high], return_counts=True)
    part = key % n_parts
    order = np.argsort(part, kind="stable")
    used, cuts = np.unique(part[order], return_index=True)
    cuts = np.append(cuts, len(key))
    return pa.table({"part": used, "keys": _binary(key[order], cuts), "own": _binary(own[order].astype(np.int32), cuts)})


def _add_own(table: pa.Table) -> pa.Table:
    """For one part of the classes: their counts over all column blocks."""
    joined = lambda name, kind: np.concatenate(_arrays(table[name], kind))
    key, place = np.unique(joined("keys", np.int64), return_inverse=True)
    return pa.table({"key": key, "own": np.bincount(place, joined("own", np.int32)).astype(np.int64)})


def _column_blocks(n_blocks: int):
    """Emits each set's n-grams by column block."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, n, grams in zip(*[c.to_pylist() for c in batch.columns]):
                grams = np.frombuffer(grams, np.uint64)
                block = grams % np.uint64(n_blocks)
                rows += [(int(b), key, n, grams[block == b].tobytes()) for b in np.unique(block)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 4, [pa.int64(), pa.int64(), pa.int64(), pa.binary()])],
                names=["block", "key", "n", "grams"])

    return emit


_SHARED = np.dtype([("held_by", ">u4"), ("gram", ">u8")])


def _shared_grams(table: pa.Table) -> pa.Table:
    """For one column block: each set's n-grams that other sets hold too, with their frequency."""
    parts = _arrays(table["grams"], np.uint64)
    _, place, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    held_by = counts[place]
    out, at = [], 0
    for part in parts:
        here = held_by[at:at + len(part)]
        at += len(part)
        rows = np.empty((here > 1).sum(), _SHARED)
        rows["held_by"], rows["gram"] = here[here > 1], part[here > 1]
        out.append(rows.tobytes())
    return pa.table({"key": table["key"], "n": table["n"], "shared": pa.array(out, pa.binary())})


def _rarest(sizes: pa.Array, shared: pa.Array) -> pa.Array:
    """The shared ones among a set's rarest n-grams that a partner must share one of."""
    out = []
    for n, parts in zip(sizes.to_pylist(), shared.to_pylist()):
        rows = np.sort(np.frombuffer(b"".join(parts), _SHARED), order=["held_by", "gram"])
        left = spare(n) + 1 - (n - len(rows))
        out.append(rows["gram"][:max(0, left)].astype(np.uint64).view(np.int64))
    ends = np.cumsum([0, *map(len, out)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *out])))


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 1024) -> np.ndarray:
    """Which pairs of a left and a right set are similar enough, by summing up column blocks."""
    a, b = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    grams, place = np.unique(np.concatenate(left + right), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), np.concatenate([a, b]))
    held = np.bincount(place)
    rows, place = rows[held[place] > 1], place[held[place] > 1]
    place = np.unique(place, return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    # 100 * common >= PERCENT * (a + b - common)
    need = -(-PERCENT * np.add.outer(a, b) // (100 + PERCENT))
    alive = need <= np.minimum.outer(a, b)
    common = np.zeros(alive.shape, np.float32)
    rest = np.bincount(rows, minlength=len(a) + len(b))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        if not alive.any():
            break
        lo, hi = np.searchsorted(place, [start, start + columns])
        width = min(columns, int(place[-1]) + 1 - start)
        block = np.zeros((len(a) + len(b), width), np.float32)
        block[rows[lo:hi], place[lo:hi] - start] = 1
        common += block[:len(a)] @ block[len(a):].T
        rest -= np.bincount(rows[lo:hi], minlength=len(rest))
        alive &= common + np.minimum.outer(rest[:len(a)], rest[len(a):]) >= need
    return alive & (common >= need)


def _forest(table: pa.Table) -> pa.Table:
    """Links inside one tile as edges from each class to the smallest one it reaches there."""
    keys = table["key"].to_numpy()
    sets = _arrays(table["grams"], np.uint64)
    chosen = np.flatnonzero(table["is_left"].to_numpy())
    order = np.argsort(keys, kind="stable")
    if not len(chosen):
        return pa.table({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    parts = [slice(at, at + TILE_ROWS) for at in range(0, len(chosen), TILE_ROWS)]
    linked = np.concatenate([overlaps([sets[i] for i in chosen[part]], sets) for part in parts])
    linked[np.arange(len(chosen)), chosen] = True
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    while True:
        new = rank
        for part in parts:
            low = np.where(linked[part], new, len(keys)).min(1)
            new = np.minimum(new, np.where(linked[part], low[:, None], len(keys)).min(0))
        if (new == rank).all():
            break
        rank = new
    root = keys[order][rank]
    return pa.table({"a": keys[root != keys], "b": root[root != keys]})


def _tile_links(members: DataFrame, left: DataFrame) -> DataFrame:
    """Links between ``left`` (``cluster``, ``i``, ``key``) and all ``members`` of its cluster, tile by tile."""
    sizes = left.groupBy("cluster").agg((F.max("i") + 1).alias("rows"))
    sets = members.select("cluster", "key", "grams", "j", "columns")
    right = (sets.join(shuffled(sizes), "cluster").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
             .select("cluster", "i", "j", "key", "grams", F.lit(False).alias("is_left")))
    own = (sets.join(shuffled(left.select("key", "i")), "key")
           .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
           .select("cluster", "i", "j", "key", "grams", F.lit(True).alias("is_left")))
    return right.unionByName(own).groupBy("cluster", "i", "j").applyInArrow(_forest, "a long, b long")


def _parts(name: str, size: str, tile: int):
    return F.pmod(F.xxhash64(name), F.ceil(F.col(size) / tile))


def similar_classes(sets: DataFrame, clusters: DataFrame, tile: int = TILE) -> DataFrame:
    """Edges that connect all classes linked by enough overlap, within the given groups of candidates."""
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    members = cut_lineage(
        sets.join(shuffled(clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster"))), "key")
        .join(shuffled(sizes), "cluster").withColumn("j", _parts("key", "size", tile))
        .withColumn("columns", F.ceil(F.col("size") / tile)))
    first = members.where("j = 0").select("cluster", "key", F.lit(0).cast("long").alias("i"))
    edges = cut_lineage(_tile_links(members, first))
    large = members.where("columns > 1").select("cluster", "key")
    if large.limit(1).count() == 0:
        return edges
    found = connected_components(edges).select(F.col("node").alias("key"), "component")
    placed = large.join(shuffled(found), "key", "left").withColumn("component", F.coalesce("component", "key"))
    main = (placed.groupBy("cluster", "component").count().groupBy("cluster")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    left = placed.join(main, "cluster").where(F.col("component") != F.col("main")).select("cluster", "key")
    left = left.join(left.groupBy("cluster").agg(F.count(F.lit(1)).alias("left")), "cluster")
    left = cut_lineage(left.select("cluster", "key", _parts("key", "left", tile).alias("i")))
    return edges.unionByName(_tile_links(members, left))


def ngram_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tile: int = TILE,
                     block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with."""
    let_workers_import(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sign = F.arrow_udf(_sign, "struct<n:long,key:long>")
    signed = cut_lineage(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.n", "s.key"))
    blocks = lambda entries: max(1, int((entries or 0) // block_entries) + 1)
    n_blocks = blocks(signed.agg(F.sum(F.col("n") * 0.35)).first()[0])
    own = (docs.select("text").mapInArrow(_first_grams(n_blocks), "block long, grams binary, keys binary, owners binary")
           .groupBy("block").applyInArrow(lambda t: _count_own(t, n_blocks), "part long, keys binary, own binary")
           .groupBy("part").applyInArrow(_add_own, "key long, own long"))
    classes = signed.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("first_id"))
    live = (classes.join(shuffled(own), "key", "left").where(F.coalesce("own", F.lit(0)) <= spare(F.col("n")))
            .select(F.col("first_id").alias("live_id")).distinct())
    grams = F.arrow_udf(_grams, "binary")
    sets = (docs.join(shuffled(live), F.col("doc_id").eqNullSafe(F.col("live_id"))).select(grams("text").alias("grams"))
            .where(F.length("grams") > 0))
    key = F.arrow_udf(lambda g: pa.array([_class_key(np.frombuffer(x, np.uint64)) for x in g.to_pylist()], pa.int64()), "long")
    sets = cut_lineage(sets.select(key("grams").alias("key"), (F.length("grams") / 8).cast("long").alias("n"), "grams"))
    n_set_blocks = blocks(sets.agg(F.sum("n")).first()[0])
    rarest = F.arrow_udf(_rarest, "array<long>")
    rare = (sets.mapInArrow(_column_blocks(n_set_blocks), "block long, key long, n long, grams binary")
            .groupBy("block").applyInArrow(_shared_grams, "key long, n long, shared binary")
            .groupBy("key", "n").agg(F.collect_list("shared").alias("shared"))
            .select("key", F.explode(rarest("n", "shared")).alias("gram")))
    rare = cut_lineage(rare)
    hubs = rare.groupBy("gram").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last").select("gram", "a")
    candidates = rare.join(shuffled(hubs), "gram").where("a != key").select("a", F.col("key").alias("b")).distinct()
    edges = similar_classes(sets, connected_components(candidates), tile)
    found = connected_components(edges).select(F.col("node").alias("key"), "component")
    placed = classes.join(shuffled(found), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(shuffled(smallest), "component").select(F.col("key").alias("class"), F.col("n").alias("size"), "component_id")
    return (signed.join(shuffled(placed), (F.col("key") == F.col("class")) & (F.col("n") == F.col("size")), "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
