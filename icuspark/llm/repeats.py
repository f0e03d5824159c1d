"""Removing passages of 400 bytes or more that occur more than once in a corpus.

A byte goes when it lies in a stretch of ``LENGTH`` bytes that also starts
somewhere else, in the same text or another.  Texts are treated as UTF-8 bytes
and matches never cross them.

Equal stretches share their anchor: the seed of ``SEED`` bytes with the
smallest fingerprint inside, at the same place.  So the stretches of a text
fall into runs with one anchor each, one run for some 180 bytes, and only runs
with equal anchor seeds can hold equal stretches.

1. Runs are counted by seed and by the fingerprint of all bytes they span.
   Runs whose whole span occurs twice are repeated throughout, runs with a seed
   of their own are not repeated at all.  Counts are partial aggregates, so
   groups of thousands of copies are reduced before the shuffle.
2. What remains are the edges of repeated passages.  Each distinct span is
   fetched once, and its stretches are compared one by one.
3. The repeated stretches of a text are merged and cut out of it.

Stretches are compared by 64-bit fingerprints.  Equal texts have equal results,
so texts are known by their fingerprint.  Whole texts are shuffled twice, to
fetch the edges and to be cut, and travel compressed.

Edge cases: a NULL text counts as empty; texts shorter than ``LENGTH`` stay as
they are; repeated rows count as occurrences of their own; a cut may go through
a character, so the remaining bytes are returned as binary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuspark.session import checkpoint_dir, let_workers_import
from icuspark.sources.sinks import stage_table

from .fingerprints import Rolling, mix

LENGTH = 400
SEED = 32
CHUNK = 1 << 21
SPANS_PER_GROUP = 8_000
_RUN = {"seed": "long", "span": "long", "first": "int", "last": "int", "anchor": "int"}


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of every ``reach`` neighbouring values, from running minima of blocks."""
    n = len(values) - reach + 1
    padded = np.full(-(-len(values) // reach) * reach, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[reach - 1:reach - 1 + n])


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of stretches that share an anchor: text number, seed, span, first and last start, anchor place."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    rolling = Rolling(data)
    seeds = rolling.windows(SEED)
    # The low bits hold the place, so equal seeds are told apart from left to right.
    bits = np.uint64(max(22, len(data).bit_length()))
    marked = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (_least_in_reach(marked, LENGTH - SEED + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], n) - 1
    own = owner[first]
    last = np.minimum(last, starts[own] + sizes[own] - LENGTH)
    inside = last >= first
    own, first, last = own[inside], first[inside], last[inside]
    at = anchor[first]
    span = mix(rolling.of(first, last + LENGTH) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return own, seeds[at].view(np.int64), span.view(np.int64), first - starts[own], last - starts[own], at - starts[own]


def _runs(texts: pa.Array) -> pa.Array:
    texts = [(t or "").encode() for t in texts.to_pylist()]
    parts, counts, at = [], [], 0
    while at < len(texts):
        end, n = at, 0
        while end < len(texts) and (n < CHUNK or end == at):
            n += len(texts[end])
            end += 1
        own, *rest = anchored_runs(texts[at:end])
        parts.append(rest)
        counts.append(np.bincount(own, minlength=end - at))
        at = end
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    types = [pa.int64()] * 2 + [pa.int32()] * 3
    ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else [0], pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(c, t)) for c, t in zip(columns, types)],
                                      names=list(_RUN))


def _pack(texts: pa.Array) -> pa.Array:
    """Each text as compressed UTF-8 bytes; a NULL text as an empty one."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def _cut_spans(packed: pa.Array, runs: pa.Array) -> pa.Array:
    """The bytes that each of the runs of a text spans."""
    unpack = zstandard.ZstdDecompressor().decompress
    spans = []
    for text, wanted in zip(packed.to_pylist(), runs.to_pylist()):
        data = unpack(text)
        spans.append([data[r["first"]:r["last"] + LENGTH] for r in wanted])
    return pa.array(spans, pa.list_(pa.binary()))


def _repeated_stretches(table: pa.Table) -> pa.Table:
    """Compares all stretches of distinct spans; returns the repeated ones of single runs, joined to ranges."""
    table = table.to_pandas().drop_duplicates("span")
    data = np.frombuffer(b"".join(table["bytes"]), np.uint8)
    sizes = table["bytes"].str.len().to_numpy()
    counts = sizes - LENGTH + 1
    own = np.repeat(np.arange(len(table)), counts)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    stretch = Rolling(data).of(start, start + LENGTH)
    # Equal stretches of one text with different anchors are different runs, so places count from the anchor.
    place = np.repeat((table["anchor"] - table["first"]).to_numpy(), counts) - offset
    stretch = mix(stretch + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, at, n = np.unique(stretch, return_inverse=True, return_counts=True)
    hit = np.flatnonzero((n[at] > 1) & np.repeat(table["single"].to_numpy(), counts))
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(own[hit]) > 0)])) if len(hit) else hit
    ends = np.append(begins[1:], len(hit)) - 1 if len(hit) else hit
    rows = table.iloc[own[hit[begins]]]
    return pa.table({"text_key": rows["text_key"].to_numpy(),
                     "begin": (rows["first"].to_numpy() + offset[hit[begins]]).astype(np.int64),
                     "end": (rows["first"].to_numpy() + offset[hit[ends]] + LENGTH).astype(np.int64)})


def repeated_ranges(docs: DataFrame, text: str = "text") -> DataFrame:
    """``text_key`` and ``ranges`` (begin, end) of repeated bytes, for texts that have any; ranges may overlap."""
    let_workers_import(docs.sparkSession)
    stage = f"{checkpoint_dir(docs.sparkSession)}/icuspark-stage"
    key = F.xxhash64(text).alias("text_key")
    long_texts = docs.where(F.octet_length(text) >= LENGTH)
    # One array per field takes half the room of an array of structs.
    find = F.arrow_udf(_runs, "struct<" + ",".join(f"{name}:array<{kind}>" for name, kind in _RUN.items()) + ">")
    runs = stage_table(long_texts.select(key, find(text).alias("runs")).select("text_key", "runs.*"), stage)
    runs = runs.select("text_key", F.inline(F.arrays_zip(*_RUN)))
    spans = stage_table(runs.groupBy("seed", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first", "last", "anchor")).alias("one")), stage)
    whole = (runs.join(spans.where("n > 1"), ["seed", "span"], "leftsemi")
             .select("text_key", F.col("first").cast("long").alias("begin"), (F.col("last") + LENGTH).alias("end")))
    open_seeds = (spans.groupBy("seed").agg(F.count(F.lit(1)).alias("spans"), F.min("n").alias("least"))
                  .where("spans > 1 and least = 1").select("seed"))
    edges = stage_table(spans.join(open_seeds, "seed", "leftsemi").select(
        "one.*", "seed", "span", (F.col("n") == 1).alias("single")), stage)
    groups = edges.count() // SPANS_PER_GROUP + 1
    wanted = edges.groupBy("text_key").agg(
        F.collect_list(F.struct("seed", "span", "first", "last", "anchor", "single")).alias("runs"))
    pack, cut = F.arrow_udf(_pack, "binary"), F.arrow_udf(_cut_spans, "array<binary>")
    stretches = (long_texts.select(key.alias("key"), pack(text).alias("packed"))
                 .join(wanted, F.col("key") == F.col("text_key"))
                 .select("text_key", F.explode(F.arrays_zip("runs", cut("packed", "runs").alias("bytes"))).alias("r"))
                 .select("text_key", "r.runs.*", "r.bytes")
                 .groupBy(F.pmod("seed", F.lit(groups)))
                 .applyInArrow(_repeated_stretches, "text_key long, begin long, end long"))
    return (whole.unionByName(stretches).groupBy("text_key")
            .agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))


def _remove(packed: pa.Array, ranges: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    kept, removed, spans = [], [], []
    for text, cuts in zip(packed.to_pylist(), ranges.to_pylist()):
        data = unpack(text)
        out, at, n = [], 0, 0
        for begin, end in sorted((c["begin"], c["end"]) for c in cuts or ()):
            if begin > at or not n:
                n += 1
                out.append(data[at:begin])
            at = max(at, end)
        out.append(data[at:])
        kept.append(b"".join(out))
        removed.append(len(data) - len(kept[-1]))
        spans.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.int64())], names=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (the carried input columns), ``n_bytes``, ``kept`` (binary), ``n_removed`` and ``n_spans``."""
    found = repeated_ranges(docs, text)
    pack = F.arrow_udf(_pack, "binary")
    remove = F.arrow_udf(_remove, "struct<kept:binary,n_removed:long,n_spans:long>")
    return (docs.select(F.struct(*[F.col(c) for c in carry or docs.columns]).alias("row"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        F.xxhash64(text).alias("key"), pack(text).alias("packed"))
            .join(found, F.col("key") == F.col("text_key"), "left")
            .select("row", "n_bytes", remove("packed", "ranges").alias("r")).select("row", "n_bytes", "r.*"))
