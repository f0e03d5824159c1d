"""Mixing sources to target weights along a low-discrepancy schedule.

Sources get weights; their targets share the words of the whole table by
weight, and no target exceeds ``MAX_REPEATS`` times what its source holds.  The
mix is a sequence of slots.  Slot k takes the golden-ratio point frac(k * phi)
and falls to the source whose stretch of the cumulative target shares holds
that point, so every source is spread evenly over the mix.  The slots of a
source are ranked, its documents are shuffled into one stream of words, the
stream is cut into as many equal blocks as there are slots, and slot and block
of one rank meet.  A target above the source's size runs through the stream
again.

Everything is built-in DataFrame functions.  Ranks and stream positions of one
source are built from parts (runs of slots, ranges of the shuffle hash) and
the running totals of the parts, so a source that holds a third of all rows is
never sorted by one task.  Only the table of sources is handled as a whole.

Edge cases: documents without a source form a source of their own, ordered
last; documents without words take part with size 0; repeated rows are separate
documents; an empty table gives an empty mix.  All order comes from hashes of
the rows, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuspark.session import cut_lineage

from .text import words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
GRID = 1024
SLOTS_PER_PART = 65536
STREAM_PARTS = 4096


def sized_rows(docs: DataFrame, text: str = "text", source: str = "source",
               carry: list[str] | None = None) -> DataFrame:
    """``row`` (the carried input columns), ``source``, ``size`` in words and the shuffle hash."""
    carry = carry or docs.columns
    return docs.select(F.struct(*[F.col(c) for c in carry]).alias("row"), F.col(source).alias("source"),
                       F.size(words(F.col(text))).cast("long").alias("size"),
                       F.xxhash64(*[F.col(c) for c in docs.columns]).alias("shuffle"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """One row per source: ``source_no``, ``source_size``, ``target`` and its stretch [``low``, ``high``).

    Sources take the weights in turn, in code point order.  With the sources
    ordered by limit per weight, all up to some place stop at their limit and
    the others share the rest by weight; the running sums find that place.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("source_no") - 1) % len(weights) + 1))
               .withColumn("limit", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
               .withColumn("ratio", F.col("limit") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / weight_left)
    free = F.when(F.col("level") <= F.col("ratio"), F.col("level"))
    sources = sources.withColumn("target", F.least(
        "limit", F.coalesce(F.max(free).over(everything) * F.col("weight"), F.col("limit"))))
    upto = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(everything)
    return (sources.withColumn("high", F.when(total > 0, upto / total))
            .withColumn("low", F.when(total > 0, (upto - F.col("target")) / total))
            .select("source", "source_no", "source_size", "target", "low", "high"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no`` and ``rank`` (from 0) within the source.

    A source whose stretch no point meets gets one slot at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0
    n = max(1, int(total // block_words))
    cells = (targets.where("target > 0")
             .select("source_no", "low", "high", F.explode(F.sequence(
                 F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))).alias("cell")))
    points = spark.range(n).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * GRID))
    met = points.join(cells, "cell").where("low <= point and point < high").select("slot", "source_no")
    missed = (targets.where("target > 0").join(met.select("source_no").distinct(), "source_no", "leftanti")
              .select((F.lit(n) + F.col("source_no")).cast("long").alias("slot"), "source_no"))
    slots = met.unionByName(missed).withColumn("part", F.floor(F.col("slot") / SLOTS_PER_PART))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (slots.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot"))
    return (slots.withColumn("within", within).join(parts, ["source_no", "part"])
            .select("slot", "source_no", (F.col("before") + F.col("within") - 1).alias("rank")))


def shuffled_streams(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with its source's figures and ``start``, its first word's place in the shuffled stream."""
    rows = (sized.withColumnRenamed("source", "name").join(
        targets, F.col("name").eqNullSafe(F.col("source"))).drop("name")
        .withColumn("part", F.pmod("shuffle", F.lit(STREAM_PARTS))))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
             .select("source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("shuffle", "size")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("within", within).join(parts, ["source_no", "part"])
            .withColumn("start", F.col("before") + F.col("within") - F.col("size")).drop("part", "before", "within"))


def pieces(streams: DataFrame, slots: DataFrame) -> DataFrame:
    """What the slots take: ``slot``, ``source_no``, ``start`` of the document, and words [``begin``, ``end``)
    counted along the source's repeated stream."""
    n_slots = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("n_slots"))
    whole = F.round("target").cast("long")
    docs = (streams.where("size > 0").select("source_no", "source_size", "size", "start", whole.alias("take"))
            .join(n_slots, "source_no")
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
            .withColumn("from", F.col("start") + F.col("round") * F.col("source_size"))
            .withColumn("to", F.least(F.col("from") + F.col("size"), "take")).where("from < to")
            .withColumn("block", F.col("take") / F.col("n_slots")))
    last = F.col("n_slots") - 1
    docs = docs.withColumn("rank", F.explode(F.sequence(
        F.greatest(F.lit(0), F.floor(F.col("from") / F.col("block")) - 1),
        F.least(last, F.floor(F.col("to") / F.col("block")) + 1))))
    begin = F.floor(F.col("rank") * F.col("block"))
    end = F.when(F.col("rank") == last, F.col("take")).otherwise(F.floor((F.col("rank") + 1) * F.col("block")))
    docs = (docs.withColumn("begin", F.greatest("from", begin)).withColumn("end", F.least("to", end))
            .where("begin < end"))
    return docs.join(slots, ["source_no", "rank"]).select("slot", "source_no", "start", "begin", "end")


def mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``row``, ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes of each document."""
    targets = cut_lineage(source_targets(sized, weights))
    slots = cut_lineage(schedule(targets, block_words))
    streams = shuffled_streams(sized, targets)
    taken = (pieces(streams, slots).groupBy("source_no", F.col("start").alias("at"))
             .agg(F.sum(F.col("end") - F.col("begin")).alias("words"))
             .withColumnRenamed("source_no", "no"))
    met = (F.col("source_no") == F.col("no")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    return streams.join(taken, met, "left").select(
        "row", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their columns unchanged.

    A document stands in the result as often as the mix takes it, rounded to
    whole documents.
    """
    mixed = mix(sized_rows(docs))
    times = F.round(F.try_divide("taken", "size")).cast("int")
    return (mixed.where(times > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), times))).select("row.*"))
