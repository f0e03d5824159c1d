"""The prefix tree of conversations, built as a z-fast trie.

Conversations that start with the same turns share a path from the root.  The
trie is compacted: an edge stands for a run of turns at which nothing branches
or ends, and is stored as (owner, top, bottom), two depths on the path of one
conversation.  A prefix is known by its depth and a 128-bit hash, so no texts
travel after the first pass.

An edge is filed under its handle, the prefix whose depth is the two-fattest
number on it (the one divisible by the highest power of two).  A conversation
finds the edge where it leaves the trie by fat binary search: it probes the
two-fattest depth of the range left and goes on above or below, in as many
joins as the longest conversation has binary digits.

Conversations are inserted in batches.  All that are pending are located at
once; edges are split where one leaves or ends; and of those that leave at one
place with the same next turn, one is inserted as a new edge, picked by a hash,
while the others wait for the next batch.  So the number of batches grows with
the logarithm of the table for usual data.

Totals of subtrees are added up by doubling: each pass doubles the distance to
the ancestor that a node reports to.  Last, :func:`expand` turns edges into
one row per node.

Edge cases: NULL text and NULL role are empty; turns are ordered by number, NULL
first, ties by role and text; repeated rows are turns of their own; rows without
a conversation id are left out; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuspark.session import checkpoint_dir, let_workers_import
from icuspark.sources.sinks import stage_table

from .text import words

PART = 1024  # turns of a conversation that are ordered together
ROOT = "struct(0L as depth, 0L as a, 0L as b)"
NO_ENDS = hashlib.sha256().hexdigest()


def _stored(rows: DataFrame) -> DataFrame:
    """Rows written and read again: the next plan starts from files, whose size tells which joins can broadcast."""
    return stage_table(rows, f"{checkpoint_dir(rows.sparkSession)}/icuspark-stage")


def _running(rows: DataFrame, part: Column, order: list, totals: dict[str, tuple[Column, Callable]]) -> DataFrame:
    """Running totals along each conversation, in two steps so that no task sorts a whole one.

    ``totals`` maps a column to its aggregate and to the function that joins the
    total of a part's rows to that of the parts before.
    """
    rows = rows.withColumn("part", part)
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("c").orderBy(F.asc_nulls_first("p")).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(F.col("conv_id").alias("c"), F.col("part").alias("p")).agg(
        *[total.alias(f"{name}_part") for name, (total, _) in totals.items()])
    # Bits of NULL are none, so the first part starts from zero.
    carried = {"+": F.sum, "^": F.bit_xor}
    parts = parts.select("c", "p", *[F.coalesce(carried[join](f"{name}_part").over(before), F.lit(0)).alias(f"{name}_part")
                                     for name, (_, join) in totals.items()])
    joined = {"+": lambda x, y: x + y, "^": lambda x, y: x.bitwiseXOR(y)}
    rows = rows.select("*", *[total.over(within).alias(name) for name, (total, _) in totals.items()])
    rows = rows.join(parts, (F.col("conv_id") == F.col("c")) & F.col("part").eqNullSafe(F.col("p")))
    for name, (_, join) in totals.items():
        rows = rows.withColumn(name, joined[join](F.col(name), F.col(f"{name}_part"))).drop(f"{name}_part")
    return rows.drop("c", "p", "part")


def number_turns(chats: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 1, ``role`` and ``text`` of every turn."""
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    rows = chats.where("conv_id is not null").select("conv_id", "turn", role, text)
    order = [F.asc_nulls_first("turn"), "role", "text"]
    return _running(rows, F.floor(F.col("turn") / PART), order, {"position": (F.count(F.lit(1)), "+")}).drop("turn")


def _paths(turns: DataFrame) -> DataFrame:
    """For every conversation and depth: the prefix, and the words in all turns up to there."""
    hashes = [F.when(F.col("position") == 0, 0).otherwise(F.xxhash64(F.lit(seed), "position", "role", "text")) for seed in (1, 2)]
    n_words = F.when(F.col("position") == 0, 0).otherwise(F.size(words(F.col("text")))).cast("long")
    rows = turns.where("conv_id is not null").select("conv_id", F.col("position").cast("long").alias("depth"),
                                                     hashes[0].alias("a0"), hashes[1].alias("b0"), n_words.alias("w0"))
    rows = _running(rows, F.floor(F.col("depth") / PART), ["depth"], {
        "a": (F.bit_xor("a0"), "^"), "b": (F.bit_xor("b0"), "^"), "words": (F.sum("w0"), "+")})
    return rows.select("conv_id", "depth", F.struct("depth", "a", "b").alias("prefix"), "words",
                       (F.col("words") - F.col("w0")).alias("words_before"))


def _fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    digits = f"length(bin({low} ^ {high})) - 1"
    return F.expr(f"shiftleft(shiftright({high}, {digits}), {digits})")


def _at(paths: DataFrame, owner: str, depth: str, name: str) -> Callable[[DataFrame], DataFrame]:
    """Adds the prefix of conversation ``owner`` at ``depth``, NULL beyond its end."""
    found = paths.select(F.col("conv_id").alias("_c"), F.col("depth").alias("_d"), F.col("prefix").alias(name))
    return lambda df: df.join(found, (F.col(owner) == F.col("_c")) & (F.col(depth) == F.col("_d")), "left").drop("_c", "_d")


def _with_handles(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Adds ``handle`` and the prefixes at both ends (``above``, ``node``) and behind the top (``first``)."""
    edges = edges.withColumn("fat", _fattest("top", "bottom")).withColumn("next", F.col("top") + 1)
    wanted = edges.select("owner", "top", "bottom", "fat", "next", F.explode(F.array_distinct(F.array("top", "next", "fat", "bottom"))).alias("at"))
    found = wanted.transform(_at(paths, "owner", "at", "prefix")).groupBy("owner", "top", "bottom")
    return found.agg(*[F.max(F.when(F.col("at") == F.col(depth), F.col("prefix"))).alias(name) for name, depth in
                       (("above", "top"), ("first", "next"), ("handle", "fat"), ("node", "bottom"))])


def _leave(pending: DataFrame, edges: DataFrame, paths: DataFrame, steps: int) -> DataFrame:
    """Where each pending conversation leaves the trie: ``exit`` depth, on the path of ``owner`` (NULL at the root)."""
    handles = edges.select("handle", F.struct("owner", "bottom", "node", F.col("handle.depth").alias("known")).alias("hit"))
    root = F.struct(F.lit(None).cast("long").alias("owner"), F.lit(0).cast("long").alias("bottom"),
                    F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("known"))
    at = pending.select("conv_id", "length", F.lit(0).cast("long").alias("low"), F.col("length").alias("high"), root.alias("edge"))
    for _ in range(steps):
        # Written step by step: equal small plans are compiled once, and the driver holds no long ones.
        at = _stored(at.withColumn("probe", F.when(F.col("low") < F.col("high"), _fattest("low", "high")))
                     .transform(_at(paths, "conv_id", "probe", "asked"))
                     .join(handles, F.col("asked") == F.col("handle"), "left")
                     .select("conv_id", "length", F.coalesce("hit.bottom", "low").alias("low"),
                             F.when(F.col("hit").isNull(), F.coalesce(F.col("probe") - 1, "high")).otherwise(F.col("high")).alias("high"),
                             F.coalesce("hit", "edge").alias("edge")))
    # The edge found is left on the way, or passed; then the edge of the next turn is left.
    at = at.select("conv_id", "length", "edge.*", (F.col("edge.bottom") + 1).alias("beyond"))
    at = at.transform(_at(paths, "conv_id", "bottom", "reached")).transform(_at(paths, "conv_id", "beyond", "next"))
    below = edges.select(F.col("first"), F.struct("owner", "bottom", F.col("first.depth").alias("known")).alias("below"))
    passed = F.coalesce(F.col("reached") == F.col("node"), F.lit(False))
    at = (at.withColumn("next", F.when(passed, F.col("next"))).join(below, F.col("next") == F.col("first"), "left")
          .withColumn("known", F.when(passed, F.col("bottom")).otherwise(F.col("known")))
          .select("conv_id", "length", F.coalesce("below", F.struct("owner", "bottom", "known")).alias("edge"))
          .select("conv_id", "length", "edge.*"))
    at = _stored(at)
    # On the edge that is left, both paths are compared turn by turn.
    mine = paths.select(F.col("conv_id").alias("_c"), F.col("depth").alias("_d"), F.col("prefix").alias("mine"))
    theirs = paths.select(F.col("conv_id").alias("_o"), F.col("prefix").alias("theirs"))
    agreed = (at.join(mine, (F.col("conv_id") == F.col("_c")) & (F.col("_d") > F.col("known")) & (F.col("_d") <= F.col("bottom")))
              .join(theirs, (F.col("owner") == F.col("_o")) & (F.col("mine") == F.col("theirs")))
              .groupBy(F.col("conv_id").alias("_c")).agg(F.max("_d").alias("agreed")))
    return _stored(at.join(agreed, F.col("conv_id") == F.col("_c"), "left").select(
        "conv_id", "length", "owner", F.coalesce("agreed", "known").alias("exit")))


def _split(edges: DataFrame, cuts: DataFrame) -> DataFrame:
    """Edges (owner, top, bottom) cut at further depths (owner, bottom) of their owners' paths."""
    along = Window.partitionBy("owner").orderBy("bottom")
    all_cuts = edges.unionByName(cuts.withColumn("top", F.lit(None).cast("long")))
    return (all_cuts.groupBy("owner", "bottom").agg(F.min("top").alias("top"))
            .withColumn("start", F.min("top").over(Window.partitionBy("owner")))
            .select("owner", F.coalesce(F.lag("bottom").over(along), "start").alias("top"), "bottom"))


def _insert_all(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """The edges of the trie of all ``texts`` (``conv_id``, ``length``), which differ from each other."""
    spark = texts.sparkSession
    steps = int(texts.agg(F.max("length")).first()[0] or 0).bit_length()
    # The first batch finds an empty trie, so all leave at the root.
    left = texts.where("length > 0").select("conv_id", "length", F.lit(None).cast("long").alias("owner"), F.lit(0).cast("long").alias("exit"))
    edges = spark.createDataFrame([], "owner long, top long, bottom long")
    while True:
        left = _stored(left.withColumn("after", F.col("exit") + 1).transform(_at(paths, "conv_id", "after", "next")))
        chosen = left.where("next is not null").groupBy("next").agg(
            F.min_by(F.struct("conv_id", "exit", "length"), F.struct(F.xxhash64("conv_id"), "conv_id")).alias("new"))
        chosen = _stored(chosen.select(F.col("new.conv_id").alias("owner"), F.col("new.exit").alias("top"),
                                       F.col("new.length").alias("bottom")))
        cuts = left.where("owner is not null and exit > 0").select("owner", F.col("exit").alias("bottom")).distinct()
        filed = _stored(_with_handles(_stored(_split(edges, cuts).unionByName(chosen)), paths))
        edges = filed.select("owner", "top", "bottom")
        done = chosen.select(F.col("owner").alias("inserted"))
        pending = _stored(left.where("next is not null").join(done, F.col("conv_id") == F.col("inserted"), "leftanti")
                          .select("conv_id", "length"))
        if pending.isEmpty():
            return filed
        left = _leave(pending, filed, paths, steps)


def _add_up_subtrees(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Adds ``sums`` and the smallest ``conv_id`` of all nodes below to each node (``node``, ``above``)."""
    at = _stored(nodes)
    rest = [c for c in nodes.columns if c not in ("node", "above", "conv_id", *sums)]
    at = at.withColumn("up", F.col("above"))
    while not at.where("up is not null").isEmpty():
        reports = at.where("up is not null").groupBy(F.col("up").alias("to")).agg(
            F.min("conv_id").alias("conv_id_below"), *[F.sum(s).alias(f"{s}_below") for s in sums])
        # Above a child of the root there is nothing, so the root is never looked up.
        ahead = at.where("up is not null").select(F.col("node").alias("at"), F.col("up").alias("further"))
        at = _stored(at.join(reports, F.col("node") == F.col("to"), "left")
                         .withColumn("look", F.when(F.col("up.depth") > 0, F.col("up")))
                         .join(ahead, F.col("look") == F.col("at"), "left")
                         .select("node", "above", F.col("further").alias("up"), *rest,
                                 F.least("conv_id", "conv_id_below").alias("conv_id"),
                                 *[(F.col(s) + F.coalesce(f"{s}_below", F.lit(0))).alias(s) for s in sums]))
    return at.drop("up")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in numerical order, joined by commas.

    The ids of a node pass through one task in order, and are never held together.
    """
    let_workers_import(ends.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in node] + [pa.array([state.hexdigest()])],
                                              names=["depth", "a", "b", "ends_sha256"])
        for batch in batches:
            for *key, conv_id in zip(*[column.to_pylist() for column in batch.columns]):
                if key != node:
                    if node:
                        yield done()
                    node, state = key, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
        if node:
            yield done()

    rows = ends.select("prefix.*", "conv_id").repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
    found = rows.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
    return found.select(F.struct("depth", "a", "b").alias("ended"), "ends_sha256")


def build(turns: DataFrame) -> DataFrame:
    """The trie of conversations, one row per node of the whole prefix tree.

    ``turns`` holds ``conv_id``, ``position`` (1, 2, ... without gaps), ``role`` and
    ``text``; a row with position 0 stands for the conversation itself, and is
    needed for conversations without turns only.  See :func:`expand` for the result.
    """
    starts = turns.select("conv_id").distinct().select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.lit("").alias("text"))
    turns = turns.where("position > 0").select("conv_id", "position", "role", "text").unionByName(starts)
    paths = _stored(_paths(turns))
    ends = _stored(paths.groupBy("conv_id").agg(F.max("prefix").alias("prefix"), F.max("words").alias("words")))
    texts = _stored(ends.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                                   F.first("words").alias("words")))
    paths = _stored(paths.join(texts.select(F.col("conv_id").alias("kept")), F.col("conv_id") == F.col("kept"), "leftsemi"))
    edges = _insert_all(texts.select("conv_id", F.col("prefix.depth").alias("length")), paths)
    return expand(edges, texts, paths, _end_digests(ends))


def expand(edges: DataFrame, texts: DataFrame, paths: DataFrame, digests: DataFrame) -> DataFrame:
    """One row per prefix: its members, children and leaves, and what sharing it saves.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent.
    ``saved_tokens`` adds up, over the subtree, the words of each node's turn times
    the members beyond the first.
    """
    words_at = paths.select(F.col("conv_id").alias("_c"), F.col("depth").alias("_d"), "words")
    tops = words_at.withColumnRenamed("words", "words_top")
    inner = (edges.select("owner", "top", "bottom", "node", "above")
             .join(tops, (F.col("owner") == F.col("_c")) & (F.col("top") == F.col("_d"))).drop("_c", "_d")
             .join(words_at, (F.col("owner") == F.col("_c")) & (F.col("bottom") == F.col("_d"))).drop("_c", "_d")
             .withColumn("edge_words", F.col("words") - F.col("words_top")).drop("words_top", "words"))
    no_long = F.lit(None).cast("long")
    root = texts.limit(1).select(no_long.alias("owner"), F.lit(-1).cast("long").alias("top"), F.lit(0).cast("long").alias("bottom"),
                                 F.expr(ROOT).alias("node"), F.expr(f"if(true, null, {ROOT})").alias("above"),
                                 F.lit(0).cast("long").alias("edge_words"))
    children = edges.groupBy(F.col("above").alias("_p")).agg(F.count(F.lit(1)).alias("n_children"))
    ended = texts.select(F.col("prefix").alias("_e"), "conv_id", "n_convs", (F.col("n_convs") * F.col("words")).alias("end_words"))
    nodes = (_stored(inner).unionByName(root).join(children, F.col("node") == F.col("_p"), "left").join(ended, F.col("node") == F.col("_e"), "left")
             .select("node", "above", "owner", "top", "bottom", F.col("edge_words").alias("own_words"), "edge_words", "conv_id",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_convs", F.lit(0)).alias("n_convs"),
                     F.coalesce("end_words", F.lit(0)).alias("end_words"), F.col("n_children").isNull().cast("long").alias("n_leaves")))
    nodes = _add_up_subtrees(nodes, ["n_convs", "n_leaves", "end_words", "edge_words"])
    parents = nodes.select(F.col("node").alias("_p"), F.col("conv_id").alias("above_conv_id"))
    # A text's words are counted from the turn of the row on, once for every member and once for the tree.
    before = paths.select(F.col("conv_id").alias("_c"), F.col("depth").alias("_d"), "words_before")
    last = F.col("depth") == F.col("bottom")
    ends_at = paths.select(F.col("conv_id").alias("_o"), F.col("depth").alias("_b"), F.col("words").alias("words_bottom"))
    rows = (nodes.join(parents, F.col("above") == F.col("_p"), "left").drop("_p")
            .join(digests, F.col("node") == F.col("ended"), "left")
            .join(ends_at, (F.col("owner") == F.col("_o")) & (F.col("bottom") == F.col("_b")), "left")
            .withColumn("depth", F.explode(F.sequence(F.col("top") + 1, F.col("bottom"))))
            .join(before, (F.col("owner") == F.col("_c")) & (F.col("depth") == F.col("_d")), "left"))
    shared = F.col("end_words") - F.col("n_convs") * F.coalesce("words_before", F.lit(0))
    once = F.col("edge_words") - F.col("own_words") + F.coalesce(F.col("words_bottom") - F.col("words_before"), F.lit(0))
    return rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == F.col("top") + 1, F.col("above_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (shared - once).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"))
