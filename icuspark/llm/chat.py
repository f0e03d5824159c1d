"""Chat formatting: turn order checked by a finite-state machine, text emitted in segments.

A declarative template names for every role whether its text counts for the
loss and after which states it may speak.  The state of the machine is the role
that spoke last, so a turn is judged from the turn before it, and conversations
of any length need no row that holds them whole.

Each turn becomes five segments: the opening mark, the role, the separator, the
text and the closing mark.  Marks that occur inside roles or texts are escaped
by one more backslash after ``<``; :func:`unescape` takes it away, so every
text comes back unchanged.

Everything is built-in DataFrame functions.

Edge cases: NULL text and NULL role are empty; turns are ordered by number with
NULL last, ties by role and text; rows without a conversation id form one
conversation; roles the template does not name are formatted without loss and
marked as out of order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, SEPARATOR, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """How one role speaks: whether its text is learned, and the states it may follow."""
    loss: bool
    after: tuple[str, ...]


START = ""
TEMPLATE = {
    "system": Role(loss=False, after=(START,)),
    "user": Role(loss=False, after=(START, "system", "assistant")),
    "assistant": Role(loss=True, after=("user",)),
}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _turns(chats: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    place = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"), role.alias("role"),
                     F.xxhash64(text).alias("tie"))
    return chats.select("conv_id", place.alias("place"), role.alias("role"), text.alias("text"),
                        F.floor(F.col("turn") / TURNS_PER_PART).alias("part"))


def _with_state(turns: DataFrame) -> DataFrame:
    """Adds ``state``, the role of the turn before.

    The turns of a conversation are looked at in parts of bounded length; the
    first turn of a part takes its state from the last turn of the part before.
    """
    ends = turns.groupBy("conv_id", "part").agg(F.max_by("role", "place").alias("end"))
    parts = Window.partitionBy("conv_id").orderBy(F.col("part").asc_nulls_last())
    ends = ends.select(F.col("conv_id").alias("c"), F.col("part").alias("p"),
                       F.lag("end", 1, START).over(parts).alias("entry"))
    within = Window.partitionBy("conv_id", "part").orderBy("place")
    return (turns.withColumn("previous", F.lag("role").over(within))
            .join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("part").eqNullSafe(F.col("p")))
            .withColumn("state", F.coalesce("previous", "entry")).drop("c", "p", "previous", "entry"))


def segments(chats: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """One row per segment: ``conv_id``, ``place`` of the turn, ``part_no``, ``text``, ``loss``, ``in_order``."""
    learned = F.col("role").isin([name for name, role in template.items() if role.loss])
    in_order = F.lit(False)
    for name, role in template.items():
        in_order = in_order | ((F.col("role") == name) & F.col("state").isin(*role.after))
    no_loss = F.lit(False)
    parts = [(F.lit(OPEN), no_loss), (escape(F.col("role")), no_loss), (F.lit(SEPARATOR), no_loss),
             (escape(F.col("text")), learned), (F.lit(CLOSE), no_loss)]
    return (_with_state(_turns(chats))
            .select("conv_id", "place", in_order.alias("in_order"), F.posexplode(F.array(
                *[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])).alias("part_no", "s"))
            .select("conv_id", "place", "part_no", "s.text", "s.loss", "in_order"))


def join_segments(parts: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, its ``segments`` in order and whether all turns are in order.

    A conversation's text comes together in one row here, as its reader needs it.
    """
    ordered = F.sort_array(F.collect_list(F.struct("place", "part_no", "text", "loss")))
    return (parts.groupBy("conv_id").agg(ordered.alias("segments"), F.min("in_order").alias("in_order"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back as an array of (role, text)."""
    turns = F.split(formatted, F.lit(CLOSE.replace("|", r"\|")))
    turns = F.slice(turns, 1, F.size(turns) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(OPEN) + 1, 2**31 - 1), SEPARATOR, 1)).alias("role"),
        unescape(F.substring(t, F.locate(SEPARATOR, t) + len(SEPARATOR), F.lit(2**31 - 1))).alias("text")))


def read_loss(parts: Column) -> Column:
    """All text under the loss mask of a conversation's segments, nothing between."""
    return F.array_join(F.transform(F.filter(parts, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
