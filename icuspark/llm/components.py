"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuspark.session import checkpoint_dir
from icuspark.sources.sinks import stage_table

# Below this many edges, joins may send a whole table to every task.
FEW_EDGES = 100_000


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never broadcast, for tables that grow with the input.

    Spark decides by the compressed size. The hash table that it builds in the
    driver's memory can take ten times as much, and many joins follow each other.
    """
    return df.hint("merge")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``edges`` (``a``, ``b``).

    Every pass takes the smallest label among a node's neighbours, hands it to
    the node that the old label names and then follows the label once.  All that
    shared a label so move together, and long chains take few passes.  Each pass is
    stored as Parquet in the shared folder.  Spark knows the size of files; a
    checkpoint keeps the estimate of its plan instead, a product over all joins
    before it whose digits would double with every pass until they fill memory.
    """
    def stored(df: DataFrame) -> DataFrame:
        return stage_table(df, f"{checkpoint_dir(df.sparkSession)}/icuspark-stage")

    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    side = shuffled if both.count() > FEW_EDGES else lambda df: df
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = (both.join(side(labels), F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(side(near), "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("next"))
        follow = (labels.union(lower.select("old", "next")).groupBy(F.col("node").alias("next"))
                  .agg(F.min("component").alias("beyond")))
        new = stored(lower.join(side(follow), "next").select(
            "node", "old", F.least("next", "beyond").alias("component")))
        changed = new.where(F.col("component") != F.col("old")).limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
