"""Labelled rows for fitting, split by a checksum of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id in decimal, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(doc_id: Column, folds: int, fold_no: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == fold_no, F.lit(False))


def training_labels(labels: DataFrame, label: str, folds: int, fold_no: int, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labels outside the held-out fold, chosen by a hash of the id.

    Returns ``labelled_id`` and ``label``; an id with several labels keeps the largest.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id"), folds, fold_no))
    return (usable.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label).cast("double").alias("label"))
            .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
