"""From raw documents to a tokenised training mix, in five stages.

``STAGES`` lists (name, function) pairs.  Each function takes the session, the
documents its predecessor kept and the folder of tables, and returns a
DataFrame.  All but the last return the columns of ``documents``.  :func:`run`
writes each stage's result as Parquet in the shared output folder and reads it
again, so a stage that fails can start from what is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuspark.llm import bpe, host_rules, line_spread, mixing, ngram_join
from icuspark.llm.jobs import vocabulary_file
from icuspark.session import output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or the verdict on their host."""
    return host_rules.keep_good_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that many sites share out of the texts; ``n_chars`` follows the text."""
    cleaned = line_spread.remove_boilerplate(docs, line_spread.boilerplate_lines(docs))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the smallest id, the first stored of equal ids.

    Rows are told apart by their place in the Parquet files that ``docs`` is read
    from, so rows without an id and repeated rows are grouped like all others.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                     F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select(F.struct("*").alias("row"), "text", place.alias("place"))
    groups = ngram_join.ngram_components(placed, doc_id="place")
    kept = groups.where(F.col("component_id") == F.col("doc_id")).select(F.col("doc_id").alias("kept"))
    return placed.join(kept, F.col("place") == F.col("kept"), "leftsemi").select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws the documents of a mix with weighted sources; some stand in it more than once."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes every text and states whether decoding gives it back."""
    encode, decode = bpe.codec(spark, vocabulary_file())
    encoded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), encode("text").alias("ids"))
    return encoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (decode("ids") == F.col("text")).alias("restored"))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    folder = f"{output_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
