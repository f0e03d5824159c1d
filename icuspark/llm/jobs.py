"""The operators as jobs over a folder of tables, and the digests their checks compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuspark.session import cut_lineage

from . import (bpe, chat, host_rules, labelled, lexical_search, line_spread, main_text, mixing, nearest, ngram_join,
               quality_model, repeats, toxicity)

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the base rules and its host's verdict."""
    measured = host_rules.measure(_table(spark, data_dir, "documents"), carry=["doc_id"])
    judged = host_rules.judge(cut_lineage(measured))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host", "host_failure_rate")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that many sites share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    cleaned = line_spread.remove_boilerplate(docs, line_spread.boilerplate_lines(docs))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    sized = mixing.sized_rows(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return mixing.mix(cut_lineage(sized)).select("row.doc_id", "size", "source_size", "target", "taken")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Formats conversations and returns digests of what is read back from the output."""
    output = chat.join_segments(chat.segments(chats)).select(
        "conv_id", "in_order", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss(F.col("segments")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return output.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")


def bpe_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, per row of ``docs``."""
    encode, decode = bpe.codec(docs.sparkSession, vocabulary)
    encoded = docs.select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes its ids again."""
    return bpe_digests(_table(spark, data_dir, "documents"), vocabulary_file())


TOXIC_FOLDS, TOXIC_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity with a model fitted outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    train = labelled.training_labels(_table(spark, data_dir, "labels"), "toxic", TOXIC_FOLDS, TOXIC_HELD_OUT,
                                     toxicity.MAX_TRAINING_ROWS)
    score = toxicity.scorer(*toxicity.fit(docs, train))
    scored = docs.select("doc_id", labelled.held_out(F.col("doc_id"), TOXIC_FOLDS, TOXIC_HELD_OUT).alias("held_out"),
                         score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for quality with a network fitted outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    pool = quality_model.pooler(quality_model.word_vectors(docs))
    pooled = cut_lineage(docs.select("doc_id", pool("text").alias("features")))
    train = labelled.training_labels(_table(spark, data_dir, "labels"), "quality", QUALITY_FOLDS, QUALITY_HELD_OUT,
                                     quality_model.MAX_TRAINING_ROWS)
    score = quality_model.scorer(quality_model.fit_network(pooled, train))
    scored = pooled.select("doc_id",
                           labelled.held_out(F.col("doc_id"), QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"),
                           score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def ngram_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.ngram_components(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages that occur elsewhere too."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    index = lexical_search.build_index(_table(spark, data_dir, "documents"))
    return lexical_search.search(index, _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    extract = main_text.extractor(spark)
    return (_table(spark, data_dir, "pages").select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
