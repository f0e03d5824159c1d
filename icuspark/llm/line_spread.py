"""Removing boilerplate lines that many sites share.

A line is boilerplate when at least ``min_sites`` distinct sites carry it, in
at least as many distinct texts.  The lines of an article that many sites copy
stand in one text only and stay.  Both spreads are first estimated with
HyperLogLog sketches per line hash; sketches merge in partial aggregates, so a
line that stands in a third of all documents is reduced before the shuffle.
Lines with an estimate near the threshold get exact distinct counts.

Copies with small edits are distinct texts, so an article with many of them has
lines that look like boilerplate.  Texts that would lose much of their
characters are therefore compared with each other.  A text is a copy and stays
whole where most word n-grams of its remaining lines occur in another such text
too, or where no line remains and the text occurs more than once; its lines
would else be deleted from every copy.  All others lose their boilerplate,
however much of the text it is.

Edge cases: NULL texts stay NULL; blank lines are never boilerplate; documents
without a site do not add to a line's spread but lose boilerplate like others;
repeated rows are cleaned each on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuspark.session import checkpoint_dir, cut_lineage
from icuspark.sources.sinks import stage_table

from .text import has_word, lines, words

MIN_SITES = 8
# Texts that would lose a larger share of their characters are checked for being copies.
COPY_CHECK_SHARE = 0.25
WORDS = 5
SKETCH_BITS = 10
# Three standard errors of a sketch with 2^10 registers.
MARGIN = 0.1


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\n\v\f\r")))


def boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source",
                      min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of all lines that ``min_sites`` distinct sites and as many distinct texts carry."""
    hashes = F.array_distinct(F.transform(F.filter(lines(F.col(text)), has_word), _line_hash))
    # Read for the sketches and for each exact count, so the texts are split and hashed once.
    hashed = stage_table(docs.where(F.col(site).isNotNull()).select(
        F.xxhash64(F.col(site)).alias("site"), F.xxhash64(F.col(text)).alias("copy"), hashes.alias("lines")),
        f"{checkpoint_dir(docs.sparkSession)}/icuspark-stage")
    seen = hashed.select("site", "copy", F.explode("lines").alias("line"))
    spread = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS)))
    n = seen.groupBy("line").agg(F.least(spread("site"), spread("copy")).alias("n"))
    clear = n.where(F.col("n") > min_sites * (1 + MARGIN)).select("line")
    near = n.where(F.col("n").between(int(min_sites * (1 - MARGIN)), min_sites * (1 + MARGIN))).select("line")
    # Counted one after the other, so that each is one row per line and value on both sides of the shuffle.
    exact = seen.join(near, "line", "leftsemi")
    for c in ("site", "copy"):
        enough = exact.groupBy("line").agg(F.countDistinct(c).alias("n")).where(F.col("n") >= min_sites)
        near = near.join(enough, "line", "leftsemi")
    return clear.unionByName(near)


def _ngrams(line_words: Column) -> Column:
    """Hashes of the word n-grams of a line; a shorter line is one n-gram."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(line_words) - WORDS + 1, F.lit(1))),
                       lambda i: F.xxhash64(F.slice(line_words, i, WORDS)))


def _copies(texts: DataFrame) -> DataFrame:
    """Those of the distinct texts (``copy``, ``text``, ``found``, ``n_rows``) that are copies of others."""
    split = F.transform(F.filter(lines(F.col("text")), has_word), lambda x: F.struct(
        (~F.array_contains("found", _line_hash(x))).alias("own"), words(x).alias("words")))
    grams = (texts.select("copy", "n_rows", F.explode(split).alias("line"))
             .select("copy", "n_rows", "line.own", F.explode(_ngrams(F.col("line.words"))).alias("gram")))
    shared = (grams.groupBy("gram").agg(F.min("copy").alias("low"), F.max("copy").alias("high"))
              .where("low < high").select("gram", F.lit(True).alias("shared")))
    return (grams.join(shared, "gram", "left").groupBy("copy", "n_rows")
            .agg(F.count_if("own").alias("n_own"), F.count_if(F.col("own") & F.col("shared")).alias("n_shared"))
            .where("2 * n_shared > n_own or n_own = 0 and n_rows > 1").select("copy"))


def remove_boilerplate(docs: DataFrame, boilerplate: DataFrame, text: str = "text") -> DataFrame:
    """Rows of (``row``, ``text``, ``n_lines``, ``n_removed``): each document with its cleaned text.

    Only (document key, line hash) pairs meet the list of boilerplate lines;
    the texts themselves are shuffled once, to fetch their own removed lines.
    Of those that may be copies, one of each is read once more.
    """
    hashed = F.transform(lines(F.col(text)), lambda x: F.when(
        has_word(x), F.struct(_line_hash(x).alias("line"), F.length(x).alias("chars"))))
    key = F.xxhash64(*[F.col(c) for c in docs.columns])
    pairs = docs.select(key.alias("key"), F.xxhash64(text).alias("copy"), F.length(text).alias("size"),
                        F.explode(F.array_compact(hashed)).alias("l"))
    found = (pairs.select("key", "copy", "size", "l.line", "l.chars").join(boilerplate, "line", "leftsemi")
             .groupBy(F.col("key").alias("found_key"), "copy")
             .agg(F.collect_set("line").alias("found"), F.sum(F.col("chars") / F.col("size")).alias("share")))
    # Read twice.  The shares of repeated rows add up, which can only have a text compared in vain.
    found = cut_lineage(found)
    doubtful = (found.where(F.col("share") > COPY_CHECK_SHARE).groupBy("copy")
                .agg(F.min(F.struct("found_key", "found")).alias("one"), F.count(F.lit(1)).alias("n_rows"))
                .select("copy", "n_rows", "one.*"))
    texts = (docs.select(key.alias("key"), F.col(text).alias("text"))
             .join(doubtful, F.col("key") == F.col("found_key")).select("copy", "text", "found", "n_rows"))
    found = found.join(_copies(texts), "copy", "leftanti").select("found_key", "found")
    marked = (docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), key.alias("key"))
              .join(found, F.col("key") == F.col("found_key"), "left")
              .withColumn("text", F.col("row")[text]).withColumn("lines", lines(F.col("text"))))
    rest = F.filter("lines", lambda x: ~F.coalesce(has_word(x) & F.array_contains("found", _line_hash(x)), F.lit(False)))
    changed = F.col("found").isNotNull()
    marked = marked.withColumn("rest", F.when(changed, rest).otherwise(F.col("lines")))
    return marked.select("row", F.when(changed, F.array_join("rest", "\n")).otherwise(F.col("text")).alias("text"),
                         F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size("rest")).cast("long").alias("n_removed"))
