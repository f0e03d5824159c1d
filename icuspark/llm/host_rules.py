"""Quality rules judged per document and per host.

Every document is measured from its text alone.  The share of a host's
documents that break a rule is shrunk towards the share of all hosts by a beta
prior whose two parameters are estimated from the hosts themselves, so a host
with few documents is not condemned on thin evidence.  The host's verdict then
returns to its documents: on a condemned host a document has to pass every
rule, elsewhere only the base rules.

Everything is built-in DataFrame functions; hosts are counted with partial
aggregates, so a host that holds a third of the rows costs no more than others.

Edge cases: a NULL text has no words and fails the base rules; documents
without a host form a host of their own; repeated rows are judged each on
their own; an empty table gives an empty result.  Input columns travel inside
one struct, so their names never clash with the measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuspark.session import cut_lineage

from .text import SPACE, has_word, lines, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
WORD_LENGTH = (2.0, 12.0)
MAX_HOST_FAILURE_RATE = 0.5
SYMBOLS = "#*$%&|<>"


def measure(docs: DataFrame, text: str = "text", host: str = "source",
            carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (the carried input columns), ``host`` and the measures.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text.  The windows are compared by a 64-bit hash and
    sorted, so the work grows with n log n of the words, not with their square.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(
        F.struct(*[F.col(c) for c in (carry or docs.columns)]).alias("row"),
        F.col(host).alias("host"),
        words(F.col(text)).alias("words"),
        F.filter(lines(F.col(text)), has_word).alias("lines"),
        F.length(F.regexp_replace(t, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    w = F.col("words")
    windows = F.transform(
        F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")))
    df = df.select("row", "host", "word_chars", "n_symbols",
                   F.size(w).cast("long").alias("n_words"),
                   F.size("lines").cast("long").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.sort_array(windows).alias("windows"))
    s = F.col("windows")
    df = df.withColumn("windows", F.sort_array(F.transform(
        F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
        lambda x: x["at"])))
    at = F.col("windows")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", covered).drop("windows")


def _flag(measured: DataFrame) -> DataFrame:
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    other = ((F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
             | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
             | ~length.between(*WORD_LENGTH))
    return measured.withColumns({"base_failed": base, "any_failed": base | other})


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted beta prior.

    With m and v the mean and variance of the hosts' rates, weighted by their
    documents, the prior counts as m(1 - m)/v - 1 documents.  Equal rates on
    all hosts make it as heavy as the whole table; it weighs one document at least.
    """
    hosts = (_flag(measured).groupBy("host")
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("any_failed").cast("long")).alias("n_failed")))
    n, f = F.col("n_docs"), F.col("n_failed")
    prior = hosts.agg(F.sum(n).alias("n"), (F.sum(f) / F.sum(n)).alias("m"),
                      (F.sum(f * f / n) / F.sum(n)).alias("m2")).select(
        "m", F.greatest(F.lit(1.0), F.least(F.col("n"), F.coalesce(
            F.try_divide(F.col("m") * (1 - F.col("m")), F.col("m2") - F.col("m") * F.col("m")) - 1,
            F.col("n")))).alias("weight"))
    m, weight = prior.select("m").scalar(), prior.select("weight").scalar()
    return hosts.withColumn("failure_rate", (f + m * weight) / (n + weight))


def judge(measured: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``measured`` with ``base_failed``, ``host_failure_rate`` and ``kept``."""
    rates = host_rates(measured).select(F.col("host").alias("rated"), F.col("failure_rate").alias("host_failure_rate"))
    judged = _flag(measured).join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").drop("rated")
    good_host = F.col("host_failure_rate") <= max_rate
    return judged.withColumn("kept", ~F.col("base_failed") & (good_host | ~F.col("any_failed")))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    The measures are stored first.  Otherwise the filter would be moved below
    them and repeat their expressions for every word of a text.
    """
    return judge(cut_lineage(measure(docs))).where("kept").select("row.*")
