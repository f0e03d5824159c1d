"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from icuspark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item_id in {q[0] for q in queries}:
        asked = {t for q in queries if q[0] == item_id for t in terms(q[1])}
        scored = []
        for doc_id, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def test_search_equals_scoring_all_documents(spark):
    rng = np.random.default_rng(3)
    words = [f"Word{i}" for i in range(400)] + ["é漢", "x_y", "A-b", "naïve", "\x85"]
    docs = [(i, " ".join(words[min(int(w), 404)] for w in rng.zipf(1.3, rng.integers(1, 120)) - 1)) for i in range(600)]
    docs += [(700, None), (701, ""), (702, " -- "), (None, "Word3 Word5"), (5, docs[5][1]), (5, docs[5][1]),
             (703, "word1 " * 900), (704, " ".join(words) * 300)]
    queries = [(i, " ".join(words[j] for j in rng.integers(0, 405, 6))) for i in range(30)]
    queries += [(40, None), (41, ""), (42, "unknown"), (43, "Word1"), (43, "word2 WORD1"), (44, "word1")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_terms string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (3, 50):
        got = lexical_search.search(lexical_search.build_index(table), asked, k).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(docs, queries, k)
    nothing = lexical_search.build_index(table.limit(0))
    assert lexical_search.search(nothing, asked).count() == 0
    assert lexical_search.search(lexical_search.build_index(table), asked.limit(0)).count() == 0


def test_queries_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 3)
    docs, queries = [(i, f"a{i % 5} b{i % 7} c") for i in range(50)], [(i, f"a{i % 5} b{i % 3} c") for i in range(9)]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    got = lexical_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), 4).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, queries, 4)
