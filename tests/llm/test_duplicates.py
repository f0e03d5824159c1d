"""N-gram join, repeated passages and line spread against brute force on small made-up texts."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from icuspark.llm import components, fingerprints, line_spread, ngram_join, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Made-up words: a family of near copies, texts that share a passage, short and empty texts."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    base, passage = [word() for _ in range(150)], [word() for _ in range(100)]
    texts = [None, "", " \n\t", "one", "One", "one two three", "x " * 300, "é" * 500, " ".join(base)]
    for _ in range(25):
        copy = list(base)
        for at in r.sample(range(len(copy)), r.choice([1, 3, 5, 8])):
            copy[at] = word()
        texts.append(" ".join(copy))
    for _ in range(12):
        own = [word() for _ in range(r.choice([20, 60, 200]))]
        texts.append(" ".join(own[:10] + passage + own[10:]))
    return texts + [" ".join(base), " ".join(passage), " ".join(passage).upper()]


def _frame(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t, "made up") for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string")


def _expected_components(texts):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]


def test_components_equal_brute_force(spark):
    texts = _texts()
    for tile, block in ((1024, 3_000_000), (4, 500)):  # small tiles and blocks split the family
        got = ngram_join.ngram_components(_frame(spark, texts), tile=tile, block_entries=block).collect()
        assert sorted(map(tuple, got)) == _expected_components(texts)


def test_long_chains_take_few_passes_and_keep_size_estimates_small(spark, capsys, monkeypatch):
    passes = []
    stage = components.stage_table
    monkeypatch.setattr(components, "stage_table", lambda df, root: passes.append(1) or stage(df, root))
    name = lambda i: F.pmod(i * 7919, F.lit(3001))  # neighbours in the chain have far apart numbers
    chain = spark.range(3000).select(name(F.col("id")).alias("a"), name(F.col("id") + 1).alias("b"))
    found = components.connected_components(chain)
    assert found.agg(F.count("*"), F.max("component")).first() == (3001, 0)
    assert len(passes) < 20
    capsys.readouterr()
    found.explain(mode="cost")
    assert not re.search(r"sizeInBytes=[\d.]+E", capsys.readouterr().out)


def test_components_of_rows_without_id_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None)],
                                 "doc_id long, text string")
    got = ngram_join.ngram_components(rows).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 2, 3), (3, 2, 3), (3, 2, 3), (4, 0, 4)]))
    assert ngram_join.ngram_components(rows.limit(0)).count() == 0


def _expected_kept(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        out.append((len(d), int(gone.sum()), runs, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return out


def test_repeated_passages_equal_brute_force(spark):
    texts = _texts() + ["a" * 399, "a" * 400, "b" * 401, "ab" * 300]
    got = repeats.remove_repeats(_frame(spark, texts)).orderBy("row.doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == _expected_kept(texts)
    assert repeats.remove_repeats(_frame(spark, texts).limit(0)).count() == 0


def test_lines_of_many_sites_go_and_copies_stay(spark):
    notice, article = "All rights reserved by nobody", "\n".join(f"a long line number {i} of one article" for i in range(9))
    rows = [(i, f"own text of page {i} that nobody else has\n{notice} ", f"site{i}") for i in range(9)]
    rows += [(20 + i, article, f"site{i}") for i in range(9)]
    rows += [(40, None, "site1"), (41, "", None), (42, f"text without a site stays here\n\n{notice}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_spread.remove_boilerplate(docs, line_spread.boilerplate_lines(docs))
    got = {r["row"]["doc_id"]: (r["text"], r["n_removed"]) for r in cleaned.collect()}
    assert all(got[i] == (f"own text of page {i} that nobody else has", 1) for i in range(9))
    assert all(got[20 + i] == (article, 0) for i in range(9))
    assert got[40] == (None, 0) and got[41] == ("", 0) and got[42] == ("text without a site stays here\n", 1)
    few = docs.where("doc_id < 7")
    assert line_spread.boilerplate_lines(few).count() == 0


def test_short_pages_lose_a_long_notice_and_edited_copies_stay(spark):
    """Made-up pages: a notice longer than each page's own text, and an article with one word changed per copy."""
    notice = " ".join(f"notice{i}" for i in range(40))
    rows = [(i, f"page {i} says this\n{notice}", f"site{i}") for i in range(9)]
    rows.append((10, rows[0][1], "site3"))
    shared, edited = " ".join(f"shared{i}" for i in range(80)), [f"word{i}" for i in range(60)]
    for i in range(9):
        rows.append((20 + i, shared + "\n" + " ".join(edited[:5 * i] + [f"changed{i}"] + edited[5 * i + 1:]), f"site{i}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_spread.remove_boilerplate(docs, line_spread.boilerplate_lines(docs)).collect()
    got = {r["row"]["doc_id"]: r["text"] for r in cleaned}
    assert all(got[i] == f"page {i} says this" for i in range(9)) and got[10] == "page 0 says this"
    assert all(got[i] == text for i, text, _ in rows if i >= 20)


def test_word_sets_of_many_texts_need_little_memory_at_a_time():
    r = random.Random(5)
    texts = [" ".join(str(r.randrange(10**5)) for _ in range(100)) for _ in range(5000)]  # made-up words
    tracemalloc.start()
    sets = fingerprints.shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(s) for s in sets[:3]] == [96] * 3 and len(sets) == 5000
    assert peak < 50_000_000


def _peak(work):
    """The result of ``work`` and the most bytes it held at a time."""
    tracemalloc.start()
    result = work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return result, peak


def test_full_blocks_and_tiles_need_little_memory():
    r = np.random.default_rng(5)
    packed = lambda sets: pa.array([s.tobytes() for s in sets], pa.binary())
    size = ngram_join.BLOCK_ENTRIES // 20
    block = pa.table({"grams": packed(r.integers(0, 1 << 60, (20, size), np.uint64)),
                      "keys": packed(np.arange(20 * 400).reshape(20, 400)),
                      "owners": packed([(np.arange(size) % 400).astype(np.uint16)] * 20)})
    counted, peak = _peak(lambda: ngram_join._count_own(block, 3))
    assert sum(np.frombuffer(x, np.int32).sum() for x in counted["own"].to_pylist()) == 20 * size
    assert peak < 60_000_000

    # A made-up family of near copies that fills a tile.
    base, n = r.integers(0, 1 << 60, 300, np.uint64), 2 * ngram_join.TILE
    family = [np.unique(np.append(base[r.random(300) < 0.97], r.integers(0, 1 << 60, 10, np.uint64))) for _ in range(n)]
    tile = pa.table({"key": np.arange(n), "grams": packed(family), "is_left": np.arange(n) < n // 2})
    links, peak = _peak(lambda: ngram_join._forest(tile))
    assert links["a"].to_pylist() == list(range(1, n)) and set(links["b"].to_pylist()) == {0}
    assert peak < 60_000_000


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, monkeypatch):
    groups = ngram_join.ngram_components(_frame(spark, _texts()))
    groups.collect()
    assert "SortMergeJoin" in _plan(groups) and "BroadcastHashJoin" not in _plan(groups)

    plans = []
    stage = components.stage_table
    monkeypatch.setattr(components, "FEW_EDGES", 0)
    monkeypatch.setattr(components, "stage_table", lambda df, root: plans.append(_plan(df)) or stage(df, root))
    found = components.connected_components(spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)
