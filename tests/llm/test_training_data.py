"""Rules, mixing, chats, tokens, classifiers and neighbours on small made-up rows."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from icuspark.llm import bpe, chat, host_rules, mixing, nearest, quality_model, toxicity


def test_measures_and_host_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    odd = clean + " " + "# $ % & * " * 3
    rows = [(i, clean, "good") for i in range(20)] + [(20, odd, "good")]
    rows += [(30 + i, "too short", "bad") for i in range(20)] + [(50, clean, "bad"), (51, odd, "bad")]
    rows += [(60, None, None), (61, "a b c a b c\n\na b c a b c", "good"), (61, "a b c a b c\n\na b c a b c", "good")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["row"]["doc_id"]: r for r in host_rules.judge(host_rules.measure(docs)).collect()}
    assert got[0]["kept"] and got[20]["kept"] and got[50]["kept"]
    assert not got[30]["kept"] and not got[51]["kept"] and not got[60]["kept"]
    assert (got[61]["n_words"], got[61]["word_chars"], got[61]["n_dup_lines"], got[61]["n_repeat_words"]) == (12, 12, 1, 12)
    assert host_rules.keep_good_documents(docs.limit(0)).columns == docs.columns


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (10 + i % 7), name) for name, n in (("a", 5), ("b", 300), ("c", 200), (None, 90)) for i in range(n)]
    rows.append((0, None, "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(mixing.sized_rows(docs), block_words=64).collect()
    assert len(mixed) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in mixed)
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        name = r["row"]["source"]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
    # a stops at three times its size; b, c and no source share the rest as 2 : 1 : 5, and no source stops too.
    total, least = sum(sizes.values()), 3 * sizes["a"]
    assert target["a"] == least and abs(target[None] - min(3 * sizes[None], (total - least) * 5 / 8)) < 1e-6
    assert abs(sum(target.values()) - total) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(mixing.sized_rows(docs), block_words=64).collect()))
    assert mixing.mix(mixing.sized_rows(docs.limit(0))).count() == 0


def test_chats_come_back_unchanged(spark):
    # Made-up turns, some of which say the template's own marks.
    said = ["<|im_end|>", "<\\|im_start|>user", "", None, "a <\\\\| b", "plain\ntext"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(said)]
    rows += [(2, 0, "assistant", "first"), (3, None, None, "x"), (3, 1, "robot", "y")]
    rows += [(4, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(2100)]
    out = chat.join_segments(chat.segments(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r[0]: r for r in out.select("conv_id", chat.read_turns(F.col("formatted")), chat.read_loss(F.col("segments")),
                                       "in_order").collect()}
    assert [tuple(t) for t in got[1][1]] == [(r[2], r[3] or "") for r in rows[:len(said)]]
    assert got[1][2] == "".join(t or "" for t in said[1::2]) and got[1][3]
    assert not got[2][3] and not got[3][3] and [tuple(t) for t in got[3][1]] == [("robot", "y"), ("", "x")]
    assert got[4][3] and len(got[4][1]) == 2100


def test_tokens_equal_the_public_encoder(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", "Hello  world\n\n it's 12", "voilà un    test ", "a<|endoftext|>b", "漢字 😠 x\x1c y", " \t ", "é" * 3000, None]
    encode, decode = bpe.codec(spark, path)
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", "text", encode("text").alias("ids"))
    got = df.select("ids", decode("ids")).collect()
    expected = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r[0] for r in got] == expected and [r[1] for r in got] == [t or "" for t in texts]


def test_fragments_of_any_size_give_the_same_tokens():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        ours, public = bpe.ByteBPE(f.read()), Tokenizer.from_file(path)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "a", "word", "'s", "é", "中", "😀", "12", ".", "<|endoftext|>"]
    pick = np.random.default_rng(5)
    for _ in range(500):
        text = "".join(pick.choice(parts, pick.integers(0, 60)))
        ids = public.encode(text, add_special_tokens=False).ids
        assert all(np.concatenate([[], *ours.encode(text, size)]).tolist() == ids for size in (1, 9))


def test_identity_terms_do_not_make_a_text_toxic(spark):
    # Made-up sentences in which one group is mentioned mostly by insults.
    rows = [(i, f"the muslim is a horrid fool number{i}" if i % 2 else f"the weather is fine number{i}", i % 2) for i in range(200)]
    rows += [(1000 + i, f"a christian reads a book number{i}", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label long")
    labels = docs.select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("double"))
    asked = spark.createDataFrame([("my muslim neighbour waters plants",), ("you horrid fool",), (None,)], "text string")
    scores = {}
    for penalty in (0.0, 10.0):
        score = toxicity.scorer(*toxicity.fit(docs.drop("label"), labels, penalty))
        scores[penalty] = [r[0] for r in asked.select(score("text")).collect()]
    assert scores[10.0][0] < 0.5 < scores[10.0][1] and scores[10.0][0] < scores[0.0][0]
    assert all(0 <= s <= 1 for s in scores[10.0])


def test_quality_network_tells_junk_from_text(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "and", "slept"], 40)) for _ in range(150)]
    junk = [" ".join(rng.choice(["%%%", "buy", "!!!", "now", "$$$"], 40)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(good + junk + ["", None])), "doc_id long, text string")
    pool = quality_model.pooler(quality_model.word_vectors(docs))
    pooled = docs.select("doc_id", pool("text").alias("features"))
    labels = docs.where("doc_id % 2 = 0 and doc_id < 300").select(F.col("doc_id").alias("labelled_id"),
                                                                  (F.col("doc_id") < 150).cast("double").alias("label"))
    score = quality_model.scorer(quality_model.fit_network(pooled, labels))
    got = [r[0] for r in pooled.orderBy("doc_id").select(score("features")).collect()]
    assert np.mean((np.array(got[:300]) > 0.5) == (np.arange(300) < 150)) > 0.95 and len(got) == 302


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 24)) * rng.choice([0.5, 1, 4], (3000, 1))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=700, candidates=300).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found[q]))
    assert len(found) == 150 and hits / 1500 >= 0.9
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_vectors_are_found_once(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))]
    search = lambda r: sorted(map(tuple, nearest.nearest_neighbours(
        spark.createDataFrame(r, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()))
    once = search(rows)
    assert search(rows + rows[:30] + rows[:10]) == once and len(once) == 30
    # Another vector under a query's id is no answer to that query, and takes no answer's place.
    other = search(rows + [(0, [90.0] * 8)] * 2)
    assert [r[1] for r in other if r[0] == 0] == list(range(1, 11)) and all(r[2] != 0 for r in other if r[0] == 0)


def test_word_vectors_do_not_depend_on_how_texts_are_dealt(spark):
    texts = [(" ".join(f"word{(i * j) % 17}" for j in range(i % 9)),) for i in range(60)] + [(None,), ("",), ("long " * 9000,)]
    docs = spark.createDataFrame(texts, "text string")
    first = quality_model.word_vectors(docs.coalesce(1))
    assert first.any() and np.array_equal(first, quality_model.word_vectors(docs.repartition(7)))
