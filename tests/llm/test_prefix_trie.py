"""The trie of made-up conversations against a plain walk over all prefixes."""

import hashlib
import random
from collections import defaultdict

from icuspark.llm import prefix_trie


def walk(convs):
    """All nodes of the prefix tree of ``{conv_id: ((role, text), ...)}``."""
    members = defaultdict(list)
    for conv_id, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        kids = children[node]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[k][0] for k in kids) or 1, own + sum(below[k][1] for k in kids))
        ends = ",".join(map(str, sorted(c for c in members[node] if convs[c] == node)))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(kids),
                      *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def build(spark, rows, convs=()):
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = prefix_trie.number_turns(chats)
    starts = spark.createDataFrame([(c, 0, None, None) for c in convs], "conv_id long, position long, role string, text string")
    return sorted(map(tuple, prefix_trie.build(turns.unionByName(starts)).collect()), key=str)


def test_trie_equals_walk(spark):
    draw = random.Random(4)
    convs = {}
    for c in range(400):
        start = convs.get(draw.randrange(c) if c else 0, ())
        start = start[:draw.randint(0, len(start))]
        convs[c * 7 % 401 - 30 if c * 7 % 401 - 30 not in convs else 1000 + c] = start + tuple(
            (draw.choice(["user", "assistant"]), draw.choice(["hi", "how are you", "", "a b c"])) for _ in range(draw.choice([0, 0, 1, 3, 9])))
    rows = [(c, i, *turn) for c, turns in convs.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    assert build(spark, rows, convs) == walk(convs)


def test_odd_conversations(spark):
    # Made-up rows: NULLs, equal numbers, repeated rows, one long conversation and a turnless one.
    rows = [(1, None, None, None), (1, 3, "user", "x y"), (2, 0, "", ""), (2, 1, "user", "x y"), (3, 5, "b", "2"), (3, 5, "a", "1"),
            (4, 1, "a", "1"), (4, 1, "a", "1"), (None, 1, "user", "left out")]
    rows += [(c, i, "user", f"t{i}") for c, n in ((8, 2500), (9, 1700)) for i in range(n)]
    long = tuple(("user", f"t{i}") for i in range(2500))
    convs = {1: (("", ""), ("user", "x y")), 2: (("", ""), ("user", "x y")), 3: (("a", "1"), ("b", "2")),
             4: (("a", "1"), ("a", "1")), 5: (), 8: long, 9: long[:1700]}
    assert build(spark, rows, [5]) == walk(convs)
    assert build(spark, []) == []
