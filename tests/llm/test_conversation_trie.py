"""The tree of shared beginnings against a plain Python version, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordecho.llm import conversation_trie as T

RNG = random.Random(3)
SCHEMA = "conv_id long, turn int, role string, text string, path string"


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda n: sum(len(other) == len(n) + 1 and other[:len(n)] == n for other in below)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children(node),
                    sum(not children(other) for other in below),
                    sum((len(members[other]) - 1) * len(other[-1][1].encode().split()) for other in below if other),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def made_up_chats(n):
    """Chats over few distinct turns, so that many share a beginning; some are long, some empty, some equal."""
    texts = ["", "a b", "hi  there you\n", "é 漢"]
    chats = {i: [(RNG.choice(["user", "bot"]), RNG.choice(texts)) for _ in range(RNG.choice([0, 1, 2, 2, 3, 4]))] for i in range(n)}
    chats |= {1000 + i: chats[7 + i % 2] for i in range(40)}
    return chats | {5: [("user", "a b")] * 60, 6: [("user", "a b")] * 61}


@pytest.mark.parametrize("cells", [1, 40, 1 << 20])
@pytest.mark.parametrize("shards", [1, 7])
def test_runs_and_shards_join(cells, shards, monkeypatch, spark):
    chats = made_up_chats(90)
    rows = [(c, i, role, text, "clash") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    RNG.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    trie = T._trie

    def small_matrices(edges, batches):
        T.MATRIX_CELLS = cells
        yield from trie(edges, batches)

    monkeypatch.setattr(T, "_trie", small_matrices)
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = T.conversation_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).fillna(-1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == plain_trie(chats)


def test_odd_turns(spark):
    rows = [(1, 1, None, "b", "x"), (1, None, "user", None, "x"), (None, 0, "user", "lost", "x"), (2, 3, "user", "", "x"), (2, 9, "", "b", "x")]
    found = T.conversation_trie(spark.createDataFrame(rows, SCHEMA)).fillna(-1).collect()
    same = [("user", ""), ("", "b")]
    assert sorted(map(tuple, found)) == plain_trie({1: same, 2: same})
    empty = spark.createDataFrame([], SCHEMA)
    assert T.conversation_trie(empty).collect() == [] == T.conversation_trie(empty, empty.select(F.col("conv_id"))).collect()
