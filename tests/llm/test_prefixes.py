import hashlib
import random
from collections import defaultdict

import pytest

from clicktrail.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows, ids=()):
    """The same trie from all prefixes of all conversations."""
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(x[2:] for x in sorted(own)) for conv, own in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode().split()) if node else 0
    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in own if paths[c] == node).encode()).hexdigest())
        for node, own in members.items()
    )


def found(turns, ids=None):
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefixes.prefix_trie(turns, ids).collect())


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_same_trie_as_from_all_prefixes(spark, monkeypatch, shard):
    """Made-up conversations that often go on alike; many are equal, some are long, some turns lack fields."""
    monkeypatch.setattr(prefixes, "SHARD", shard)
    rng = random.Random(4)
    rows = []
    for conv in rng.sample(range(1000), 150):
        for turn in range(rng.choice([1, 2, 3, 4, 4, 12])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["a b", "a b", "a b", "ä b\nc", None, ""])))
    rows += [(conv, turn, "user", f"same words {turn}") for conv in range(2000, 2060) for turn in range(5)]
    rows += [(7000, turn, "user", f"same words {turn}") for turn in range(40)]
    rows += [(8000, None, "x", "late"), (8000, 0, "x", "b"), (8000, 0, "x", "a"), (8000, 0, "x", "a"), (None, 0, "x", "a")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(9000,), (9001,), (8000,), (None,)], "conv_id long")
    assert found(turns, ids) == expected(rows, (9000, 9001))


def test_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(none) == []
    assert found(none, spark.createDataFrame([(5,)], "conv_id long")) == expected([], (5,))
