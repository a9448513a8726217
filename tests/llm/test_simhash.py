import numpy as np
import xxhash
from pyspark.sql import functions as F

from clicktrail.llm import simhash
from clicktrail.llm.components import connected_components


def plain_fingerprint(text):
    own = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(own[i : i + 3]) for i in range(max(len(own) - 2, 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_codes_are_perfect():
    for block, (length, generator, _) in zip(simhash.blocks(), simhash.CODES, strict=True):
        assert len(set(block.nearest.tolist())) == 1 << generator.bit_length() - 1
        assert len(block.units) == length


def test_fingerprints_within_two_bits_meet():
    rng = np.random.default_rng(0)
    for _ in range(200):
        x = rng.integers(0, 2**64, dtype=np.uint64)
        flips = rng.choice(64, rng.integers(1, 4), replace=False)
        y = x ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))
        points, anchors = simhash.meeting_points(np.array([x, y]))
        assert bool(set(points[0]) & set(points[1])) == (len(flips) <= 2)
        if len(flips) <= 2:
            assert set(anchors[0]) & set(anchors[1])


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "é x y z"]
    for _ in range(25):
        own = list(rng.choice(vocabulary, rng.integers(30, 400)))
        texts.append(" ".join(own))
        for _ in range(rng.integers(0, 12)):  # edits of edits make chains of near copies
            own[rng.integers(len(own))] = str(rng.choice(vocabulary))
            texts.append("  ".join(own).upper())
    order = rng.permutation(len(texts))
    rows = [(int(i), texts[k], "x") for i, k in enumerate(order)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_groups(prints, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert 3 < len(set(expected.values())) < len(expected)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (9, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [4, 4, 4]
    assert simhash.near_duplicates(docs.where("doc_id < 0")).count() == 0
    more = docs.union(docs.sparkSession.createDataFrame([(None, "a b c d"), (None, "a b c d"), (None, None), (4, "x y"), (5, None)], docs.schema))
    assert sorted(map(str, simhash.drop_near_copies(more).collect())) == sorted(
        map(str, docs.sparkSession.createDataFrame([(4, "a b c d"), (None, "a b c d"), (None, None), (4, "x y"), (5, None)], docs.schema).collect())
    )


def test_components_of_a_long_chain(spark):
    rng = np.random.default_rng(5)
    names = rng.permutation(500).tolist()
    rows = [(names[i], names[i + 1]) for i in range(0, 499) if i != 250] + [(7000, 7000), (None, 3), (900, 901)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"))
    sizes = got.groupBy("component").agg(F.count("*").alias("n"), F.min("node").alias("least"))
    assert sorted((r.component == r.least, r.n) for r in sizes.collect()) == [(True, 2), (True, 249), (True, 251)]
