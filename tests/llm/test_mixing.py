import math
import re
from collections import defaultdict

import numpy as np

from clicktrail.llm import mixing


def shares(sizes, weights, words):
    """Targets by handing out what is over again and again."""
    found, extra = dict.fromkeys(sizes, 0.0), words
    while extra > 1e-9:
        free = [s for s in sizes if found[s] < 2 * sizes[s]]
        if not free:
            break
        total, given = sum(weights[s] for s in free), extra
        for s in free:
            found[s] += given * weights[s] / total
        extra = sum(max(0, found[s] - 2 * sizes[s]) for s in free)
        found = {s: min(x, 2.0 * sizes[s]) for s, x in found.items()}
    return found


def test_sources_meet_their_targets(spark):
    """Sources of very different sizes, one missing, one without words; some documents are very long."""
    rng = np.random.default_rng(1)
    names = ["b", "a", None, "é", "Z", "𝒳", "￮", "empty"]
    rows = [
        (i, None if (s := names[min(int(rng.exponential(2)), 6)]) is None else s, " \n".join(["w w"] * int(rng.lognormal(4, 1))) if i % 50 else None)
        for i in range(3000)
    ] + [(5000, "empty", "\t "), (5001, "b", "w " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_sources(docs).collect()
    source, text = {i: s for i, s, _ in rows}, {i: t for i, _, t in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id] or ""))
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    assert len(found) == len(rows)
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    wanted = shares(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    assert any(math.isclose(wanted[s], 2 * sizes[s]) for s in sizes if sizes[s])
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and math.isclose(r.target, wanted[source[r.doc_id]], rel_tol=1e-9, abs_tol=1e-9)
    assert all(abs(taken[s] - wanted[s]) <= 50 for s in sizes)
    assert sorted(found, key=lambda r: r.doc_id) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=lambda r: r.doc_id)


def test_rates_differ_least_from_those_before(spark):
    """Documents that were likelier before stay so: all odds of a source change by the same factor."""
    rng = np.random.default_rng(2)
    rows = [(i, "=s" if i % 3 else "=t", int(rng.integers(1, 400)), float(rng.normal(0, 3))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, key string, size long, prior double")
    size = {k: sum(r[2] for r in rows if r[1] == k) for k in ("=s", "=t")}
    sources = spark.createDataFrame([("=s", 1333, size["=s"], 0.05 * size["=s"]), ("=t", 667, size["=t"], 1.97 * size["=t"])], "key string, docs long, source_size long, target double")
    found = mixing.mix(docs, sources).collect()
    for key, share in (("=s", 0.05), ("=t", 1.97)):
        own = [r for r in found if r.key == key]
        assert math.isclose(sum(r.rate * r.size for r in own), share * size[key], rel_tol=1e-6)
        tilts = [math.log(r.rate / (2 - r.rate)) - r.prior for r in own if 1e-9 < r.rate < 2 - 1e-9]
        assert max(tilts) - min(tilts) < 1e-4
        assert abs(sum(r.copies * r.size for r in own) - share * size[key]) <= 400


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (None, None, None)], "doc_id long, source string, text string")
    assert [(r.size, r.source_size, r.target, r.taken) for r in mixing.mix_sources(docs).collect()] == [(0, 0, 0.0, 0)] * 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0
