import hashlib
import re
from collections import Counter

import numpy as np

from clicktrail.llm import passages


def plain(rows):
    """The rule itself, window by window."""
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, own in texts:
        for i in range(len(own) - 49):
            if doc is not None:
                key = tuple(own[i : i + 50])
                first[key] = min(first.get(key, doc), doc)
    found = Counter()
    for doc, own in texts:
        gone = {i + j for i in range(len(own) - 49) if doc is not None and first[tuple(own[i : i + 50])] < doc for j in range(50)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        found[doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    return found


def run(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, sha256 string")
    return Counter(tuple(r) for r in passages.remove_repeats(docs).collect())


def test_same_as_the_rule(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_WORDS", 3000)
    rng = np.random.default_rng(5)

    def text(n):  # made-up words, few of them, so that single phrases recur by chance
        return [f"é{x}" if x % 9 else str(x) for x in rng.integers(0, 300, n)]

    shared = [text(n) for n in (49, 50, 51, 60, 130, 400)]
    rows = []
    for i in range(150):
        own = text(rng.integers(0, 120))
        for _ in range(rng.integers(0, 3)):
            passage = shared[rng.integers(len(shared))]
            a, b = sorted(rng.integers(0, len(passage) + 1, 2).tolist()) if rng.random() < 0.5 else (0, len(passage))
            own = own + passage[a:b] + text(rng.integers(0, 9))
        rows.append((int(rng.integers(0, 10_000)), "\n".join(own)))
    copy = list(rows[7][1].split())
    copy[len(copy) // 2] = "changed"
    rows += [(20_000, rows[7][1]), (20_001, " ".join(copy)), rows[3], rows[3], (rows[3][0], rows[7][1]), (None, rows[7][1])]
    rows += [(5, None), (6, ""), (None, None), (30_000, "a " * 500), (30_001, "a " * 60), (30_002, "a " * 49)]
    wanted = plain(rows)
    assert run(spark, rows) == wanted
    assert sum(n for _, _, n, _ in wanted) > 2000


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
