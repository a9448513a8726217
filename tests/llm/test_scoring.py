import math
import re
from collections import Counter

import numpy as np
import pytest

from clicktrail.llm import scoring


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: common words follow each other in a fixed order, rare ones come in between."""
    rng = np.random.default_rng(3)

    def text():
        at, own = int(rng.integers(20)), []
        for _ in range(rng.integers(5, 120)):
            at = (at + int(rng.integers(1, 3))) % 20
            own.append(f"W{at}" if rng.random() < 0.9 else f"r{rng.integers(3000)}")
        return " ".join(own)

    return [(i, text()) for i in range(800)] + [(900, None), (900, ""), (900, ""), (901, "never seen")]


@pytest.fixture(scope="module")
def learned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    old = scoring.FREQUENT_WORDS
    scoring.FREQUENT_WORDS = 400  # so that most rare words are joined
    yield scoring.learn(docs.where("doc_id < 700"))
    scoring.FREQUENT_WORDS = old


def test_counts_and_gain_on_unseen_texts(spark, rows, learned):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "end"]

    counts = Counter(t for i, text in rows if i < 700 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scoring.score(docs, *learned).collect()
    wanted = Counter()
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        wanted[i, len(own), sum(counts[t] > 0 for t in own), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == wanted
    unseen = [r for r in found if 700 <= r.doc_id < 800]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)  # both are negative


def test_probabilities_sum_to_one(learned):
    model, counts = learned
    symbols = np.arange(len(model.classes))
    for two, one in ((0, 0), (0, 5), (7, 3), (symbols[-1], 20)):
        found = scoring.log_probabilities(model, np.full_like(symbols, two), np.full_like(symbols, one), symbols)
        assert np.isclose((10.0 ** found).sum(), 1, atol=1e-3)
    known = counts.toPandas()
    numbers = [model.numbers[bytes(w)] for w in known.word]
    others = len(symbols) - scoring.ENDINGS
    own = np.where(model.symbols[numbers] < 0, others + known.ending, model.symbols[numbers])
    shares = np.bincount(own, (known.n + 1) / model.totals[own], len(symbols))
    assert np.allclose(shares[:others], 1) and np.allclose(shares[others:] + 1 / model.totals[others:], 1)


def test_words_beyond_the_most_frequent_depend_on_context(spark):
    """Made-up texts: each of 600 equally frequent words is always followed by the same one."""
    rng = np.random.default_rng(5)

    def text():
        return " ".join(f"a{i}x b{i}x" for i in rng.integers(300, size=100))

    docs = spark.createDataFrame([(i, text()) for i in range(1500)], "doc_id long, text string")
    found = scoring.score(docs.where("doc_id >= 1400"), *scoring.learn(docs.where("doc_id < 1400"))).collect()
    assert sum(r.score for r in found) > 0.7 * sum(r.base_score for r in found)  # counts alone: 2.8 a word; the best: 1.2


def test_all_texts_are_learned_from(spark, monkeypatch):
    seen = []

    def train(sequences, model, *rounds):
        seen.append(sequences.selectExpr("sum(size(symbols) - 2)").first()[0])
        return model

    monkeypatch.setattr(scoring, "train", train)
    docs = spark.range(100).selectExpr("id as doc_id", "repeat('some words ', 15000) as text")
    model, _ = scoring.learn(docs)
    assert seen == [model.tokens] == [100 * 30_001]


def test_the_driver_keeps_no_vectors_of_earlier_rounds(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LEARNED_TOKENS", 10_000)
    context, made = spark.sparkContext, []
    share = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda value: made.append(share(value)) or made[-1])
    scoring.learn(spark.range(300).selectExpr("concat_ws(' ', 'one', 'two', id % 7, id % 5) AS text"))
    assert len(made) > 2
    assert not any(b._jbroadcast.isValid() for b in made)


def test_sums_of_very_large_and_small_scores():
    context = np.array([[1, 0], [200, 0], [-200, 0]], np.float32)
    targets = np.array([[1, 0], [2, 0]], np.float32)
    assert np.allclose(scoring.log_sums(context, targets), np.logaddexp(*(context @ targets.T).astype(float).T))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = scoring.score(docs, *scoring.learn(docs.limit(0))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in found] == [(3, 0, 0.0), (1, 0, 0.0)]
