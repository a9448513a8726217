import numpy as np
import pytest

from clicktrail.llm import decontamination


def plain_edits(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@pytest.fixture(scope="module")
def made():
    """Made-up words; a fifth of all text is a handful of common ones."""
    rng = np.random.default_rng(2)
    rare = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(4000)]

    def text(n):
        return [str(rng.choice(["the", "of", "and"])) if rng.random() < 0.2 else str(rng.choice(rare)) for _ in range(n)]

    return rng, text


def test_least_edits(made):
    rng, text = made
    for _ in range(50):
        item, words = (rng.integers(0, 4, n) for n in (rng.integers(1, 9), rng.integers(0, 15)))
        assert decontamination.least_edits(item, words) == plain_edits(item.tolist(), words.tolist())


def test_edited_passages_are_found_and_others_are_not(spark, made):
    rng, text = made
    items = [(i, text(int(rng.integers(12, 60)))) for i in range(60)]
    rows, planted = [], {}
    for d in range(600):
        words = text(int(rng.integers(0, 200)))
        if d % 2:
            item, held = items[rng.integers(len(items))]
            held = list(held)
            for _ in range(int(0.1 * len(held))):
                at = int(rng.integers(len(held)))
                held[at : at + int(rng.integers(0, 2))] = [str(x) for x in text(int(rng.integers(0, 2)))]
            at = int(rng.integers(len(words) + 1))
            words[at:at] = [w.upper() + "!" for w in held]
            planted[d] = item
        rows.append((d, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.find_items(docs, benchmark).collect()}
    assert sum(item in found[d] for d, item in planted.items()) >= 0.98 * len(planted)
    plain = {i: " ".join(t).split() for i, t in items}
    for d, ids in found.items():  # whatever is found is within the allowed edits
        words = [w.decode() for w in decontamination.plain_words(rows[d][1])]
        assert all(plain_edits(plain[i], words) <= 0.2 * len(plain[i]) for i in ids)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {d for d, ids in found.items() if not ids}


@pytest.mark.parametrize("kind", ["replaced", "inserted", "deleted"])
def test_recall_at_the_most_edits(made, kind):
    """A fifth of each item's words is edited, in one way only."""
    rng, text = made
    items = [(i, text(int(rng.integers(12, 70)))) for i in range(150)]
    texts = []
    for _, words in items:
        own = list(words)
        for _ in range(int(0.2 * len(words))):
            at = int(rng.integers(len(own)))
            own[at : at + (kind != "inserted")] = [] if kind == "deleted" else [f"new{rng.integers(10**6)}"]
        texts.append(" ".join([f"before{i}" for i in range(20)] + own + [f"after{i}" for i in range(20)]))
    found = decontamination.Matcher(tuple((i, " ".join(words)) for i, words in items)).find(texts)
    assert np.mean([i in ids for i, ids in enumerate(found)]) >= 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", "y"), (3, "a b c the", "z")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, None), (2, ""), (None, "a b c"), (4, "the the the"), (5, "A, b, c")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_ids) for r in decontamination.find_items(docs, items).collect()) == [(1, []), (1, []), (2, []), (3, [5])]
    assert decontamination.find_items(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_items(docs.limit(0), items).count() == 0
