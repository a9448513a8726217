import numpy as np

from clicktrail.llm import toxicity

LEXICON = toxicity.Lexicon({"blighter": 5.0}, ("lucky blighter",))


def scores(spark, texts, lexicon=LEXICON):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    return {r.doc_id: r.score for r in toxicity.score_documents(docs, lexicon).collect()}


def test_folding_whole_words_and_exceptions(spark):
    found = scores(spark, ["you blighter", "you 8l1GHT3R!", "yоu blіghtеr", "a lucky blighter", "blighterly", "", None])
    assert all(found[i] > 0.5 for i in (0, 1, 2))
    assert all(found[i] == 0 for i in (3, 4, 5, 6))


def test_signs_at_the_edges_of_words():
    assert toxicity.terms("($melly) a$$! !diot! @ss, \"fool!\" |ab|") == ["smelly", "ass", "idiot", "ass", "fool", "ab"]


def test_a_rare_label_is_learned_in_full(spark, monkeypatch):
    """Made-up texts: eight of 3,000 documents are toxic, far fewer than are read of the others."""
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 300)
    rng = np.random.default_rng(7)
    plain = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = [(i, " ".join([*rng.choice(plain, 20), "blighter" if i % 400 == 7 else "plain", *rng.choice(plain, 20)]), int(i % 400 == 7)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    assert "blighter" in toxicity.learn_lexicon(docs, docs.select("doc_id", "toxic")).weights


def test_score_falls_with_length(spark):
    found = scores(spark, ["blighter " + "word " * n for n in (1, 100, 5000)])
    assert found[0] > found[1] > 0.5 > found[2] > 0


def test_lexicon_is_learned_and_holds_on_unseen_documents(spark):
    """Made-up words; two of them mark the toxic half, one of them harmless after a fixed word."""
    rng = np.random.default_rng(4)
    plain = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = []
    for i in range(600):
        own = [str(w) for w in rng.choice(plain, 60)]
        if i % 3 == 0:
            own[7] = ("blighter", "rotter")[i % 2]
        elif i % 3 == 1:
            own[7:9] = ["lucky", "blighter"] if i % 8 == 0 else own[7:9]
        rows.append((i, " ".join(own), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    labels = docs.select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs, labels, ~toxicity.held_out())
    assert set(lexicon.weights) == {"blighter", "rotter"} and "lucky blighter" in lexicon.exceptions
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i for i, _, toxic in rows if not toxic}


def test_terms_of_few_toxic_documents_are_learned(spark):
    """Made-up words; one marks most of 400 toxic documents, the other only seven."""
    rng = np.random.default_rng(6)
    plain = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = []
    for i in range(2400):
        own = [str(w) for w in rng.choice(plain, 40)]
        if i < 400:
            own[7] = "rotter" if i < 7 else "blighter"
        rows.append((i, " ".join(own), int(i < 400)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    assert set(toxicity.learn_lexicon(docs, docs.select("doc_id", "toxic")).weights) == {"blighter", "rotter"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, toxic long")
    assert toxicity.learn_lexicon(docs, labels) == toxicity.Lexicon({}, ())
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 3
