import zlib

import numpy as np
import pytest

from clicktrail.llm import language


@pytest.fixture(scope="module")
def texts():
    """Made-up languages: each has its own syllables, and two share a few."""
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ba", "du", "ki", "lo", "the"], "bb": ["sch", "ein", "und", "gro", "the"], "cc": ["что", "ни", "во", "бы", "ла"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(syllables[lang], rng.integers(1, 4))) for _ in range(n))

    return text


@pytest.fixture(scope="module")
def model(spark, texts):
    rows = [(i, texts(lang, 40), lang) for i in range(60) for lang in ("aa", "bb", "cc")] + [(1, None, "aa"), (2, "xyz", None)]
    return language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_unseen_texts(spark, texts, model):
    rows = [(i, texts(("aa", "bb", "cc")[i % 3], 3 + i), ("aa", "bb", "cc")[i % 3]) for i in range(90)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) >= 0.97
    assert np.mean([len(r.languages) == 1 for r in found]) >= 0.9


def test_mixtures(texts, model):
    found = language.mixture(texts("aa", 300) + " " + texts("cc", 100), model)
    assert list(found) == ["aa", "cc"] and 0.6 < found["aa"] < 0.85


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "12 !?"), (2, "du" * 50_000)], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in language.identify(docs, model).collect()] == [("und", 0.0)] * 3 + [("aa", 1.0)]
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(docs, nothing).where("lang_pred = 'und'").count() == 4


def test_a_rare_language_is_learned_in_full(spark, texts, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 100)
    rows = [(texts("aa", 20), "aa") for _ in range(3000)] + [(texts("cc", 20), "cc") for _ in range(5)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("aa", "cc") and list(language.mixture(texts("cc", 30), model)) == ["cc"]


def test_documents_of_a_folder(spark, texts, tmp_path):
    rows = [(i, texts(lang := ("aa", "bb", "cc")[i % 3], 30), lang if i % 7 else None) for i in range(300)] + [(300, None, "aa"), (301, "12", "bb")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and found[300].lang_pred == found[301].lang_pred == "und"
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert np.mean([found[i].lang_pred == ("aa", "bb", "cc")[i % 3] for i in range(300)]) >= 0.99
