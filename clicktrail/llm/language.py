"""The languages of documents, as mixtures.

A text may hold several languages.  Each language has a distribution over
character n-grams, learned from labelled texts, and a document is read as a
mixture of them.  Expectation-maximisation finds the proportions, and a
language is kept in the set only if it raises the likelihood by more than a
penalty (Bayesian information criterion).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

#: n-grams of so many characters are hashed to so many numbers.
SIZES, BUCKETS = (1, 2, 3), 1 << 15
#: At most about so many labelled documents of each language are read to learn from.
TRAINING_DOCUMENTS = 5_000
#: Steps of expectation-maximisation, and the change of a proportion that ends it.
STEPS, SETTLED = 30, 1e-3
#: Added to each count; keeps n-grams possible that a language has not shown.
SMOOTHING = 0.5
BLANK = ord(" ")
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
LOWER = np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


class Model(NamedTuple):
    languages: tuple[str, ...]
    likelihoods: np.ndarray  # of each n-gram (row) in each language (column)


def ngrams(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of letters is in a text; case and runs of other signs don't count."""
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    kept = LETTERS[points]
    if not kept.any():
        return np.zeros(BUCKETS, np.int64)
    points = np.concatenate([[BLANK], np.where(kept, LOWER[points], BLANK), [BLANK]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] != BLANK) | (points[:-1] != BLANK)])]
    counts, key = np.zeros(BUCKETS, np.int64), np.zeros(len(points), np.uint64)
    for size in range(1, max(SIZES) + 1):
        key = key[: len(points) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1 :] + np.uint64(size)
        if size in SIZES:
            counts += np.bincount(((key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    return counts


def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial count for each language, n-gram and task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts[lang] = counts.get(lang, 0) + ngrams(text.as_py())
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["lang", "ngram", "n"])


def learn(docs: DataFrame, usable: Column | None = None) -> Model:
    """n-gram distributions of the languages in ``docs`` (text, lang), from rows that satisfy ``usable``.

    Reads about ``TRAINING_DOCUMENTS`` texts of each language, and all of a rare
    one, chosen by a hash of the text, so copies are either all in or all out.  Without labelled texts the model has
    no languages.
    """
    rows = docs.where("lang is not null and text is not null")
    rows = rows.where(usable) if usable is not None else rows
    shares = rows.groupBy("lang").agg((F.lit(TRAINING_DOCUMENTS) / F.count("*") * 1_000_000).alias("share"))
    rows = rows.join(shares, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("text", "lang")
    counted = rows.mapInArrow(count_by_language, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most BUCKETS rows a language
    languages = tuple(sorted(found.lang.unique()))
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    for i, lang in enumerate(languages):
        own = found[found.lang == lang]
        table[own.ngram.to_numpy(np.int64), i] += own.n.to_numpy(np.float64)
    return Model(languages, table / table.sum(axis=0))


def proportions(counts: np.ndarray, likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """The mixture that makes the counts likeliest, and its log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    total = counts.sum()
    for _ in range(STEPS if len(weights) > 1 else 0):
        new = weights * ((counts / (likelihoods @ weights)) @ likelihoods) / total
        settled = np.abs(new - weights).max() < SETTLED
        weights = new
        if settled:
            break
    return weights, float(counts @ np.log(likelihoods @ weights))


def mixture(text: str | None, model: Model) -> dict[str, float]:
    """Languages and their shares of the text, the largest first; none if it has no letter.

    The mixture of all languages ranks them.  The set then grows in this order
    for as long as the penalised likelihood does; ties go by name.
    """
    counts = ngrams(text)
    seen = np.flatnonzero(counts)
    if not len(seen) or not model.languages:
        return {}
    counts, likelihoods = counts[seen].astype(np.float64), model.likelihoods[seen]
    order = np.argsort(-proportions(counts, likelihoods)[0], kind="stable")
    penalty = math.log(counts.sum()) * len(SIZES)  # each character counts once for each size
    best, best_value = (order[:1], np.ones(1)), proportions(counts, likelihoods[:, order[:1]])[1]
    for size in range(2, len(order) + 1):
        weights, value = proportions(counts, likelihoods[:, order[:size]])
        if value - penalty * (size - 1) <= best_value:
            break
        best, best_value = (order[:size], weights), value - penalty * (size - 1)
    return {model.languages[k]: float(w) for w, k in sorted(zip(best[1].tolist(), best[0].tolist(), strict=True), key=lambda x: (-x[0], x[1]))}


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every row of ``docs``.

    ``languages`` maps each language found to its share of the text;
    ``lang_pred`` is the largest and ``score`` its share.  Texts without
    letters, missing ones too, are ``und`` with score 0.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers a language

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mixture(text.as_py(), broadcast.value) for text in batch.column(1)]
            first = [next(iter(x.items()), ("und", 0.0)) for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([x for x, _ in first], pa.string()), pa.array([min(s, 1.0) for _, s in first], pa.float64()),
                    pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identified, "doc_id long, lang_pred string, score double, languages map<string,double>"
    )


def held_out() -> Column:
    """A quarter of the documents, chosen by id, that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The languages of every document, learned from those that are not held out."""
    docs = documents(spark, base_dir)
    found = identify(docs, learn(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
