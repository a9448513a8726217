"""Toxicity of documents by a weighted lexicon.

Labelled documents teach which terms mark toxic text and how strongly, and
which two-word phrases make such a term harmless.  Terms and phrases go into
one Aho-Corasick automaton, and each text is read once.  Before matching,
look-alike letters of other alphabets and digits or signs in place of letters
are folded, so ``1d1ot`` is read as its plain form.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, filter_texts, stored

# What is written in place of a letter: the stand-ins, then the letters they stand for.
FOLDED = (
    (string.ascii_uppercase, string.ascii_lowercase),
    ("0134578@$!|", "oieastbasil"),
    ("авеікмнорстухѕјԁɡ", "abeikmhopctyxsjdg"),
    ("АВЕІКМНОРСТУХЅЈ", "abeikmhopctyxsj"),
    ("αβεικνορτυχ", "abeiknoptyx"),
    ("\t\n\v\f\r ", "      "),
)
FOLD = {ord(a): b for left, right in FOLDED for a, b in zip(left, right, strict=True)}

#: Signs that may stand for a letter at the beginning or end of a word; a last ``!`` hardly ever does.
LEADING, TRAILING = "@$!", "@$"
#: At most about so many labelled documents of each label are read to learn the lexicon.
TRAINING_DOCUMENTS = 5_000
#: Terms and phrases that the lexicon holds at most, the strongest first.
LEXICON_SIZE = 2_000
#: A term must have been seen in so many different toxic documents, an exception in so many others.
LEAST_DOCUMENTS = 4
#: The weight per word that scores one half: one strong term in about 600 words.
HALF_DENSITY = 0.008
#: Words added to each length, so that one term in a very short text doesn't count without measure.
LENGTH_PRIOR = 30


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...]


BEFORE = string.punctuation.translate(str.maketrans("", "", LEADING))
AFTER = string.punctuation.translate(str.maketrans("", "", TRAILING))


def terms(text: str | None) -> list[str]:
    """The folded words of a text, without the signs around them that stand for no letter."""
    return [w.lstrip(BEFORE).rstrip(AFTER).translate(FOLD) for w in text.split()] if text else []


def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different term of a document with its neighbours, the document's label and its sketch.

    The sketch is the smallest hash of three words in a row.  Near copies share
    it, so that they can be counted once.
    """
    for batch in batches:
        seen = set()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = ["", *terms(text), ""]
            near = set(zip(own, own[1:], own[2:], strict=False))
            sketch = min((xxhash.xxh64_intdigest(" ".join(x)) >> 1 for x in near), default=0)
            seen.update((w, a, b, toxic, sketch) for a, w, b in near if len(w) > 2 and w.isalpha())
        columns = list(zip(*seen, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["term", "before", "after", "toxic", "sketch"]
        )


def learn_lexicon(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Lexicon:
    """Terms that mark toxic documents, from ``labels`` (doc_id, toxic) that satisfy ``usable``.

    About ``TRAINING_DOCUMENTS`` documents of each label are read, chosen by a
    hash of their id, so that a rare label is learned in full.  A term's weight is its log odds ratio, less two standard
    errors, of being in a toxic document; near copies count as one document.
    Without usable labels the lexicon is empty and every score is 0.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    rows = rows.where(usable) if usable is not None else rows
    sizes = rows.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    chosen = F.get(F.array(*(F.lit(int(1_000_000 * min(1.0, TRAINING_DOCUMENTS / max(n, 1)))) for n in sizes)), F.col("toxic").cast("int"))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chosen).dropDuplicates(["doc_id"])
    found = stored(
        docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic")  # about 2 * TRAINING_DOCUMENTS rows at most
        .mapInArrow(contexts, "term string, before string, after string, toxic long, sketch long")
    )
    toxic, clean = (F.count_distinct(F.when(F.col("toxic") == label, F.col("sketch"))) for label in (1, 0))
    totals = found.agg(toxic.alias("t"), clean.alias("c")).first()
    if not totals.t or not totals.c:
        return Lexicon({}, ())
    odds = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5)) - math.log(totals.t / totals.c)
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    counted = found.groupBy("term").agg(toxic.alias("t"), clean.alias("c")).where(F.col("t") >= LEAST_DOCUMENTS)
    strong = counted.select("term", (odds - 2 * error).alias("weight")).where("weight > 1").orderBy(F.desc("weight"), "term")
    weights = {r.term: r.weight for r in strong.limit(LEXICON_SIZE).collect()}
    phrases = found.where(F.col("term").isin(list(weights))).select(
        F.explode(F.array(F.concat_ws(" ", "before", "term"), F.concat_ws(" ", "term", "after"))).alias("phrase"), "toxic", "sketch"
    )
    harmless = phrases.groupBy("phrase").agg(toxic.alias("t"), clean.alias("c")).where((F.col("c") >= LEAST_DOCUMENTS) & (odds < 0))
    exceptions = tuple(r.phrase for r in harmless.orderBy(F.desc("c"), "phrase").limit(LEXICON_SIZE).collect())
    return Lexicon(weights, exceptions)


@lru_cache(2)
def automaton(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in weights:
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), 0.0))
    found.make_automaton()
    return found


def score_text(text: str | None, matcher: ahocorasick.Automaton) -> float:
    """From 0 to 1: d / (d + HALF_DENSITY), d being the weight of the terms found per word of the text.

    A term counts only as a whole word, and not inside an exception phrase.
    """
    if not text or not len(matcher):
        return 0.0
    hits, excepted = [], []
    for end, (size, weight) in matcher.iter(text.translate(FOLD)):
        start = end + 1 - size
        if not text[start - 1 : start].isalpha() and not text[end + 1 : end + 2].isalpha():
            (hits if weight else excepted).append((start, end, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in excepted))
    density = total / (len(text.split()) + LENGTH_PRIOR)
    return density / (density + HALF_DENSITY)


def scorer(lexicon: Lexicon):
    """A function from texts to scores, to be called inside tasks."""
    weights = tuple(sorted(lexicon.weights.items()))
    return lambda texts: [score_text(text, automaton(weights, lexicon.exceptions)) for text in texts]


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for every row; missing and empty texts score 0."""
    scores = scorer(lexicon)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scores(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score one half or more."""
    scores = scorer(learn_lexicon(docs, labels))
    return filter_texts(docs, lambda texts: [score < 0.5 for score in scores(texts)])


def held_out() -> Column:
    """A fifth of the documents, chosen by id, whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, with a lexicon learned from the labels that are not held out."""
    docs = documents(spark, base_dir)
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), ~held_out())
    return score_documents(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
