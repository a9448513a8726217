"""Passages that documents repeat from others, removed down to the word.

A window is 50 words in a row.  A word goes if a window that covers it also
starts in a document with a smaller id, so the first document keeps a passage.

1. Texts that are equal word by word are settled at once.
2. Of each window one phrase of eight words is chosen by its hash.  Equal
   windows choose the same one, so a repeated window has a phrase that recurs
   in another text; only few phrases need to be compared across the corpus.
3. Documents are dealt into blocks.  Each block compiles the recurring phrases
   of its documents into an Aho-Corasick automaton and reads its texts through
   it.  Windows around the phrases found are candidates.
4. Candidates are compared by hash across all documents.  Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored, words

WINDOW, PHRASE = 50, 8
#: Words in a block of documents, on average.
BLOCK_WORDS = 1_000_000
#: A window hash with more than this part of all rows is joined apart.
HOT_SHARES = 10_000
MULTIPLIER = 0x9E3779B97F4A7C15
NOTHING = hashlib.sha256(b"").hexdigest()


class Digest(NamedTuple):
    """Identifies a text by its words; ``part`` tells apart texts that share a ``doc_id``."""

    sha256: str
    part: int


def digest(own: list[bytes]) -> Digest:
    found = hashlib.sha256(b" ".join(own))
    return Digest(found.hexdigest(), int.from_bytes(found.digest()[:8], "little", signed=True))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` hashes in a row, joined from those of halves."""
    if size == 1:
        return hashes
    left, right = rolling(hashes, size // 2), rolling(hashes, size - size // 2)
    count = len(hashes) - size + 1
    return left[:count] * np.uint64(pow(MULTIPLIER, size - size // 2, 1 << 64)) + right[size // 2 : size // 2 + count]


def word_hashes(own: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))


def phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the phrases that a text's windows choose: the smallest, the first of equal ones."""
    found = rolling(hashes, PHRASE)
    mixed = (found ^ found >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    inside = sliding_window_view(mixed, WINDOW - PHRASE + 1)
    places = np.concatenate([inside[i : i + 10_000].argmin(axis=1) + i + np.arange(len(inside[i : i + 10_000])) for i in range(0, len(inside), 10_000)])
    places = np.unique(places)
    return places, found[places].view(np.int64)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text its number of words, digest and different phrases."""
    for batch in batches:
        rows = []
        for text in batch.column(1):
            own = words(text.as_py())
            found = np.unique(phrases(word_hashes(own))[1]) if len(own) >= WINDOW else []
            rows.append((len(own), *digest(own), found))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_words", "sha256", "part", "phrases"]
        )


def candidate_windows(docs: pa.Table, wanted: pa.Table) -> pa.Table:
    """``hash, doc_id, part, start`` of the windows of a block that hold a recurring phrase.

    ``wanted`` has a row for each text to be read and phrase of it that recurs.
    """
    recurring = np.unique(wanted.column("phrase").to_numpy())
    parts = set(zip(wanted.column("doc_id").to_pylist(), wanted.column("part").to_pylist(), strict=True))
    ids = {doc for doc, _ in parts}
    automaton, texts = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), []
    for doc, text in zip(docs.column("doc_id").to_pylist(), docs.column("text"), strict=True):
        if doc not in ids or (doc, part := digest(own := words(text.as_py())).part) not in parts:
            continue
        parts.discard((doc, part))  # a repeated row adds nothing
        hashes = word_hashes(own)
        places, found = phrases(hashes)
        for at in places[np.isin(found, recurring)].tolist():
            automaton.add_word(f" {b' '.join(own[at : at + PHRASE]).decode()} ")
        texts.append((doc, part, own, hashes))
    automaton.make_automaton()
    rows = [(np.empty(0, np.int64),) * 4]
    for doc, part, own, hashes in texts:
        text = f" {b' '.join(own).decode()} "
        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 0x20)
        last = np.searchsorted(blanks, [end for end, _ in automaton.iter(text)])  # the phrase ends before this word
        starts = np.arange(len(own) - WINDOW + 1)
        ends = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=len(own) + 1))])
        starts = starts[ends[starts + WINDOW + 1] > ends[starts + PHRASE]]
        rows.append((rolling(hashes, WINDOW)[starts].view(np.int64), np.full(len(starts), doc), np.full(len(starts), part), starts))
    return pa.table([np.concatenate(c) for c in zip(*rows, strict=True)], ["hash", "doc_id", "part", "start"])


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts and the digest of what is left of each text whose repeated windows are known."""
    for batch in batches:
        rows = []
        columns = batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), batch.column("text"), batch.column("starts")
        for doc, part, text, starts in zip(*columns, strict=True):
            own = words(text.as_py())
            if digest(own).part != part:
                continue  # another text with the same doc_id
            edges = np.zeros(len(own) + WINDOW + 1, np.int64)
            at = np.unique(starts.values.to_numpy())
            at = at[at < len(own)]
            edges[at] += 1
            edges[at + WINDOW] -= 1
            kept = np.flatnonzero(np.cumsum(edges)[: len(own)] == 0).tolist()
            rows.append((doc, part, len(own) - len(kept), digest([own[i] for i in kept]).sha256))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "part", "removed", "kept"])


def with_earliest(windows: DataFrame) -> DataFrame:
    """``windows`` that are in several documents, with the smallest of these as ``least``.

    Fewer than ``HOT_SHARES`` hashes can have more than one in ``HOT_SHARES`` of
    all rows.  These few go to every task, so no task of the other join gets more
    rows of one hash than that.
    """
    counted = windows.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
    earliest = stored(counted.where("least < most").select("hash", "least", "n"))
    hot = F.col("n") > windows.count() / HOT_SHARES
    few = F.broadcast(earliest.where(hot).drop("n"))
    others = windows.join(few, "hash", "left_anti").join(earliest.where(~hot).drop("n"), "hash")
    return windows.join(few, "hash").union(others)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs``.

    ``kept_sha256`` is the SHA-256 of the words that stay, joined by blanks.
    Missing and empty texts have no words.  Rows that share a ``doc_id`` don't
    repeat each other, and rows without one neither lose words nor take any.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    own = stored(docs.mapInArrow(described, "doc_id long, n_words long, sha256 string, part long, phrases array<long>"))
    numbered = own.where((F.col("n_words") >= WINDOW) & F.col("doc_id").isNotNull())
    first = stored(numbered.groupBy("sha256").agg(F.min(F.struct("doc_id", "part", "phrases")).alias("x")).select("sha256", "x.*"))

    chosen = first.select("doc_id", "part", F.explode("phrases").alias("phrase"))
    recurring = chosen.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    blocks = 1 + (own.agg(F.sum("n_words")).first()[0] or 0) // BLOCK_WORDS
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    wanted = chosen.join(recurring, "phrase").select(block, "doc_id", "part", "phrase")
    texts = docs.where("doc_id is not null").select(block, "doc_id", "text")
    windows = stored(
        texts.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(candidate_windows, "hash long, doc_id long, part long, start long")
    )
    repeated = with_earliest(windows).where("doc_id > least")
    starts = repeated.groupBy("doc_id", "part").agg(F.collect_list("start").alias("starts"))
    starts = starts.groupBy("doc_id").agg(F.collect_list(F.struct("part", "starts")).alias("parts"))
    partly = texts.join(starts, "doc_id").select("doc_id", "text", F.explode("parts").alias("x"))
    left = partly.select("doc_id", "text", "x.starts", "x.part")
    settled = left.mapInArrow(without_repeats, "doc_id long, part long, removed long, kept string").dropDuplicates(["doc_id", "part"])

    named = own.drop("phrases").join(first.select("sha256", F.col("doc_id").alias("first")), "sha256", "left").join(settled, ["doc_id", "part"], "left")
    copy = F.col("doc_id") > F.col("first")
    return named.select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(NOTHING)).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the rest."""
    return remove_repeats(documents(spark, base_dir))
