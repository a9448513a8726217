"""Near copies of documents: SimHash fingerprints that differ in at most two bits.

A fingerprint is the bitwise majority of the hashes of a document's word
shingles.  Comparing all fingerprints with each other does not scale, so they
meet at *anchors*: the words of a covering code over 64 bits, the product of
four perfect codes (two Golay codes of 23 bits, a Hamming code of 15 bits and
a repetition code of 3 bits).  No fingerprint is further than the covering
radius, 3 + 3 + 1 + 1 bits, from its nearest anchor.

Two fingerprints that differ in two bits have a point between them, one bit
from each, and the anchor nearest to that point lies within the covering
radius plus one bit of both.  So each fingerprint is copied to the anchors of
the 65 points in its own one-bit neighbourhood (about 17 different ones), and
every pair in reach meets at one of them.  Fingerprints alone at all their
anchors drop out.  At an anchor, members are not compared pair by pair: they
are within two bits exactly if they share such a point.  A point has at most
65 neighbours, so a crowded anchor costs time in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored
from .components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42

#: Perfect cyclic codes: length, generator polynomial, covering radius.
CODES = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1), (3, 0b111, 1))

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no words.

    Words are cut at ASCII white space and A-Z are read as a-z.  A text with
    fewer words than a shingle counts as one shingle.
    """
    own = text.encode().lower().split() if text else []
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1
    starts = ends - [len(w) for w in own]
    last = max(len(own) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans), "<u8", last)
    columns = hashes.view(np.uint8).reshape(-1, 8).T
    ones = np.concatenate([np.bincount(column, minlength=256) @ BITS_OF_BYTE for column in columns])
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for every row; ``bits`` is the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


class Block(NamedTuple):
    """One code's place in the 64 bits."""

    shift: int
    units: np.ndarray  # each of its bits
    checks: np.ndarray  # that bit's remainder by the generator
    nearest: np.ndarray  # by remainder: the bits between a word and its nearest code word


@lru_cache(1)
def blocks() -> list[Block]:
    found, shift = [], 0
    for length, generator, radius in CODES:
        degree = generator.bit_length() - 1
        checks = [1]
        for _ in range(length - 1):
            step = checks[-1] << 1
            checks.append(step ^ generator if step >> degree else step)
        nearest = np.zeros(1 << degree, np.uint64)
        for weight in range(1, radius + 1):
            for places in combinations(range(length), weight):
                nearest[np.bitwise_xor.reduce([checks[i] for i in places])] = sum(1 << i for i in places)
        units = np.uint64(1) << np.arange(length, dtype=np.uint64)
        found.append(Block(shift, units, np.array(checks), nearest))
        shift += length
    return found


def meeting_points(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of n fingerprints its 65 points (itself, then each bit flipped) and their anchors."""
    homes, moved = np.zeros(len(bits), np.uint64), []
    for block in blocks():
        shift = np.uint64(block.shift)
        word = (bits >> shift) & np.bitwise_or.reduce(block.units)
        check = np.bitwise_xor.reduce(np.where(word[:, None] & block.units, block.checks, 0), axis=1)
        home = word ^ block.nearest[check]
        homes |= home << shift
        flipped = word[:, None] ^ block.units ^ block.nearest[check[:, None] ^ block.checks]
        moved.append((flipped ^ home[:, None]) << shift)
    anchors = homes[:, None] ^ np.hstack([np.zeros((len(bits), 1), np.uint64), *moved])
    points = bits[:, None] ^ np.hstack([np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    return points, anchors


def at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bits, doc`` to a row for each different anchor."""
    for batch in batches:
        bits, docs = (batch.column(i).to_numpy() for i in (0, 1))
        anchors = np.sort(meeting_points(bits.view(np.uint64))[1], axis=1)
        new = np.hstack([np.ones((len(bits), 1), bool), anchors[:, 1:] != anchors[:, :-1]])
        rows = np.nonzero(new)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[new].view(np.int64)), pa.array(bits[rows]), pa.array(docs[rows])], ["anchor", "bits", "doc"]
        )


def at_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, bits, doc`` to a row for each point that has this anchor."""
    for batch in batches:
        anchor, bits, docs = (batch.column(i).to_numpy() for i in (0, 1, 2))
        points, anchors = meeting_points(bits.view(np.uint64))
        here = anchors == anchor.view(np.uint64)[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(points[here].view(np.int64)), pa.array(docs[np.nonzero(here)[0]])], ["point", "doc"]
        )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most two bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document itself included.  ``fingerprint`` has 16 hexadecimal digits.
    Missing, empty and blank texts share the fingerprint 0.  Rows that repeat
    a ``doc_id`` are all returned; an empty table gives an empty result.
    """
    own = stored(fingerprints(docs, shingle_words))
    # Equal fingerprints need no comparison: their smallest doc_id stands for all of them.
    different = stored(own.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc")))
    members = different.mapInArrow(at_anchors, "anchor long, bits long, doc long")
    shared = stored(members.groupBy("anchor").count().where("count > 1").select("anchor"))
    met = members.join(shared, "anchor", "left_semi").mapInArrow(at_points, "point long, doc long")
    group = met.groupBy("point").agg(F.collect_set("doc").alias("near")).where("size(near) > 1")
    links = group.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    groups = connected_components(links)
    named = different.join(groups, different.doc == groups.node, "left").select(
        "bits", F.coalesce("component", "doc").alias("component_id")
    )
    return own.join(stored(named), "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest ``doc_id``.

    A row that repeats both id and text stays once; different texts under one id
    are different documents.  Rows without an id are in no group, and of equal
    texts among them one stays.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).union(docs.where("doc_id is null").dropDuplicates(["text"]))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(documents(spark, base_dir))
