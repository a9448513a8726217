"""Byte-level BPE: texts to token ids of a public vocabulary, and back.

A text is cut into slices (a word with its leading blank, a number, a run of
signs or of white space) and each slice is merged on its own.  The cut is that
of the split pattern published with the vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs.  Read as an automaton, the pattern gives each code
point a function from the scanner's state before it to the state after it.
Such functions compose associatively, and here the composition over a code
point and its neighbours is already constant: it no longer depends on what the
text held earlier.  So the start of every slice follows from the classes of
neighbouring code points, computed for a whole text at once.

Missing and empty texts have no tokens.  Rows, ties and repeats are kept as
they are; each row is encoded independently of all others.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

SIGN, LETTER, NUMBER, BLANK = range(4)

# Unicode's White_Space code points.
WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028 2029 202F 205F 3000"
# Letters and numbers of Unicode 16 that Python 3.13 (Unicode 15.1) does not know.
NEW_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

#: Slices longer than this are merged with a heap and are not cached.
LONG_SLICE = 200
CACHED_SLICES = 400_000


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER), (WHITE_SPACE, BLANK)):
        for span in ranges.split():
            first, _, last = span.partition("-")
            table[int(first, 16) : int(last or first, 16) + 1] = kind
    return table


def slice_starts(text: str) -> np.ndarray:
    """Where the slices of a non-empty text start, in code points."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = code_point_classes()[points]
    starts = np.ones(len(points) + 3, bool)  # the padding takes contractions at the end
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1 : len(points)])

    # The last of several blanks stands alone, and a plain space joins what follows it.
    after_blank = np.flatnonzero(starts[1 : len(points)] & (kinds[:-1] == BLANK)) + 1
    starts[after_blank - 1] = True
    starts[after_blank[points[after_blank - 1] == 0x20]] = False

    # An apostrophe that starts a slice takes the letters of a contraction with it.
    quotes = np.flatnonzero((points == 0x27) & starts[: len(points)])
    for at in quotes.tolist():
        size = 2 if text[at + 1 : at + 2] in {"s", "t", "m", "d"} else 3 if text[at + 1 : at + 3] in {"re", "ve", "ll"} else 0
        if size:
            starts[at + 1] = False
            starts[at + size] = True
    return np.flatnonzero(starts[: len(points)])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one slice: its bytes, joined pair by pair, the lowest rank first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_SLICE:
        return merge_long(piece, ranks)
    get, none = ranks.get, len(ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    found = [get(piece[i : i + 2], none) for i in range(len(piece) - 1)]  # the rank of each part with the next
    while found and (best := min(found)) < none:
        at = found.index(best)
        del found[at]
        parts[at] += parts.pop(at + 1)
        if at:
            found[at - 1] = get(parts[at - 1] + parts[at], none)
        if at < len(found):
            found[at] = get(parts[at] + parts[at + 1], none)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`merge_pairs`, in n log n steps: a heap of pairs over a linked list of parts."""
    ends = list(range(1, len(piece) + 1))  # of the part that starts here; 0 once it is merged away
    before = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(left: int) -> None:
        if left >= 0 and ends[left] < len(piece):
            stop = ends[ends[left]]
            if (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))

    for i in range(len(piece)):
        offer(i)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = ends[left]
        if not middle or middle >= len(piece) or ends[middle] != stop:
            continue  # one of the two parts has changed since
        ends[left], ends[middle] = stop, 0
        if stop < len(piece):
            before[stop] = left
        offer(left)
        offer(before[left])
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class SliceCache(dict):
    """Slice to its ids as little-endian 32-bit integers; emptied when full, so memory stays bounded."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_pairs(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= LONG_SLICE:
            if len(self) >= CACHED_SLICES:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder for one rank file (lines of base64 bytes and rank)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.cache = SliceCache(ranks)

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        starts = slice_starts(text).tolist()
        cache = self.cache
        return np.frombuffer(b"".join([cache[text[a:b]] for a, b in pairwise([*starts, len(text)])]), "<u4")

    def encode_batch(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offsets that part them by text, which decoding needs."""
        each = [self.encode(text) for text in texts]
        offsets = np.cumsum([0, *map(len, each)])
        return np.concatenate([np.empty(0, "<u4"), *each]), offsets

    def decode_batch(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        token = self.tokens.__getitem__
        return [b"".join(map(token, ids[a:b].tolist())) for a, b in pairwise(offsets.tolist())]


@lru_cache(2)
def codec(rank_file: bytes) -> Codec:
    """One codec for each Python worker, so that its cache serves all tasks."""
    return Codec(rank_file)


def rank_path(path: str | None = None) -> Path:
    return Path(path or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken") if not path or os.path.isdir(path) else Path(path)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All rows and columns of ``docs`` plus the array column ``ids``.

    ``tokenizer`` is a rank file or the folder that holds it (default:
    ``TOKENIZER_DIR``).  A column already named ``ids`` is replaced.
    """
    ranks = rank_path(tokenizer).read_bytes()
    docs = docs.drop(ids)
    schema = docs.withColumn(ids, F.array().cast("array<int>")).schema
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            flat, offsets = own.encode_batch(batch.column(at).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, ids])

    return docs.mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """For each document the number of tokens and digests of its ids and of the decoded bytes.

    Two runs or two tokenizer releases agree on a corpus if these rows agree,
    and a text survived if ``decoded_sha256`` is the SHA-256 of its UTF-8.
    """
    ranks = rank_path(tokenizer).read_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            flat, offsets = own.encode_batch(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in pairwise(offsets.tolist())], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in own.decode_batch(flat, offsets)], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return round_trip_digests(documents(spark, base_dir))
