"""Quality rules for documents: word statistics and how well public tokenizers fit the text.

A tokenizer that learned from ordinary text cuts ordinary text into long
tokens and uses many different ones.  Three measures follow: characters per
token (of a byte-level and of a piece vocabulary), the share of tokens that
fall back to single bytes, and the entropy of the document's own tokens.  Text
outside the bands of its script is rejected.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import rank_path
from .common import documents, words

#: Base rules: fewest words, and the largest share of words in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
SYMBOLS = "#*$%&|<>"
# The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Band(NamedTuple):
    """What a script's texts must keep to."""

    characters_per_token: tuple[float, float]
    byte_share: float  # at most
    entropy: float  # at least, in bits per token


# Script: its first and last letter, and its band.  The last one takes all other text.
BANDS = {
    "latin": ("A", "ɏ", Band((1.75, 8.0), 0.15, 4.0)),
    "greek": ("Ͱ", "Ͽ", Band((0.7, 4.0), 0.30, 3.5)),
    "cyrillic": ("Ѐ", "ԯ", Band((0.8, 6.0), 0.15, 4.0)),
    "cjk": ("぀", "鿿", Band((0.3, 3.0), 0.60, 3.5)),
    "other": ("\x00", "\U0010ffff", Band((0.2, 8.0), 0.90, 3.0)),
}

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "byte_level_chars_per_token double, piece_chars_per_token double, byte_share double, token_entropy double, "
    "base_failed boolean, kept boolean"
)


class Vocabularies:
    def __init__(self, pieces: bytes, rank_file: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.is_byte = np.array([self.pieces.IsByte(i) for i in range(self.pieces.GetPieceSize())])
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_level = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(1)
def vocabularies(pieces: bytes, rank_file: bytes) -> Vocabularies:
    """One for each Python worker."""
    return Vocabularies(pieces, rank_file)


def repeated_words(own: list[bytes], size: int = 3) -> int:
    """How many words lie in windows of ``size`` words that the text has twice or more."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
    if len(ids) < size:
        return 0
    windows = ids
    for i in range(1, size):  # numbers stay below the text's length, so products don't overflow
        windows = np.unique(windows[:-1] * len(numbers) + ids[i:], return_inverse=True)[1]
    repeated = (np.bincount(windows) > 1)[windows]
    covered = np.zeros(len(ids), bool)
    for i in range(size):
        covered[i : len(repeated) + i] |= repeated
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if words(line)]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str:
    """The script of most letters in a text, judged by its distinct letters' counts."""
    counts = dict.fromkeys(BANDS, 0)
    for letter in set(text):
        if letter.isalpha():
            counts[next(s for s, (a, z, _) in BANDS.items() if a <= letter <= z)] += text.count(letter)
    return max(counts, key=counts.__getitem__)


def measure(text: str | None, public: Vocabularies) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    own = words(text)
    if not text or not own:
        symbols = sum(map((text or "").count, SYMBOLS))
        return 0, 0, symbols, 0, 0, "other", 0.0, 0.0, 0.0, 0.0, True, False
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    repeated = repeated_words(own)
    failed = len(own) < LEAST_WORDS or repeated > MOST_REPEATED * len(own)
    ids = np.array(public.pieces.EncodeAsIds(text), np.int32)
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    byte_level, piece = chars / len(public.byte_level.encode_ordinary(text)), chars / max(len(ids), 1)
    byte_share, entropy = float(public.is_byte[ids].sum() / max(len(ids), 1)), float(-(shares * np.log2(shares)).sum())
    script = script_of(text)
    band = BANDS[script][2]
    low, high = band.characters_per_token
    fits = all(low <= x <= high for x in (byte_level, piece)) and byte_share <= band.byte_share and entropy >= band.entropy
    return (
        len(own), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated, script,
        byte_level, piece, byte_share, entropy, failed, fits and not failed,
    )


def judge_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id`` and ``COLUMNS`` for every row of ``docs``.

    ``tokenizers`` is the folder of the vocabularies (default:
    ``TOKENIZER_DIR``).  Missing, empty and blank texts have no words and fail.
    Rows that repeat are all judged.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces, ranks = Path(folder, "piece_bpe_32k.model").read_bytes(), rank_path(folder).read_bytes()
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in map(str.split, COLUMNS.split(", "))]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        public = vocabularies(pieces, ranks)
        for batch in batches:
            rows = [measure(text.as_py(), public) for text in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *(name for name, _ in fields)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, f"doc_id long, {COLUMNS}")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics, tokenizer measures and the verdict for every document."""
    return judge_documents(documents(spark, base_dir))
