import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    lines = bpe.rank_path().read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def own():
    return bpe.codec(bpe.rank_path().read_bytes())


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from("  \n\t\r 　''srtevmldaéЖ中7٣!?-\U0001f600́"), max_size=40) | st.text(max_size=60))
def test_ids_equal_the_library(library, own, text):
    ids, offsets = own.encode_batch([text])
    assert ids.tolist() == library.encode_ordinary(text)
    assert own.decode_batch(ids, offsets) == [text.encode()]


def test_long_slices_equal_the_library(library, own):
    rng = np.random.default_rng(1)
    for text in ("a" * 5000, "".join(rng.choice(list("thein"), 3000)), "é" * 999, " " * 1500, "\n" * 700 + "x"):
        assert own.encode(text).tolist() == library.encode_ordinary(text)


def test_rows_are_kept(spark, library):
    rows = [(1, "It's  here", "a"), (1, "It's  here", "a"), (2, None, None), (3, "", "b"), (4, "ñ" * 3000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = sorted(bpe.encode_texts(docs).collect())
    assert [(r.doc_id, r.text) for r in got] == sorted(((r[0], r[1]) for r in rows), key=lambda r: r[0])
    assert all(r.token_ids == library.encode_ordinary(r.text or "") for r in got)
    digests = bpe.round_trip_digests(docs)
    assert digests.where("n_tokens = 0").count() == 2
    assert digests.limit(0).count() == bpe.encode_texts(docs.limit(0)).count() == 0


def test_tokenizer_folder_and_file():
    folder = os.environ["TOKENIZER_DIR"]
    assert bpe.rank_path(folder) == bpe.rank_path() == bpe.rank_path(str(bpe.rank_path()))
