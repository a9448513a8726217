import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm import quality

PROSE = (
    "The harbour was quiet when the first boats came back. Anna counted the crates on the pier and wrote each number in a "
    "small green book, as her father had done. Nobody spoke about the storm. By noon the market had opened, people asked "
    "for mackerel and bread, and a dog slept under the oldest table while children ran past with paper kites."
)


def plain_base(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def judge(spark):
    def judged(texts):
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
        return [r for _, r in sorted((r.doc_id, r) for r in quality.judge_documents(docs).collect())]

    return judged


@given(st.text(alphabet="ab \n\t#\u00a0\x85|", max_size=60))
def test_repeats(text):
    own = quality.words(text)
    assert (quality.repeated_words(own), quality.repeated_lines(text)) == (plain_base(text)[4], plain_base(text)[3])


def test_verdicts_and_base(judge):
    texts = [
        PROSE, " ".join(w + "#$%&" for w in PROSE.split()), " ".join(f"x{i * 7919 % 10007:x}q" for i in range(90)), PROSE + PROSE,
        "short text", "", None, " \n\t", "a\n\n b\na\n b\n" * 3, "\ue000 \ue001" * 60, "z" * 100_000,
    ]
    found = judge(texts)
    assert [r.kept for r in found] == [True] + [False] * 10
    for r, text in zip(found, texts, strict=True):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_base(text or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert found[0].byte_level_chars_per_token > 3 and found[9].byte_share > 0.5


def test_empty_table(spark):
    assert quality.judge_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
