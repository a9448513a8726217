import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm import chat

# Made-up chat turns that hold control strings, also half escaped ones.
SAID = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|text|><", "[\\INST]", "<<SYS>>", "", "a\nb"]


@given(st.lists(st.tuples(st.text(alphabet="<|\\[/s>INT]end\n"), st.text(alphabet="<|\\[/s>INT]end\n"))))
def test_formatting_is_reversible(turns):
    own = [chat.Turn(a, b) for a, b in turns]
    assert chat.parse_turns(chat.format_turns(own)[0]) == own


def test_layouts_give_the_same_turns():
    turns = [chat.Turn("user", "hi"), chat.Turn("assistant", "yes")]
    for record in (
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}], "id": 7},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"instruction": "hi", "input": "", "output": "yes"},
        {"prompt": "hi", "response": "yes", "meta": {"source": "x"}},
        {"answer": "yes", "question": "hi"},
    ):
        assert chat.read_turns(json.dumps(record)) == turns
    assert [chat.read_turns(x) for x in (None, "", "{", "[1]", '{"other": 1}', '{"messages": []}')] == [None] * 6


def test_table_of_turns(spark):
    rows = [(i % 3, i // 3, ("user", "assistant")[i % 2], t, "x") for i, t in enumerate(SAID)]
    rows += [rows[0], (None, None, None, None, None), (9, 1, "assistant", None, "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_records(chat.conversation_records(df))).collect()}
    assert set(found) == {0, 1, 2, 9, None}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv, got in found.items():
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert (got.n_turns, got.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for _, a, b in own)))
        assert (got.loss_chars, got.loss_sha256) == (len(learned), digest(learned))


def test_clashing_columns_and_empty_tables(spark):
    df = spark.createDataFrame([('{"prompt": "a", "completion": "b"}', 1), ("no", 2)], "record string, formatted long")
    a, b = chat.format_records(df).collect()
    assert a.formatted[a.loss_spans[0].start : a.loss_spans[0].end] == "b" and b.formatted is None
    assert chat.format_records(df.limit(0)).count() == 0
