r"""Chat records of many layouts as one template, with a mask of what to learn.

A record is a JSON object.  The nested paths of its fields, such as
``messages[].role``, are hashed, and the hash selects a declarative mapping
from fields to turns.  A new layout takes one more entry in ``LAYOUTS``.

In the formatted text each turn is ``<|start|>role<|text|>text<|end|>``.
Control strings inside roles and texts, this template's and other common ones,
get a backslash after their first sign (``<\|end|>``, ``[\INST]``); one that
is already written with backslashes gets one more, so that reading back is exact.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# Field path to its meaning: "role" and "text" of a list's turns, else the role that says the field's text.
LAYOUTS = (
    {"turns[].role": "role", "turns[].text": "text"},
    {"messages[].role": "role", "messages[].content": "text"},
    {"conversations[].from": "role", "conversations[].value": "text"},
    {"instruction": "user", "output": "assistant"},
    {"instruction": "user", "input": "user", "output": "assistant"},
    {"system": "system", "instruction": "user", "input": "user", "output": "assistant"},
    {"prompt": "user", "completion": "assistant"},
    {"prompt": "user", "response": "assistant"},
    {"system": "system", "prompt": "user", "response": "assistant"},
    {"question": "user", "answer": "assistant"},
)


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


MAPPINGS = {fingerprint(set(layout)): layout for layout in LAYOUTS}
KNOWN_PATHS = {path for layout in LAYOUTS for path in layout}

CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
UNESCAPED = re.compile(r"(?<=[<\[])(\\*)" + CONTROL)
ESCAPED = re.compile(r"(?<=[<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """The paths of all fields that hold a plain value; list items share the path ``[]``."""
    if isinstance(value, dict):
        return {p for key, own in value.items() for p in field_paths(own, f"{prefix}.{key}" if prefix else key)}
    if isinstance(value, list):
        return {p for own in value for p in field_paths(own, f"{prefix}[]")}
    return {prefix}


def read_turns(record: str | None) -> list[Turn] | None:
    """The turns of a record, or None if its layout is unknown or it is not a JSON object.

    Fields that no layout names, such as ids, are ignored.  Missing texts are
    empty.  Neighbouring fields of the same role make one turn, parted by an
    empty line.
    """
    try:
        fields = json.loads(record) if record else None
    except ValueError:
        return None
    layout = MAPPINGS.get(fingerprint(field_paths(fields) & KNOWN_PATHS)) if isinstance(fields, dict) else None
    if layout is None:
        return None
    first = next(iter(layout))
    if "[]." in first:
        keys = {meaning: path.split("[].")[1] for path, meaning in layout.items()}
        turns = [(str(x.get(keys["role"]) or ""), str(x.get(keys["text"]) or "")) for x in fields[first.split("[].")[0]]]
        return [Turn(SPEAKERS.get(role, role), text) for role, text in turns]
    found: list[Turn] = []
    for path, role in layout.items():
        text = str(fields.get(path) or "")
        if found and found[-1].role == role:
            found[-1] = Turn(role, f"{found[-1].text}\n\n{text}" if text else found[-1].text)
        else:
            found.append(Turn(role, text))
    return found


def escape(text: str) -> str:
    return UNESCAPED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where in it the assistant's texts are, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        parts += [f"<|start|>{escape(role)}<|text|>", own := escape(text), "<|end|>"]
        start = at + len(parts[-3])
        at = start + len(own) + len(parts[-1])
        if role == "assistant":
            spans.append((start, start + len(own)))
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`format_turns` wrote."""
    return [Turn(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """All rows and columns of ``records`` plus ``formatted`` and ``loss_spans``.

    ``record`` is a column of JSON objects.  Where the layout is unknown both
    new columns are null; columns that already have their names are replaced.
    """
    records = records.drop("formatted", "loss_spans")
    spans_type = "array<struct<start:long,end:long>>"
    schema = records.withColumns({"formatted": F.lit(None).cast("string"), "loss_spans": F.lit(None).cast(spans_type)}).schema
    at = records.columns.index(record)
    arrow_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [read_turns(x) for x in batch.column(at).to_pylist()]
            done = [(None, None) if x is None else format_turns(x) for x in turns]
            texts = pa.array([text for text, _ in done], pa.string())
            spans = pa.array([s and [{"start": a, "end": b} for a, b in s] if s is not None else None for _, s in done], arrow_spans)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, spans], [*batch.schema.names, "formatted", "loss_spans"])

    return records.mapInArrow(formatted, schema)


def conversation_records(rows: DataFrame) -> DataFrame:
    """``conv_id, record``: rows of single turns (conv_id, turn, role, text) as one record per conversation.

    Turns are ordered by ``turn``, missing ones first, and ties by role and
    text; repeated rows stay.  Rows without a ``conv_id`` make one conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    said = F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    record = F.to_json(F.struct(said.alias("turns")), {"ignoreNullFields": "false"})
    return rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(record.alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of ``conv_id, formatted, loss_spans`` gets: counts and digests of turns and learned texts."""
    pair = "struct<role:string,text:string>"
    as_turns = F.udf(parse_turns, f"array<{pair}>", useArrow=True)
    learned = F.udf(
        lambda text, spans: "".join(unescape(text[s["start"] : s["end"]]) for s in spans or []), "string", useArrow=True
    )
    read = formatted.select(
        "conv_id", as_turns("formatted").alias("turns"), learned("formatted", "loss_spans").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
