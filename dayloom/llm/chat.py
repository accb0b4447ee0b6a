"""Chat records of many layouts turned into one list of turns, and turns into
training text with a loss mask.

A record's schema fingerprint is a hash of its nested field paths, of those that
any mapping knows.  It selects a declared mapping, so a new layout is added by
giving an example of it and the SQL expression that reads its turns; records of
unknown layouts are marked and can be counted."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from json import loads

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """``examples``: JSON records that have this layout, one for each variant of
    its field paths.  ``turns``: SQL over the variant ``record`` that gives an
    array of structs ``role, text``."""

    name: str
    examples: tuple[str, ...]
    turns: str


def _fields(*pairs: tuple[str, str]) -> str:
    """Turns read from single fields; a role or field in single quotes is literal."""
    return "array(%s)" % ", ".join(f"named_struct('role', '{role}', 'text', variant_get(record, '$.{field}', 'string'))" for role, field in pairs)


def _list(path: str, role: str, text: str) -> str:
    return (
        f"transform(variant_get(record, '$.{path}', 'array<struct<{role}: string, {text}: string>>'), "
        f"x -> named_struct('role', x.{role}, 'text', x.{text}))"
    )


#: Names that some layouts have for the usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _usual_roles(turns: str) -> str:
    names = " ".join(f"when '{name}' then '{role}'" for name, role in ROLE_NAMES.items())
    return f"transform({turns}, x -> named_struct('role', case x.role {names} else x.role end, 'text', x.text))"


def _instructed(answer: str, system: bool = False) -> str:
    """An instruction, followed by its input after an empty line if it has one."""
    read = "variant_get(record, '$.{}', 'string')".format
    asked = f"concat_ws('\n\n', {read('instruction')}, nullif({read('input')}, ''))"
    turns = f"array(named_struct('role', 'user', 'text', {asked}), named_struct('role', 'assistant', 'text', {read(answer)}))"
    return f"concat({_fields(('system', 'system'))}, {turns})" if system else turns


LAYOUTS = (
    Layout(
        "messages",
        ('{"messages": [{"role": "", "content": ""}]}', '{"messages": []}', '{"prompt": "", "messages": [{"role": "", "content": ""}]}'),
        _list("messages", "role", "content"),
    ),
    Layout("exchanges", ('{"dialog": {"exchanges": [{"from": "", "value": ""}]}}', '{"dialog": {"exchanges": []}}'), _list("dialog.exchanges", "from", "value")),
    Layout("conversations", ('{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'), _usual_roles(_list("conversations", "from", "value"))),
    Layout("prompt", ('{"prompt": "", "completion": ""}',), _fields(("user", "prompt"), ("assistant", "completion"))),
    Layout("response", ('{"prompt": "", "response": ""}',), _fields(("user", "prompt"), ("assistant", "response"))),
    Layout("question", ('{"question": "", "answer": ""}',), _fields(("user", "question"), ("assistant", "answer"))),
    Layout(
        "instruction",
        ('{"system": "", "instruction": "", "output": ""}', '{"system": "", "instruction": "", "input": "", "output": ""}'),
        _instructed("output", system=True),
    ),
    Layout("task", ('{"instruction": "", "output": ""}', '{"instruction": "", "input": "", "output": ""}'), _instructed("output")),
    Layout("task response", ('{"instruction": "", "response": ""}', '{"instruction": "", "input": "", "response": ""}'), _instructed("response")),
)


def field_paths(value: object, at: str = "$") -> Iterator[str]:
    """Paths of all fields nested in a JSON value; of a list, those of its first item."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield f"{at}.{name}"
            yield from field_paths(inner, f"{at}.{name}")
    elif isinstance(value, list) and value:
        yield from field_paths(value[0], f"{at}[0]")


def schema_fingerprint(record: Column, paths: list[str]) -> Column:
    """Hash of those of the nested field ``paths`` that a variant has.  Other
    fields, such as an id, do not count, nor do types and the order of fields."""
    present = [F.when(F.try_variant_get(record, path, "variant").isNotNull(), F.lit(path)) for path in paths]
    return F.xxhash64(F.concat_ws(",", *present))


def canonical_turns(chats: DataFrame, json: str, into: str = "chat", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add struct ``into`` of ``layout``, the name of the mapping, and ``turns``,
    an array of ``role, text``, read from the JSON text column ``json``.  It is
    null for text that is no JSON or has an unknown layout (see
    :func:`layout_counts`); null roles and texts stay null.  A column named as
    ``into`` is replaced."""
    kept = [c for c in chats.columns if c != into]
    paths = sorted({path for layout in layouts for example in layout.examples for path in field_paths(loads(example))})
    parsed = chats.select(F.struct(*kept).alias("row"), F.try_parse_json(json).alias("record"))
    marked = parsed.withColumn("mark", schema_fingerprint(F.col("record"), paths))
    chosen = F.lit(None).cast("struct<layout: string, turns: array<struct<role: string, text: string>>>")
    for layout in layouts:
        known = [schema_fingerprint(F.parse_json(F.lit(example)), paths) for example in layout.examples]
        read = F.struct(F.lit(layout.name).alias("layout"), F.expr(layout.turns).alias("turns"))
        chosen = F.when(F.col("mark").isin(known), read).otherwise(chosen)
    return marked.select("row.*", chosen.alias(into))


def layout_counts(chats: DataFrame, chat: str = "chat") -> DataFrame:
    """Records per ``layout`` of :func:`canonical_turns`; those without a known
    one, which give no training text, are counted under null."""
    return chats.groupBy(F.col(f"{chat}.layout").alias("layout")).agg(F.count(F.lit(1)).alias("records"))


START, END = "<|turn|>", "<|end|>"
#: The beginnings of control strings of this and other common templates.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?SYS>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?SYS>|/?INST\])")


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into each that
    has some already, so that :func:`unescape` restores the text."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _as_said(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def render(turns: list[dict], trained_role: str) -> dict:
    parts, mask, at = [], [], 0
    for turn in turns:
        head = f"{START}{escape(_one_line(turn['role'] or ''))}\n"
        text = escape(turn["text"] or "")
        if turn["role"] == trained_role:
            mask.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return {"text": "".join(parts), "mask": mask}


_MASK = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_chat(turns: Column, trained_role: str = "assistant") -> Column:
    """Struct of ``text``, each turn as a start mark, its role, a line feed, its
    text and an end mark, and ``mask``, the spans (code points) of the trained
    role's texts.  Null texts and roles are empty; null turns, as of a record of
    unknown layout, give nulls."""

    @F.arrow_udf("text string, mask array<struct<start: bigint, end: bigint>>")
    def formatted(chats: pa.Array) -> pa.Array:
        made = [{"text": None, "mask": None} if chat is None else render(chat, trained_role) for chat in chats.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x["text"] for x in made], pa.string()), pa.array([x["mask"] for x in made], _MASK)], names=["text", "mask"])

    return formatted(turns)


def read_chat(text: Column, mask: Column) -> Column:
    """Struct of the ``turns`` and the ``trained`` texts read back from a
    formatted text and its mask, with control strings restored; a null text has neither."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, trained array<string>")
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        turns, trained = [], []
        for text, mask in zip(texts, masks):
            text = text.as_py() or ""
            pieces = [x.removesuffix(END).split("\n", 1) for x in text.split(START)[1:]]
            turns.append([{"role": _as_said(unescape(role)), "text": unescape(said)} for role, said in pieces])
            trained.append([unescape(text[x["start"] : x["end"]]) for x in mask.as_py() or []])
        return pa.StructArray.from_arrays(
            [pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(trained, pa.list_(pa.string()))],
            names=["turns", "trained"],
        )

    return read(text, mask)
