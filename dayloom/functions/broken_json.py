"""What is left of a page whose JSON breaks off or holds something else than records."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*")


def _not_json(name: str):
    raise ValueError(f"{name} is no JSON value")


# Numbers stay text: only where a value ends matters here.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_not_json)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _after_item(text: str, at: int, end: str) -> tuple[int, bool]:
    """Where the next item starts, or what follows a list or object that ends here."""
    at = _skip(text, at)
    if text[at] not in (",", end):
        raise ValueError("neither a comma nor an end")
    return _skip(text, at + 1), text[at] == end


def _read_object(text: str, at: int, records: list[str]) -> int:
    at = _skip(text, at + 1)
    ended = text[at] == "}"
    at += ended
    while not ended:
        if text[at] != '"':
            raise ValueError("no key")
        _, at = _DECODER.raw_decode(text, at)
        at = _skip(text, at)
        if text[at] != ":":
            raise ValueError("no value")
        start = _skip(text, at + 1)
        value, at = _DECODER.raw_decode(text, start)
        if isinstance(value, dict):
            records.append(text[start:at])
        at, ended = _after_item(text, at, "}")
    return at


def intact_records(text: str) -> list[str]:
    """The records, as JSON text, of a page up to its end or first syntax error.

    A page is an object, or an array whose objects are read in turn; a leading
    byte-order mark is skipped.  A record is a whole object that is the value of
    an entry; other entries are skipped.  What follows a whole page is not read."""
    text, records = text.removeprefix("﻿"), []
    try:
        at = _skip(text, 0)
        if text[at] == "{":
            _read_object(text, at, records)
        elif text[at] == "[":
            at = _skip(text, at + 1)
            ended = text[at] == "]"
            while not ended:
                at = _read_object(text, at, records) if text[at] == "{" else _DECODER.raw_decode(text, at)[1]
                at, ended = _after_item(text, at, "]")
    except (ValueError, IndexError, RecursionError):
        pass  # reading stops here
    return records


def intact_page(payload: Column) -> Column:
    """A page of the :func:`intact_records` of each payload, in their order;
    ``{}`` if there are none or the payload is null."""

    @F.arrow_udf("string")
    def mended(pages: pa.Array) -> pa.Array:
        return pa.array(["{%s}" % ",".join(f'"{k}":{record}' for k, record in enumerate(intact_records(page.as_py() or ""))) for page in pages], pa.string())

    return mended(payload)
