"""Secrets in text: one pass of an Aho-Corasick automaton finds keywords, and
each rule's pattern is tried only where one of its keywords stands.  Tokens that
embed a checksum count only if it is right."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from hashlib import sha256
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "wallet")

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _crc_ends(token: str) -> bool:
    """The last six characters are the CRC-32 of those before, after the prefix."""
    body, check = token.split("_", 1)[1][:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _hash_ends(key: str) -> bool:
    """Base58 with the first four bytes of a double SHA-256 at its end."""
    value = 0
    for c in key:
        value = value * 58 + _BASE58.index(c)
    data = value.to_bytes(82, "big")
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: Keywords in lower case, the pattern that must match from there on, and what
#: the match must also fulfil.
_RULES = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    # Any four digits can start a hexadecimal key.
    "hex": (tuple(map("".join, product("0123456789abcdef", repeat=4))), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: _crc_ends(m[0])),
    "npm": (("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: _crc_ends(m[0])),
    "wallet": (("xprv",), re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"), lambda m: _hash_ends(m[0])),
}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (keywords, _, _) in _RULES.items():
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword) - 1))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start, then in the order of
    ``KINDS``.  Within a kind, matches are leftmost and do not overlap."""
    # Lower case keeps every position: only this one letter would become two.
    folded = text.replace("İ", "i").lower()
    ends, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, back) in _automaton().iter(folded):
        start = last - back
        if start >= ends[kind] and (match := _RULES[kind][1].match(text, start)):
            ends[kind] = match.end()
            if _RULES[kind][2](match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: Column) -> Column:
    """Array of ``kind, start, end`` for each secret in a text; empty for a null text."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t.as_py() or "")] for t in texts], SPANS)

    return spans(text)
