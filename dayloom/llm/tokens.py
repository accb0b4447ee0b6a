"""Token ids of whole texts from a byte-pair vocabulary given as ranks.

Tokenizers split a text before every single space that a word follows, so a
text's ids are the ids of its space-separated parts, one after another.  Words
repeat, so each task keeps the ids of the parts it has met in a bounded cache
and runs the merge rules only for new ones.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: Splits a text into the pieces that merge rules never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that does not start a word: cutting there would change the pieces.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Parts whose ids a task keeps, the first it meets; some 25 MB.  Frequent words
#: are met early, and the rare ones that follow would only push them out.
CACHED_PARTS = 1 << 17


class _Ids(dict):
    """Ids by part of a text; parts beyond the bound are encoded each time."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(" " + part)
        if len(self) < CACHED_PARTS:
            self[part] = ids
        return ids


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the job is planned and shipped to the
    tasks, so that executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(4)
def token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=token_bytes(ranks), special_tokens={})


def read_added_tokens(path: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def encoder(ranks: bytes, added: dict[str, int] | None = None) -> Callable[[str], bytes]:
    """A function from a text to its ids, packed as little-endian unsigned
    32-bit numbers.  Where a text spells one of the ``added`` tokens, that is its
    id; without them, strings that look like special tokens are ordinary text.
    The cache goes with the function: make one per task and drop it."""
    encoding = _encoding(ranks)

    def whole(text: str) -> bytes:
        return array("I", encoding.encode_ordinary(text)).tobytes()

    after_space = _Ids(whole).__getitem__

    def encode(text: str) -> bytes:
        if _LOOSE_SPACE.search(text):
            return whole(text)
        first, *rest = text.split(" ")
        return whole(first) + b"".join(map(after_space, rest))

    if not added:
        return encode
    marks = re.compile("(%s)" % "|".join(map(re.escape, sorted(added, key=len, reverse=True))))
    ids = {mark: array("I", [k]).tobytes() for mark, k in added.items()}

    def encode_marked(text: str) -> bytes:
        return b"".join(ids[part] if k % 2 else encode(part) for k, part in enumerate(marks.split(text)))

    return encode_marked
