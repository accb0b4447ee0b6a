"""Hashes of the words and lines of many texts at once, from Arrow memory.

A word is a run of bytes outside the ASCII white space 0x20 and 0x09-0x0D.
Each word gets a 64-bit polynomial hash, computed for a whole batch with a few
numpy passes over the bytes and no Python object per word.  The hashes depend
only on the word, so they can be compared across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts are handled in runs of about this many bytes, to bound memory.
BLOCK_BYTES = 1 << 18
#: Rows sent to a Python worker at a time, in bytes.
BATCH_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FACTOR_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def send_small_batches(spark: SparkSession) -> None:
    """Let this session send Python workers about ``BATCH_BYTES`` of rows at a
    time.  By default it is 64 MB of texts, of which the executor and each of
    its workers hold several copies."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_WORD_VALUES = np.where(_SPACE, np.uint64(0), _BYTE_VALUES)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_WORD_VALUES = _WORD_VALUES[_LOWER]


def _powers(n: int, factor: np.uint64) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWERS = {"up": _powers(2 * BLOCK_BYTES, _FACTOR), "down": _powers(2 * BLOCK_BYTES, _FACTOR_INVERSE)}


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse; longer tables are made only
    for a single word or line above the block size."""
    if n <= 2 * BLOCK_BYTES:
        return _POWERS["up"][:n], _POWERS["down"][:n]
    return _powers(n, _FACTOR), _powers(n, _FACTOR_INVERSE)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bytes, offsets)`` of runs of consecutive texts; a null text is empty.
    ``offsets`` has one entry more than the run has texts.  A text longer than
    the block size comes alone and whole."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[byte]`` over each segment; a segment ends
    where the next one starts, the last at the end of the data."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
        begin, end = int(starts[first]), int(starts[last]) if last < len(starts) else len(data)
        up, down = _grown(end - begin)
        at = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(values[data[begin:end]] * up, at) * down[at]
        first = last
    return mix(hashes)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one entry
    more than there are texts).  ``lower`` reads A-Z as a-z."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    after_gap = np.empty(len(data), bool)
    after_gap[0] = True
    after_gap[1:] = space[:-1]
    after_gap[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(after_gap & ~space)
    hashes = _segment_hashes(data, starts, _LOWER_WORD_VALUES if lower else _WORD_VALUES)
    return hashes, np.searchsorted(starts, offsets)


def hash_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every line that holds a word, split at line feeds and compared
    exactly, and the index of each text's first such line."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    worded = np.add.reduceat((~_SPACE[data]).view(np.uint8), starts, dtype=np.int64) > 0
    values = _BYTE_VALUES.copy()
    values[0x0A] = 0  # the line feed that ends a line is not part of it
    hashes = _segment_hashes(data, starts, values)
    return hashes[worded], np.searchsorted(starts[worded], offsets)


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of each
    text's first run.  Texts with fewer words have none."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    runs_first = np.concatenate([[0], np.cumsum(count)])
    if not runs_first[-1]:
        return np.empty(0, np.uint64), runs_first
    n = len(words) - size + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = hashes * _FACTOR + words[k : k + n]
    at = np.arange(runs_first[-1]) + np.repeat(first[:-1] - runs_first[:-1], count)
    return mix(hashes[at]), runs_first


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, repeats included, and the index of
    each text's first.  A text with fewer words has its whole word sequence as
    one shingle; a text without words has none."""
    words, first = hash_words(data, offsets, lower)
    runs, runs_first = windows(words, first, size)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    if len(short):
        wholes, lengths = np.zeros(len(short), np.uint64), np.diff(first)[short]
        for k in range(size - 1):
            has = lengths > k
            wholes[has] = wholes[has] * _FACTOR + words[first[short[has]] + k]
        wholes = mix(wholes + lengths.astype(np.uint64))
        runs = np.insert(runs, runs_first[short], wholes)
        extra = np.zeros(len(runs_first), np.int64)
        extra[short + 1] = 1
        runs_first = runs_first + np.cumsum(extra)
    return runs, runs_first
