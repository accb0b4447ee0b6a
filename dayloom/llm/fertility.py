"""Quality of documents by what tokenisers make of them.

Public vocabularies are measured on each text: characters per token, the share
of tokens that are a lone byte of a character the vocabulary cannot write, and
the evenness of the token distribution (entropy over its maximum).  Text that a
language's other documents do not resemble in these figures, such as encoded
data, broken encodings or endless repeats, lies far outside that language's
band and is rejected.  A few plain word and repetition counts come along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm import tokens
from dayloom.llm.words import hash_lines, hash_words, text_blocks, windows
from dayloom.workspace import checkpoint_dir

VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
#: Languages whose bands are sent to every task.
BROADCAST_LANGUAGES = 100_000
REPEAT_WORDS = 8

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_WORD_CHARACTER = np.ones(256, np.int64)
_WORD_CHARACTER[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = 0  # white space; later bytes of a character


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _seen_in_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether it equals an earlier one of its text, and whether
    it equals any other one."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, any_other = np.empty(len(hashes), bool), np.empty(len(hashes), bool)
    earlier[order], any_other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, any_other


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    words, first = hash_words(data, offsets)
    runs, runs_first = windows(words, first, REPEAT_WORDS)
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(runs):
        _, again = _seen_in_text(runs, runs_first)
        at = (np.arange(len(runs)) + np.repeat(first[:-1] - runs_first[:-1], np.diff(runs_first)))[again]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + REPEAT_WORDS, -1)
    lines, lines_first = hash_lines(data, offsets)
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(_WORD_CHARACTER[data], offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": _per_text(_seen_in_text(lines, lines_first)[0], lines_first),
        "n_repeat_words": _per_text(np.cumsum(repeated)[:-1] > 0, first),
    }


def _token_figures(ids: np.ndarray, characters: int, lone_byte: np.ndarray) -> tuple[float, float, float]:
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    evenness = -(counts * np.log(counts)).sum() / np.log(len(ids)) if len(ids) > 1 else 1.0
    return characters / len(ids), lone_byte[ids].mean(), evenness


#: Each figure with the least distance from median to quartile that its bands
#: assume: for characters per token a share of the median, for the others, which
#: lie between 0 and 1, a difference.
LEAST_SPREAD = {"chars_per_token": 0.015, "byte_share": 0.01, "evenness": 0.03}
FIGURES = tuple(LEAST_SPREAD)
#: The least distance doubles in a group of so many documents, and grows as it shrinks.
FEW_DOCUMENTS = 20
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_figures(text: Column, vocabularies: list[bytes]) -> Column:
    """Struct of word and repetition counts and, for the k-th vocabulary,
    ``chars_per_token_k``, ``byte_share_k`` and ``evenness_k``.  A null or
    empty text has counts of 0 and null figures."""
    figures = [f"{name}_{k}" for k in range(len(vocabularies)) for name in FIGURES]

    @F.arrow_udf(", ".join([f"{x} long" for x in _COUNTS] + [f"{x} double" for x in figures]))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = []
        for ranks in vocabularies:
            table = tokens.token_bytes(ranks)
            lone_byte = np.zeros(max(table.values()) + 1)
            lone_byte[[rank for token, rank in table.items() if len(token) == 1 and token[0] >= 0x80]] = 1
            encoders.append((tokens.encoder(ranks), lone_byte))
        for texts in batches:
            yield figures_of(texts, encoders)

    def figures_of(texts: pa.Array, encoders: list) -> pa.Array:
        blocks = [_counts(*block) for block in text_blocks(texts)]
        columns = [pa.array(np.concatenate([b[name] for b in blocks]) if blocks else [], pa.int64()) for name in _COUNTS]
        rows = []
        for text in (x.as_py() for x in texts):
            row: list[float | None] = []
            for encode, lone_byte in encoders:
                row += _token_figures(np.frombuffer(encode(text), np.uint32), len(text), lone_byte) if text else [None] * 3
            rows.append(row)
        columns += [pa.array([row[k] for row in rows], pa.float64()) for k in range(len(figures))]
        return pa.StructArray.from_arrays(columns, names=[*_COUNTS, *figures])

    # Else a filter on the figures would be computed by measuring once more.
    return measured.asNondeterministic()(text)


def fit_bands(measured: DataFrame, group: str, figures: str = "figures", width: float = 6.0) -> DataFrame:
    """Per group (a language or script; null is one) an array of ``low, high``
    for each figure: the median less or plus ``width`` times the distance from
    the median to the quartile on that side.  That distance counts as at least
    the figure's ``LEAST_SPREAD``, and more in groups of few documents, so that few
    or uniform documents reject nothing ordinary.  Built from all rows, by mergeable summaries."""
    names = [f.name for f in measured.schema[figures].dataType if f.name.rsplit("_", 1)[0] in FIGURES]
    quartiles = [F.percentile_approx(f"{figures}.{n}", [0.25, 0.5, 0.75], 10000).alias(n) for n in names]
    few = 1 + FEW_DOCUMENTS / F.col("n")
    bands = []
    for name in names:
        q, kind = F.col(name), name.rsplit("_", 1)[0]
        least = few * LEAST_SPREAD[kind] * (q[1] if kind == "chars_per_token" else 1)
        low, high = (width * F.greatest(F.abs(q[k] - q[1]), least) for k in (0, 2))
        bands.append(F.struct((q[1] - low).alias("low"), (q[1] + high).alias("high")))
    return measured.groupBy(F.col(group).alias("band_of")).agg(F.count(F.lit(1)).alias("n"), *quartiles).select("band_of", F.array(*bands).alias("bands"))


def within_bands(measured: DataFrame, bands: DataFrame, group: str, figures: str = "figures", into: str = "kept") -> DataFrame:
    """Add whether every figure lies in its group's band; a text without
    figures does not.  A column named as ``into`` is replaced."""
    names = [f.name for f in measured.schema[figures].dataType if f.name.rsplit("_", 1)[0] in FIGURES]
    inside = F.lit(True)
    for k, name in enumerate(names):
        band = F.col("band.bands")[k]
        inside &= F.coalesce(F.col(f"row.{figures}.{name}").between(band["low"], band["high"]), F.lit(False))
    checkpoint_dir(bands.sparkSession)
    bands = bands.select(F.struct("*").alias("band")).checkpoint()
    small = F.broadcast(bands) if bands.count() <= BROADCAST_LANGUAGES else bands
    judged = measured.select(F.struct("*").alias("row")).join(small, F.col(f"row.{group}").eqNullSafe(F.col("band.band_of")))
    return judged.select(*[f"row.{c}" for c in measured.columns if c != into], inside.alias(into))


def plainly_bad(figures: str = "figures") -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated passages."""
    words, repeats = F.col(f"{figures}.n_words"), F.col(f"{figures}.n_repeat_words")
    return (words < 20) | (100 * repeats > 30 * words)
