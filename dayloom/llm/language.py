"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table serves all languages: a slot has a bit per language, in 64-bit words
of 63 languages each.  The AND of an n-gram's three slots names all languages that contain it, false
positives aside.  A text's votes are counted per language and corrected by that
language's false-positive rate; the most votes decide.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm.words import BLOCK_BYTES, mix

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"
#: Languages per word of a slot; the sign bit stays free.
WORD_LANGUAGES = 63
#: More labels than this are taken for a mistake: each word adds 8 MB to the filters.
MOST_LANGUAGES = 32 * WORD_LANGUAGES


@lru_cache(1)
def _folded() -> np.ndarray:
    """Each code point's lower-case letter, or a space for what is no letter."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in points), np.uint32, sys.maxunicode + 1)


def _runs(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(letters, offsets, rows, guests)`` of runs of texts.  A text longer than
    a block is cut; each piece also has the start of the next one, so that n-grams
    across the cut are whole.  ``guests`` are the places of these letters, whose
    own n-grams belong to the next piece."""
    run, rows, size, guests = [], [], 0, []

    def made():
        points = np.frombuffer("".join(run).encode("utf-32-le"), np.uint32)
        return _folded()[points], np.concatenate([[0], np.cumsum([len(x) for x in run])]), np.array(rows), np.array(guests, np.int64)

    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), BLOCK_BYTES):
            run.append(text[start : start + BLOCK_BYTES + max(SIZES) - 1])
            rows.append(row)
            guests += range(size + BLOCK_BYTES, size + len(run[-1]))
            size += len(run[-1])
            if size >= BLOCK_BYTES:
                yield made()
                run, rows, size, guests = [], [], 0, []
    if run:
        yield made()


def _grams(letters: np.ndarray, offsets: np.ndarray, guests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the hash of the n-gram that starts at each place, and which
    of them lie within one text and begin at a letter or just before one."""
    letter = letters != 32
    hashes = np.zeros(len(letters), np.uint64)
    for n in range(1, max(SIZES) + 1):
        if n > len(letters):
            return
        hashes = hashes[: len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        if n in SIZES:
            within = letter[: len(hashes)].copy()
            if n > 1:
                within |= letter[1 : len(hashes) + 1]
                crossing = (offsets[1:-1, None] - np.arange(1, n)).ravel()
                within[crossing[(crossing >= 0) & (crossing < len(within))]] = False
            within[guests[guests < len(within)]] = False
            yield mix(hashes + np.uint64(n)), within


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` has a row of ``SLOTS`` words for each ``WORD_LANGUAGES`` languages."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def votes(self, texts: Iterable[str | None], rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Corrected votes per text and language, and whether a text has a letter."""
        found, total = np.zeros((rows, len(self.languages))), np.zeros(rows)
        lettered = np.zeros(rows, bool)
        bits = [(k // WORD_LANGUAGES, np.int64(1 << k % WORD_LANGUAGES)) for k in range(len(self.languages))]
        for letters, offsets, owner, guests in _runs(texts):
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.minimum(offsets, len(x))])
            np.logical_or.at(lettered, owner, sums(letters != 32) > 0)
            for hashes, within in _grams(letters, offsets, guests):
                np.add.at(total, owner, sums(within))
                places = [(hashes >> np.uint64(k * SLOT_BITS)) & np.uint64(SLOTS - 1) for k in range(3)]
                masks = [np.where(within, slots[places[0]] & slots[places[1]] & slots[places[2]], 0) for slots in self.slots]
                for k, (word, bit) in enumerate(bits):
                    np.add.at(found[:, k], owner, sums((masks[word] & bit) != 0))
        rate = np.array([((self.slots[word] & bit) != 0).mean() ** 3 for word, bit in bits])
        return np.maximum((found - total[:, None] * rate) / np.maximum(1 - rate, 1e-9), 0), lettered


def _gram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in sorted(set(langs)):
            texts = batch.column(0).filter(pa.array(langs == lang)).to_pylist()
            for letters, offsets, _, guests in _runs(texts):
                for hashes, within in _grams(letters, offsets, guests):
                    grams, counts = np.unique(hashes[within], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))],
                        names=["lang", "gram", "n"],
                    )


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 4000, least_count: int = 3, least_share: float = 0.1, seed: int = 7) -> LanguageFilters:
    """Filters of the n-grams of each label of ``lang``.

    About ``rows_per_language`` rows per label are drawn; rows without text or
    label are left out.  A language contains an n-gram that it uses at least
    ``least_count`` times and at least ``least_share`` times as often as the
    language that uses it most.  The result has 8 MB for each 63 labels; more
    than ``MOST_LANGUAGES`` are an error."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} labels; is this a column of languages?")
    languages = tuple(sorted(counts))
    slots = np.zeros((-(-len(languages) // WORD_LANGUAGES), SLOTS), np.int64)
    if languages:
        drawn = rows.sampleBy("lang", {k: min(1.0, rows_per_language / n) for k, n in counts.items()}, seed)
        grams = drawn.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
        shares = grams.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
        most = F.max("share").over(Window.partitionBy("gram"))
        kept = shares.withColumn("most", most).where((F.col("n") >= least_count) & (F.col("share") >= least_share * F.col("most")))
        places = F.array(*[F.shiftrightunsigned("gram", k * SLOT_BITS).bitwiseAND(F.lit(SLOTS - 1)) for k in range(3)])
        numbered = kept.select(F.explode(places).alias("slot"), number.alias("number"))
        word, bit = F.floor(F.col("number") / WORD_LANGUAGES).alias("word"), F.expr(f"shiftleft(1L, int(number % {WORD_LANGUAGES}))")
        table = numbered.groupBy(word, "slot").agg(F.bit_or(bit).alias("mask")).toArrow()  # one row per word and slot at most
        slots[table["word"].to_numpy(), table["slot"].to_numpy()] = table["mask"].to_numpy()
    return LanguageFilters(languages, slots)


def identify_language(filters: LanguageFilters, text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the language's share of all corrected
    votes.  Null texts and texts without a letter are ``und`` with score 0, and
    so is every text if no language was learned.  A text in which no n-gram is
    known, or with a tie, goes to the first of its languages by name."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(filters)

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        filters = sent.value
        names = [*filters.languages, UNKNOWN]
        votes, lettered = filters.votes((x.as_py() for x in texts), len(texts))
        best = votes.argmax(1) if filters.languages else np.full(len(texts), -1)
        share = votes.max(1, initial=0) / np.maximum(votes.sum(1), 1e-9)
        best[~lettered] = -1
        return pa.StructArray.from_arrays(
            [pa.array([names[k] for k in best], pa.string()), pa.array(np.where(best < 0, 0.0, share))], names=["lang", "score"]
        )

    return identified(text)
