"""Choosing training texts that resemble a target, by importance resampling
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Texts are described by hashed runs of one and two words.  A bucket's gain is how
much likelier the target is to use it than the texts at hand; a text's weight is
its mean gain, and seeded noise turns the highest sums into a random draw in
proportion to the weights.

The buckets come from an Aho-Corasick automaton over the distinct words of a
block of texts, each between two delimiters, so that only whole words match.  A
match gives the word's CRC-32 and its length.  The CRC of two words with a blank
between follows from these alone, so no pair of words is ever spelled out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.words import text_blocks
from dayloom.workspace import checkpoint_dir

BUCKETS = 10_000

# ASCII bytes other than letters and digits part words; A-Z are read as a-z.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _shift(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit numbers, given by its values for each byte."""
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _shift_tables(powers: int = 31) -> list[np.ndarray]:
    """Maps from a CRC to its part in the CRC of a text with 1, 2, 4, ... bytes more."""
    single = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    # The CRC of one byte, without the conditioning of start and end.
    table = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = [(single >> 8) ^ table[single & 255]]
    for _ in range(powers - 1):
        tables.append(_shift(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()
_BLANK = np.uint32(zlib.crc32(b" "))


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two words and a blank between them, from the CRCs of both and
    the byte ``length`` of the right one."""
    crc = _shift(_SHIFTS[0], left) ^ _BLANK
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> power & 1)
        crc[longer] = _shift(_SHIFTS[power], crc[longer])
    return crc ^ right


def _word_payloads(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Per text, for each of its words in order, CRC-32 and byte length in one number."""
    words = set().union(*(t.split() for t in texts))
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << 32 | len(word))
    if words:
        automaton.make_automaton()
    for text in texts:
        found = automaton.iter(text.decode("latin-1")) if words else ()
        yield np.fromiter((payload for _, payload in found), np.uint64)


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: each text's number of words, and the buckets of all
    single words followed by those of all pairs with the text they belong to."""
    for data, offsets in text_blocks(texts):
        raw = data.tobytes().translate(_LETTERS)
        payloads = list(_word_payloads([b" " + raw[a:b] + b" " for a, b in zip(offsets[:-1], offsets[1:])]))
        n_words = np.array([len(p) for p in payloads], np.int64)
        payload = np.concatenate(payloads)
        crc, length, owner = (payload >> np.uint64(32)).astype(np.uint32), (payload & np.uint64(0xFFFFFFFF)).astype(np.int64), np.repeat(np.arange(len(n_words)), n_words)
        first = np.flatnonzero(owner[1:] == owner[:-1])
        pairs = joined_crc(crc[first], crc[first + 1], length[first + 1])
        yield n_words, np.concatenate([owner, owner[first]]), np.concatenate([crc, pairs]) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts.  Tasks add up their own texts,
    so the driver gets one number per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _features(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select(F.col(text)).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that
    in the source, rounded down.  Every bucket counts once more than seen."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the mean gain rounded
    down; all are 0 for a text without words."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        parts = [[np.empty(0, np.int64)] * 3]
        for n_words, owner, found in _features(texts, len(gains)):
            n = np.bincount(owner, minlength=len(n_words))
            total = np.zeros(len(n_words), np.int64)
            np.add.at(total, owner, gains[found])
            parts.append([n_words, n, total // np.maximum(n, 1)])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)], names=["n_words", "n_features", "weight"])

    return weighed(text)


def seeded_score(seed: int, key: str, weight: Column) -> Column:
    """The weight plus Gumbel noise, in thousandths, that only seed and key decide.
    All null keys share one noise."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (weight + F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))).cast("long")


def rank_best(rows: DataFrame, key: str, percent: int, eligible: str = "eligible") -> DataFrame:
    """Add ``rank`` to rows with ``score``: 1, 2, 3, ... for the ``percent`` of
    the ``eligible`` ones (rounded down) with the highest scores, smaller keys
    first among equals and null keys last; null for all others.

    Scores are whole thousandths within a narrow range, so their counts are a
    small table, which says how many rows lie above each.  Only rows of equal
    score are sorted together."""
    chosen = F.col(eligible)
    counts = rows.where(chosen).groupBy("score").count()
    above = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    places = counts.select(F.col("score").alias("of"), above.alias("above"), F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("draws"))
    drawn = places.where("above < draws")
    within = F.row_number().over(Window.partitionBy("score", eligible).orderBy(F.col(key).asc_nulls_last()))
    rank = F.col("above") + within
    placed = rows.join(F.broadcast(drawn), chosen & (F.col("score") == F.col("of")), "left").withColumn("rank", F.when(F.col("above").isNotNull(), rank))
    return placed.withColumn("rank", F.when(F.col("rank") <= F.col("draws"), F.col("rank"))).drop("of", "above", "draws")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: the key, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null unless the row is drawn.  Of the rows with at least
    ``least_words`` words, ``percent`` in a hundred are drawn.

    Null and empty texts have no features and weight 0.  Repeated rows are drawn
    one by one.  Other columns are not read."""
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = docs.select(F.col(key), text_weight(F.col(text), gains).alias("w")).select(key, "w.*")
    rows = weighed.select(key, "n_features", "weight", seeded_score(seed, key, F.col("weight")).alias("score"), (F.col("n_words") >= least_words).alias("eligible"))
    return rank_best(rows.checkpoint(), key, percent).select(key, "n_features", "weight", "score", F.col("rank").cast("long"))
