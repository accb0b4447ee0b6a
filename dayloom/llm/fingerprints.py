"""Fixed-size document fingerprints by one-permutation MinHash.

Each shingle is hashed once; the hash's high part picks one of the bins, and
each bin keeps its smallest value.  Bins left empty borrow from a bin chosen by
a hash of the bin and the attempt (Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing", 2017).  Of every bin only the lowest bits are
stored, and the estimated likeness is corrected for their chance agreement.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.llm.words import mix, shingles, text_blocks

BINS = 256
BITS = 4


def _densified(values: np.ndarray) -> np.ndarray:
    """Fill the empty bins of rows that have a full one; ``values`` is changed."""
    empty = np.uint64(2**64 - 1)
    rows, bins = np.nonzero((values == empty) & (values != empty).any(1)[:, None])
    source = values.copy()
    attempt = 1
    while len(rows):
        chosen = (mix((bins * 65537 + attempt).astype(np.uint64)) >> np.uint64(32)).astype(np.int64) % values.shape[1]
        taken = source[rows, chosen]
        values[rows, bins] = taken
        rows, bins = rows[taken == empty], bins[taken == empty]
        attempt += 1
    return values


def _fingerprints(texts: pa.Array, bins: int, bits: int, size: int) -> list[str]:
    made: list[str] = []
    for data, offsets in text_blocks(texts):
        hashes, first = shingles(data, offsets, size)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        values = np.full((len(first) - 1) * bins, 2**64 - 1, np.uint64)
        at = owner * bins + (hashes >> np.uint64(32)).astype(np.int64) % bins
        np.minimum.at(values, at, mix(hashes))
        # Hashed with the bin, so that a value borrowed by several counts anew in each.
        values = mix(_densified(values.reshape(-1, bins)) + np.arange(bins, dtype=np.uint64))
        low = ((values[:, :, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(low.reshape(len(low), -1), axis=1)
        made += ["" if a == b else row.tobytes().hex() for row, a, b in zip(packed, first[:-1], first[1:])]
    return made


def fingerprint(text: Column, bins: int = BINS, bits: int = BITS, shingle_words: int = 5) -> Column:
    """Fingerprint of a text's word shingles as ``bins * bits / 4`` hexadecimal
    digits; the empty string for a null text or one without words.  Equal texts
    have equal fingerprints.  ``bits`` is a multiple of 4 that is at most 64."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, bins, bits, shingle_words), pa.string())

    return fingerprints(text)


def likeness(a: Column, b: Column, bits: int = BITS) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints,
    from 0 to 1.  Two empty fingerprints are alike; an empty and another are not."""
    digits = bits // 4

    @F.arrow_udf("double")
    def estimated(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.empty(len(a))
        for row, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist())):
            if not x or not y:
                out[row] = x == y
                continue
            same = np.frombuffer(x.encode(), np.uint8).reshape(-1, digits) == np.frombuffer(y.encode(), np.uint8).reshape(-1, digits)
            chance = 2.0**-bits
            out[row] = max(0.0, (same.all(1).mean() - chance) / (1 - chance))
        return pa.array(out)

    return estimated(a, b)
