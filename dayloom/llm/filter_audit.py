"""What filters remove in every order they could be applied in.

Which of five filters a document fails is a mask of five bits.  For one order, a
document is removed by the first filter that it fails.  Each mask has one big
integer with a field for every step of all 120 orders, 1 where the document is
removed at that step.  The integers of a part's documents are added, so that its
600 counts are found at once; the fields are wide enough never to overflow.
All other figures follow from these counts: what a filter fails is what it
removes as the first one, and what only it fails is what it removes as the last.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.words import hash_words, text_blocks
from dayloom.operators.joins import join_per_key

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Bytes of a field: counts up to 2**64 - 1.
FIELD = 8

_MARKS = np.zeros(256, bool)
_MARKS[list(b"#$%&*|")] = True


def _packed(mask: int) -> int:
    """A field of 1 for each order, at the step that removes such a document."""
    fields = bytearray(FIELD * len(ORDERS) * len(FILTERS))
    for k, order in enumerate(ORDERS):
        step = next((s for s, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if step is not None:
            fields[FIELD * (k * len(FILTERS) + step)] = 1
    return int.from_bytes(fields, "little")


OUTCOMES = [_packed(mask) for mask in range(1 << len(FILTERS))]


def _unpacked(total: int) -> np.ndarray:
    """Counts by order and step."""
    return np.frombuffer(total.to_bytes(FIELD * len(ORDERS) * len(FILTERS), "little"), "<i8").reshape(len(ORDERS), -1)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails, from the lowest: ``A`` under 50
    words, ``B`` under 65 % distinct words, ``C`` over 5 % capitals A-Z among the
    characters, ``D`` any of ``#$%&*|``.  A null text is empty: it fails ``A``."""

    @F.arrow_udf("int")
    def failures(texts: pa.Array) -> pa.Array:
        masks = []
        for data, offsets in text_blocks(texts):
            words, first = hash_words(data, offsets)
            n = np.diff(first)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((words, owner))
            words, owner = words[order], owner[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
            distinct = np.bincount(owner[new], minlength=len(n))
            capitals, characters = _sums((data >= 65) & (data <= 90), offsets), _sums((data & 0xC0) != 0x80, offsets)
            failed = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * characters, _sums(_MARKS[data], offsets) > 0]
            masks.append(sum(f.astype(np.int32) << k for k, f in enumerate(failed)))
        return pa.array(np.concatenate(masks) if masks else [], pa.int32())

    return failures(text)


def failure_masks(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """``key, part, mask`` per row.  To :func:`text_failures` comes ``E``: a row of
    a smaller key has the same text.  A null key is larger than all others, and
    rows of equal key do not count as copies of each other."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.sha2(whole, 256).alias("same"), text_failures(whole).alias("mask")
    )
    first = rows.groupBy("same").agg(F.min("key").alias("least"))
    copy = F.coalesce(F.col("key") > F.col("least"), F.col("least").isNotNull())
    return join_per_key(rows, first, "same").select("key", "part", F.col("mask").bitwiseOR(F.when(copy, 1 << 4).otherwise(0)).alias("mask"))


AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part from its documents per mask and label."""
    totals = [sum(OUTCOMES[mask] * int(n) for mask, n in zip(rows["mask"], rows[column])) for column in ("n", "good", "toxic")]
    removed, good, toxic = map(_unpacked, totals)
    letters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    fails, alone, over_all = (np.zeros(len(FILTERS), np.int64) for _ in range(3))
    fails[letters[:, 0]], alone[letters[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(over_all, letters, removed)
    before = np.cumsum(removed, axis=1)
    figures = {
        "kept": rows["n"].sum() - before, "removed": removed, "redundant": fails[letters] - removed, "unique_fails": alone[letters],
        "good_lost": good, "toxic_lost": toxic, "shapley": over_all[letters],
    }
    steps = len(FILTERS)
    return pd.DataFrame(
        {"part": rows["part"].iloc[0], "filter_order": np.repeat(ORDERS, steps), "step": np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))}
        | {name: values.ravel() for name, values in figures.items()}
    )


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part of ``docs``, order of the filters and step, with what the
    step's filter does there: documents ``kept`` after it and ``removed`` by it,
    those it fails that were removed before (``redundant``) and those only it
    fails (``unique_fails``), the removed ones of good quality (``good_lost``) and
    toxic ones (``toxic_lost``), and ``shapley``, all it removes over all orders.

    ``labels`` has the key, ``quality`` and ``toxic``; 1 means yes, and of several
    labels of a document one is enough.  A null part is an empty string.  Every
    row counts, repeated ones too; no rows give no parts."""
    says = lambda name: F.max(F.coalesce((F.col(name) == 1).cast("int"), F.lit(0))).alias(name)
    labelled = labels.groupBy(F.col(key).alias("key")).agg(says("quality"), says("toxic"))
    rows = join_per_key(failure_masks(docs, key, text, part), labelled, "key", "left")
    # At most 32 rows a part are left, whatever its size.
    counted = rows.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("quality", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")
    )
    return counted.groupBy("part").applyInPandas(_audit_part, AUDIT)
