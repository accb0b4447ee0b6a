"""Packing of tokenised documents into training sequences of one length.

The cost of a piece of n tokens is estimated as n + n * n / (6 * hidden size):
a layer's matrix products grow with n, its attention with n squared.  Pieces go
in descending length to the sequence of lowest cost that has room, so sequences
of a batch take about equal time; a piece that fits nowhere is cut to fill the
roomiest one.  Every sequence is full except at most one per task.

Each task packs the documents that it reads, a bounded number of tokens at a
time.  Texts and ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dayloom.llm import tokens

#: Sequences that are filled together; tokens held at once are this many times the capacity.
OPEN_SEQUENCES = 512

PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balance(lengths: np.ndarray, sequences: int, capacity: int, hidden_size: int) -> list[tuple[int, int, int, int, int]]:
    """``(piece, start, length, sequence, offset)`` for pieces of the given
    lengths put into ``sequences`` sequences.  What no longer fits is left out."""
    room, cost, placed = np.full(sequences, capacity), np.zeros(sequences), []
    for piece in np.argsort(-lengths, kind="stable") if sequences else []:
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            to = int(np.argmin(np.where(fits, cost, np.inf)) if fits.any() else np.argmax(room))
            size = min(left, int(room[to]))
            if not size:
                return placed
            placed.append((int(piece), start, size, to, capacity - int(room[to])))
            room[to] -= size
            cost[to] += size + size * size / (6 * hidden_size)
            start, left = start + size, left - size
    return placed


def _packed(batches: Iterable[pa.RecordBatch], ranks: bytes, added: dict[str, int] | None, end_id: int, capacity: int, hidden_size: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encode, end = tokens.encoder(ranks, added), np.uint32(end_id).tobytes()
    next_sequence = TaskContext.get().partitionId() << 33
    held: list[tuple] = []  # (document key, start, ids, tokens of the document)
    held_tokens, rows = 0, []

    def place(last: bool) -> None:
        nonlocal held, held_tokens, next_sequence
        sequences = -(-held_tokens // capacity) if last else held_tokens // capacity
        taken = [0] * len(held)
        for piece, start, size, to, offset in balance(np.array([len(x[2]) // 4 for x in held]), sequences, capacity, hidden_size):
            key, before, ids, count = held[piece]
            rows.append((key, before + start, size, count, next_sequence + to, offset, ids[4 * start : 4 * (start + size)]))
            taken[piece] = start + size
        next_sequence += sequences
        held = [(key, before + n, ids[4 * n :], count) for (key, before, ids, count), n in zip(held, taken) if 4 * n < len(ids)]
        held_tokens = sum(len(x[2]) // 4 for x in held)

    def made() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            count = len(ids) // 4
            whole = count - count % capacity
            for start in range(0, whole, capacity):  # a long document fills sequences of its own
                rows.append((key, start, capacity, count, next_sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                next_sequence += 1
                if len(rows) >= OPEN_SEQUENCES:
                    yield made()
            if count > whole:
                held.append((key, whole, ids[4 * whole :], count))
                held_tokens += count - whole
            if held_tokens >= OPEN_SEQUENCES * capacity:
                place(last=False)
                yield made()
    place(last=True)
    yield made()


def pack_sequences(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", end_id: int = 1, capacity: int = 2048, hidden_size: int = 4096, added: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document: its key, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that
    sequence and the ``ids`` as packed little-endian 32-bit numbers.

    ``ranks`` holds a vocabulary's rank file; ``end_id`` closes each document.
    Strings that spell one of the ``added`` tokens become it; none do by default, so
    that a text cannot contain control tokens.  A
    null or empty text is that id alone.  Repeated rows are packed each; a null
    key stays null; other columns are not read.  An empty table gives no rows.
    Sequence numbers follow from how the input is split into tasks."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType, _parse_datatype_string

    schema = StructType([docs.schema[key], *_parse_datatype_string(PIECE_COLUMNS).fields])
    arrow = to_arrow_schema(schema)
    return docs.select(key, text).mapInArrow(lambda batches: _packed(batches, ranks, added, end_id, capacity, hidden_size, arrow), schema)
