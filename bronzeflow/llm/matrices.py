"""Token ids of whole documents as rows of fixed width, ready to be read as a matrix.

Each task packs its own documents by best-fit decreasing, some millions of tokens at a
time, so nothing is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bronzeflow.llm.batches import slices
from bronzeflow.llm.tokens import encoder, vocabulary_path
from bronzeflow.session import ship_package

WIDTH = 2048
END = 49407
# Tokens that a task gathers before it packs them.
GATHERED = 4_000_000
SCHEMA = (
    "sequence_id long, ids binary, n_tokens int, cumulative_lengths array<int>,"
    " position_resets array<int>, doc_ids array<long>, doc_starts array<long>"
)


class Capacities:
    """Open bins by the room they have left, in a segment tree that finds the tightest fit."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, bin_: int) -> None:
        self.bins[room].append(bin_)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove a bin with the least room that holds ``size``; its room and number."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], width: int = WIDTH) -> list[list[int]]:
    """Bins of at most ``width``, each a list of places in ``sizes``."""
    rooms, bins = Capacities(width), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, bin_ = rooms.take(sizes[i]) or (width, len(bins))
        if bin_ == len(bins):
            bins.append([])
        bins[bin_].append(i)
        rooms.add(room - sizes[i], bin_)
    return bins


def token_matrix(docs: DataFrame, vocabulary: str | None = None, width: int = WIDTH) -> DataFrame:
    """Pack each row of ``docs`` (doc_id, text) into rows of ``width`` token ids.

    ``ids`` holds little-endian unsigned 16-bit ids, filled up with the end token; the rows of
    a column form a matrix. ``cumulative_lengths`` starts with 0 and gives where each piece
    ends; positions start again at ``position_resets``. ``doc_ids`` and ``doc_starts`` tell
    which tokens of which document a piece holds, so documents can be put together again.
    Each document ends with the end token; null and empty texts have just that. Repeated rows
    and null ids are packed like any others; other columns are not read.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary or vocabulary_path()
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def packed(pieces: list[tuple], first: int) -> pa.RecordBatch:
        rows = []
        for n, bin_ in enumerate(best_fit_decreasing([len(ids) for _, _, ids in pieces], width)):
            own = [pieces[i] for i in bin_]
            ends = np.cumsum([len(ids) for _, _, ids in own]).tolist()
            row = np.full(width, END, "<u2")
            row[: ends[-1]] = np.concatenate([ids for _, _, ids in own])
            rows.append((first + n, row.tobytes(), ends[-1], [0, *ends], [0, *ends[:-1]], [d for d, _, _ in own], [s for _, s, _ in own]))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(vocabulary).encode, TaskContext.get().partitionId() << 33
        pieces, gathered = [], 0
        for part in slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = np.append(encode(text), np.uint32(END)).astype("<u2")
                pieces += [(doc_id, start, ids[start : start + width]) for start in range(0, len(ids), width)]
                gathered += len(ids)
                if gathered >= GATHERED:
                    yield (batch := packed(pieces, sequence))
                    sequence += batch.num_rows
                    pieces, gathered = [], 0
        if pieces:
            yield packed(pieces, sequence)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
