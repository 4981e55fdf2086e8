"""Pack documents into as few training sequences as possible, by bin completion.

Sequences are planned on the number of pieces of each length, of which there are no more
than a sequence has tokens, so the plan's size does not depend on the number of documents.
Around the longest piece left, branch and bound looks for the filling that wastes least,
starting from the best fit; the filling is then repeated as often as the pieces allow.
"""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeflow.llm.batches import map_slices
from bronzeflow.llm.tables import written
from bronzeflow.llm.tokens import encoder, vocabulary_path

CAPACITY = 2048
END = 0
# Fillings that the search tries around one piece before it takes the best so far.
TRIES = 2000
Filling = list[tuple[int, int]]  # length, number of pieces of it


def complete(room: int, left: np.ndarray, tries: int = TRIES) -> Filling:
    """The pieces that fill ``room`` with least waste; ``left[n]`` pieces have length n.

    Longer pieces are tried first and as many as fit, so the first filling is the best fit;
    then one less of the last length, and so on down to none.
    A branch ends when even all shorter pieces could not fill more than the best filling.
    """
    sizes = np.arange(len(left))
    below = np.maximum.accumulate(np.where(left > 0, sizes, 0)).tolist()
    total = np.cumsum(sizes * left).tolist()
    best: Filling = []
    waste, tried = room, 0
    # Space, longest length allowed, pieces chosen, and how many of the longest that fits to take next.
    stack: list[tuple[int, int, Filling, int | None]] = [(room, room, [], None)]
    while stack and waste and tried < tries:
        space, longest, chosen, n = stack.pop()
        if space < waste:
            best, waste = chosen, space
        size = below[min(space, longest)]
        if not size or space - total[size] >= waste:
            continue
        if n is None:
            tried += 1
            n = min(int(left[size]), space // size)
        if n and space - (n - 1) * size - total[size - 1] < waste:
            stack.append((space, longest, chosen, n - 1))
        stack.append((space - n * size, size - 1, [*chosen, (size, n)] if n else chosen, None))
    return best


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Filling]]:
    """Fillings and how many sequences get each, for ``counts`` pieces by length.

    The tightest filling now can leave worse ones for later, so unless the plan needs no more
    sequences than the tokens fill, shorter searches down to the plain best fit are tried too,
    and the plan with the fewest sequences is taken.
    """
    needed = -(-sum(size * n for size, n in counts.items()) // capacity)
    best: list[tuple[int, Filling]] | None = None
    for tries in (TRIES, 100, 30, 10, 5, 3, 2, 1):
        plan = _plan(counts, capacity, tries)
        if best is None or _sequences(plan) < _sequences(best):
            best = plan
        if _sequences(best) == needed:
            break
    return best


def _sequences(plan: list[tuple[int, Filling]]) -> int:
    return sum(times for times, _ in plan)


def _plan(counts: dict[int, int], capacity: int, tries: int) -> list[tuple[int, Filling]]:
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []
    for size in range(capacity, 0, -1):
        while left[size]:
            left[size] -= 1
            filling = complete(capacity - size, left, tries)
            left[size] += 1
            pieces = defaultdict(int, {size: 1})
            for length, n in filling:
                pieces[length] += n
            times = min(int(left[length]) // n for length, n in pieces.items())
            for length, n in pieces.items():
                left[length] -= times * n
            plan.append((times, sorted(pieces.items(), reverse=True)))
    return plan


class Places:
    """Finds the sequence and offset of the r-th piece of a length."""

    def __init__(self, plan: list[tuple[int, Filling]]):
        used: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for times, pieces in plan:
            offset = 0
            for size, n in pieces:
                rows.append((size, used[size], sequence, n, offset))
                used[size] += times * n
                offset += size * n
            sequence += times
        self.size, self.rank, self.sequence, self.each, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.key = self.size << 44 | self.rank

    def of(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, size << 44 | rank, "right") - 1
        turn, place = np.divmod(rank - self.rank[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + place * size


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of each document, numbered by length within each task."""

    def make():
        encode, seen, task = encoder(vocabulary).encode, defaultdict(int), TaskContext.get().partitionId()

        def work(part):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = np.append(encode(text), np.uint32(END)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), crc32(own.tobytes()), task, seen[len(own)]))
                    seen[len(own)] += 1
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"), zip(*rows, strict=True), strict=True))

        return work

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), schema, make)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Per piece of each row of ``docs`` (doc_id, text) its sequence and place there.

    A document's tokens end with id 0, so null and empty texts are one token long. Only
    documents longer than a sequence are cut. Repeated rows and null ids are packed like any
    others; other columns are not read.
    """
    pieces = written(cut_into_pieces(docs, vocabulary or vocabulary_path(), capacity), "pieces")
    counts = written(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    by_length = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length at most
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(dict(map(tuple, by_length)), capacity)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def make():
        def work(part):
            column = lambda name: part.column(name).to_numpy(zero_copy_only=False)
            sequence, offset = places.value.of(column("length"), column("before") + column("nth"))
            same = ("doc_id", "piece", "start", "length", "ids_crc32")
            return {name: part.column(name) for name in same} | {"sequence_id": sequence, "offset": offset}

        return work

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_slices(pieces.join(before, ["length", "task"]), schema, make)
