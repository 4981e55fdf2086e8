"""Short codes for vectors by product quantization, learned in exact integer arithmetic.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in a codebook of its position. Codebooks are the means that k-means finds over all
vectors. As everything is computed in integers, codes don't depend on how Spark splits the
table.

The nearest entry is found by slices. Along every dimension the entries' coordinates are
sorted, and each place in that order carries a mask of the entries before it. The distance
to any one entry bounds the search: along every dimension only entries within that radius
can be nearer, and two of the masks give them at once. The masks of all dimensions, ANDed,
leave few entries to compare in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.tables import written
from bronzeflow.session import ship_package

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Larger components would give squared distances that a long can't hold.
LARGEST = 1 << 15


class Slices:
    """Finds the nearest of at most 64 entries, given as rows of integers."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError("a mask holds at most 64 entries")
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.before = np.concatenate([none, np.bitwise_or.accumulate(bits, 0)])
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))

    def candidates(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per row a mask of the entries that lie within ``radius`` along every dimension."""
        masks = np.full(len(rows), np.iinfo(np.uint64).max, np.uint64)
        for d in range(rows.shape[1]):
            low = np.searchsorted(self.sorted[:, d], rows[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], rows[:, d] + radius, "right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the nearest entry, the first of equally near ones, and its squared distance."""
        at = np.searchsorted(self.sorted[:, self.widest], rows[:, self.widest])
        near = self.order[np.minimum(at, len(self.entries) - 1), self.widest]
        bound = ((rows - self.entries[near]) ** 2).sum(1)
        masks = self.candidates(rows, np.sqrt(bound).astype(np.int64) + 1)
        best, least = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            found = np.flatnonzero(masks >> np.uint64(i) & np.uint64(1))
            far = ((rows[found] - entry) ** 2).sum(1)
            nearer = far < least[found]
            best[found[nearer]], least[found[nearer]] = i, far[nearer]
        return best, least


def integer_vectors(embeddings: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """``embeddings`` (vec_id, embedding, label) with components as integers, as (vec_id, label, v).

    Dropped are null vectors and those with components that are null, not finite or beyond
    32768, and vectors of another length than most. Lengths must be a multiple of ``parts``.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = embeddings.where(sound & (F.size("embedding") % parts == 0) & (F.size("embedding") > 0))
    kept = written(kept.select("vec_id", "label", whole.alias("v")), "vectors")
    common = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept if common is None else kept.where(F.size("v") == common.n)


def _matrices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch that has rows, and its vectors as an array of (vector, part, component)."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("v").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``vectors`` (vec_id, v) as an array of (part, entry, component).

    They start as the vectors of least id (nulls last). Each round replaces every entry by the
    mean, rounded down, of the parts nearest to it. Only sums per entry leave the tasks.
    """
    ship_package(vectors.sparkSession)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.v for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]
    for _ in range(rounds):

        def total(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            slices = [Slices(book) for book in books]
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for _, rows in _matrices(batches, parts):
                for p, one in enumerate(slices):
                    near, _ = one.nearest(rows[:, p])
                    np.add.at(sums[p], near, rows[:, p])
                    counts[p] += np.bincount(near, minlength=books.shape[1])
            part, entry = np.nonzero(counts)
            lists = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], ["part", "entry", "n", "sums"]
            )

        found = vectors.select("v").mapInArrow(total, "part long, entry long, n long, sums array<long>")
        each = [F.sum(F.col("sums")[i]) for i in range(width)]
        means = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*each).alias("sums"))
        books = books.copy()
        for r in means.collect():  # one row per entry at most
            books[r.part, r.entry] = np.array(r.sums, np.int64) // r.n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Per row of ``vectors`` (vec_id, label, v) its code and squared error.

    A code has two hexadecimal digits for each part.
    """
    ship_package(vectors.sparkSession)
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books if len(book)]
        for batch, rows in _matrices(batches, len(books)):
            near, far = zip(*(one.nearest(rows[:, p]) for p, one in enumerate(slices)), strict=True)
            codes = [bytes(code).hex() for code in np.stack(near, 1).astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(np.sum(far, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {id_type}, label {label}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """Code and error of every vector of ``embeddings`` (vec_id, embedding, label).

    See :func:`integer_vectors` for vectors that are dropped. ``label_error`` is the error summed
    over all vectors of the same label, nulls together. Repeated rows each get a row, and other
    columns are not read.
    """
    vectors = integer_vectors(embeddings)
    books = learn_codebooks(vectors)
    coded = written(encode(vectors, books), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
