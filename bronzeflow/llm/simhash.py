"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

The fingerprint is cut into four segments on a ring. When two fingerprints differ in three
bits at most, some segment starts a chain whose differences stay within a proportional
budget at every length: none in the first segment, one in two, two in three, three in all.
So the first segment is equal, and so is one half of the second, which gives a key of 24
bits to find candidates by; the rest of the chain prunes them before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bronzeflow.llm.batches import map_slices
from bronzeflow.llm.components import connected_components
from bronzeflow.llm.tables import written
from bronzeflow.session import ship_package

WORDS = 3
SEED = 42
MAX_BITS = 3
_BLOCK = 1 << 16


def fingerprint(text: str | None, size: int = WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; zero without words.

    A bit is set when over half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(size)), strict=False) if len(words) >= size else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[start : start + _BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _keys(print_: Column) -> Column:
    """For each segment of the ring and each half of the next: the ring turned there, and a key."""
    turned = []
    for segment in range(4):
        ring = F.expr(f"shiftleft(print, {16 * segment}) | shiftrightunsigned(print, {64 - 16 * segment})") if segment else print_
        first = F.shiftrightunsigned(ring, 48)
        for half in range(2):
            part = F.shiftrightunsigned(ring, 40 - 8 * half).bitwiseAND(F.lit(255))
            key = F.lit(2 * segment + half) * (1 << 24) + first * 256 + part
            turned.append(F.struct(key.cast("long").alias("key"), ring.alias("ring")))
    return F.array(*turned)


def _stars(ring: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one key which chains of close ones connect."""
    rest = np.arange(len(ring))
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            apart = ring[rest] ^ ring[node]
            near = np.flatnonzero(np.bitwise_count(apart >> np.uint64(32)) <= 1)
            near = near[np.bitwise_count(apart[near] >> np.uint64(16)) <= 2]
            near = near[np.bitwise_count(apart[near]) <= MAX_BITS]
            for other in rest[near].tolist():
                yield node, other
                reached.append(other)
            rest = np.delete(rest, near)


def _links(keys: np.ndarray, ring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key, as pairs of fingerprints."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        for a, b in _stars(ring[start : start + size]):
            left.append(start + a)
            right.append(start + b)
    a, b = np.array(left, np.int64), np.array(right, np.int64)
    back = lambda at: _turned_back(ring[at], (keys[at] >> 25).astype(np.uint64) * np.uint64(16))
    return back(a), back(b)


def _turned_back(ring: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.where(by > 0, ring >> by | ring << (np.uint64(64) - by) % np.uint64(64), ring).view(np.int64)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``prints`` (print) within three bits.

    Of a group that shares a key only a spanning forest is returned, so there are fewer links
    than fingerprints for each of the eight keys.
    """
    ship_package(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.uint64))
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def out(keys, ring):
            a, b = _links(keys, ring)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            ring = batch.column("ring").to_numpy(zero_copy_only=False).view(np.uint64)
            waiting.append((keys, ring))
            if len(keys) and (keys[-1] != waiting[0][0][0]):
                held = tuple(np.concatenate(x) for x in zip(*waiting, strict=True))
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on
                yield out(held[0][:cut], held[1][:cut])
                waiting = [(held[0][cut:], held[1][cut:])]
        if waiting:
            yield out(*(np.concatenate(x) for x in zip(*waiting, strict=True)))

    keyed = prints.select(F.inline(_keys(F.col("print"))))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _groups(prints: DataFrame) -> DataFrame:
    """Per distinct fingerprint of ``prints`` (doc_id, print) its group, and the least id in it.

    Groups are told apart by a fingerprint, as texts that share an id may be in different ones.
    """
    firsts = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = written(connected_components(link_fingerprints(firsts.select("print"))), "roots").withColumnRenamed("node", "print")
    linked = roots.join(firsts, "print")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = roots.join(least, "root")
    least_id = F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("component_id"))
    found = firsts.join(linked, "print", "left").select("print", F.coalesce("root", "print").alias("group"), least_id.alias("component_id"))
    return written(found, "components")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its fingerprint and the least id it is connected with.

    Null texts and those without words have fingerprint zero, and are linked like any other.
    Repeated rows each get a row. Rows without an id take part, but give no component id;
    a component of such rows alone has none. Other columns are not read.
    """

    def make():
        return lambda part: {
            "doc_id": part.column("doc_id"),
            "print": [fingerprint(text) for text in part.column("text").to_pylist()],
        }

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = written(map_slices(ids, "doc_id long, print long", make), "prints")
    return prints.join(_groups(prints), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all its columns kept.

    The row with the least id stays; of rows that share it, the one with the least
    fingerprint, and any one of rows that are equal in both.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text) for text in texts], dtype="int64")

    of = F.col("doc_id").cast("long").alias("doc_id")
    prints = written(docs.select(of, prints_of("text").alias("print")), "prints")
    member = prints.join(_groups(prints), "print")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("print"))
    kept = member.groupBy("group").agg(F.min(order).alias("o")).select("o.doc_id", "o.print", F.lit(1).alias("stays"))
    rows = prints.groupBy("doc_id", "print").agg(F.count(F.lit(1)).alias("n"))
    kept = kept.withColumnsRenamed({"doc_id": "kept_id", "print": "kept_print"})
    fate = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("print") == F.col("kept_print")), "left")
    fate = fate.groupBy("doc_id").agg(F.sum("n").alias("n"), F.collect_set(F.when(F.col("stays") == 1, F.col("print"))).alias("stay"))
    # An id of one row says whether it stays; rows that share an id are told apart by fingerprint.
    gone = written(fate.where("n > 1 or size(stay) = 0").select("doc_id"), "gone")
    shared = written(fate.where("n > 1 and size(stay) > 0").select("doc_id", "stay"), "shared")
    same = lambda ids: docs["doc_id"].cast("long").eqNullSafe(ids["doc_id"])
    mark = "_near_duplicate_print"
    several = docs.join(shared, same(shared)).select(docs["*"], prints_of(docs["text"]).alias(mark), shared["stay"].alias("_stay"))
    several = several.where(F.array_contains("_stay", F.col(mark))).drop("_stay").dropDuplicates(["doc_id", mark]).drop(mark)
    return docs.join(gone, same(gone), "left_anti").unionAll(several)
