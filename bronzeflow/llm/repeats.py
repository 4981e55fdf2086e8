"""Remove every passage of at least 200 bytes that stands anywhere else too.

A suffix array over a corpus would have one entry per byte. Here suffixes are compared only
where they can match. Each 200-byte string holds one anchor, the 96 bytes of it that hash
least, so equal strings have equal anchors. Anchors are range-partitioned by sampled
splitters and sorted, with ties broken by place so that a frequent passage spreads over many
tasks, and neighbours are compared: an anchor without an equal neighbour rules out all
strings around it, and one whose whole surroundings are equal settles them. Only the strings
at the edges of passages are left, and are sorted and compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.batches import map_slices
from bronzeflow.llm.tables import written
from bronzeflow.session import ship_package

LENGTH = 200
ANCHOR = 96
_AROUND = LENGTH - ANCHOR + 1
# Strings hashed at a time; bounds memory for very long texts.
_BLOCK = 1 << 22
_WIDTH = np.uint64(8)  # bits for how many strings an anchor has, in a packed place
_ODD = np.random.default_rng(11).integers(0, 2**62, 268, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES, _STEPS = _ODD[:256], _ODD[256:]
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of ``ANCHOR`` and of ``LENGTH`` bytes from each place, by doubling."""
    hashed, size, known = _BYTES[raw], 1, {}
    while size < 128:
        hashed = hashed[:-size] * _STEPS[size.bit_length()] + hashed[size:]
        size *= 2
        known[size] = hashed
    n = len(raw) - LENGTH + 1
    m = len(raw) - ANCHOR + 1
    short = known[64][:m] * _STEPS[8] + known[32][64 : 64 + m]
    return short, known[128][:n] * _STEPS[9] + known[64][128 : 128 + n] * _STEPS[10] + known[8][192 : 192 + n]


def anchors(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor its hash, that of all strings around it, and their place.

    A place packs the start of the first string and the number of those that follow it.
    """
    for start in range(0, max(len(raw) - LENGTH + 1, 0), _BLOCK):
        short, full = _hashes(raw[start : start + _BLOCK + LENGTH - 1])
        mixed = (short ^ short >> np.uint64(31)) * _STEPS[11]
        order = mixed & ~np.uint64(0xFFFFFF) | np.arange(len(mixed), dtype=np.uint64)
        rows = np.append(order, np.full(-len(order) % _AROUND, ~np.uint64(0))).reshape(-1, _AROUND)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(back[: len(full)], ahead[_AROUND - 1 :][: len(full)]) & np.uint64(0xFFFFFF)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(full)) - 1
        more = (last - first).astype(np.uint64)
        around = full[first] * _STEPS[1] + full[last] * _STEPS[2] + more * _STEPS[3]
        yield short[least[first].astype(np.int64)], around, (first + start).astype(np.uint64) << _WIDTH | more


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _sorted_by(df: DataFrame, *keys: str) -> DataFrame:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], bool, bool]]:
    """Columns of sorted rows with one row before and after; and whether those are missing."""
    held: list[np.ndarray] | None = None
    begun = False
    for batch in batches:
        if batch.num_rows:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            now = [np.concatenate(c) for c in zip(held, columns, strict=True)] if held else columns
            if len(now[0]) > 1 + begun:
                yield now, not begun, False
                begun = True
                held = [c[-2:] for c in now]
            else:
                held = now
    if held:
        yield held, not begun, True


def _equal(values: np.ndarray, first: bool, last: bool, unknown: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row but the borrowed ones, whether it equals the row before and the row after."""
    same = np.concatenate([[unknown], values[1:] == values[:-1], [unknown]])
    own = slice(0 if first else 1, len(values) if last else len(values) - 1)
    return same[:-1][own], same[1:][own]


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, place, settled, open): anchors that have an equal one.

    ``settled``: all strings around it stand elsewhere too. ``open``: they have to be compared
    one by one, for this anchor's sake or another's. At the edge of a task, where the neighbour
    is not seen, an anchor is left open.
    """
    for (anchor, around, row, place), first, last in _with_neighbours(batches):
        before, after = _equal(anchor, first, last, True)
        all_before, all_after = _equal(around, first, last, False)
        all_before, all_after = all_before & before, all_after & after
        settled = all_before | all_after
        left_open = before & ~all_before | after & ~all_after
        own = slice(0 if first else 1, len(row) if last else len(row) - 1)
        found = np.flatnonzero(settled | left_open)
        columns = (row[own][found], place[own][found], settled[found], left_open[found])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "place", "settled", "open"])


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, place, edge): strings with an equal neighbour, and the first and last of the task.

    Only the latter have a hash in ``edge``, by which they are compared across tasks.
    """
    for (string, row, place), first, last in _with_neighbours(batches):
        before, after = _equal(string, first, last, False)
        own = slice(0 if first else 1, len(row) if last else len(row) - 1)
        string, row, place = string[own], row[own], place[own]
        twice = np.flatnonzero(before | after)
        edges = np.unique([0] * first + [len(row) - 1] * last).astype(np.int64)
        edge = pa.array(np.append(np.zeros(len(twice), np.int64), string[edges]), mask=np.arange(len(twice) + len(edges)) < len(twice))
        at = np.append(twice, edges)
        yield pa.RecordBatch.from_arrays([pa.array(row[at]), pa.array(place[at]), edge], ["row", "place", "edge"])


def _removed(size: int, places: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the strings at ``places``."""
    starts = places.astype(np.uint64) >> _WIDTH
    ends = (starts + (places.astype(np.uint64) & np.uint64(255))).astype(np.int64) + LENGTH
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts.astype(np.int64), 1)
    np.add.at(change, ends, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) what is left without passages that stand elsewhere too.

    Each byte of the UTF-8 text goes that is covered by a 200-byte string which also starts
    anywhere else, in the same text or another; strings never cross texts. Null texts are
    empty, and keep nothing. Repeated rows count as further places. Other columns are not
    read. ``docs`` is read three times and must give its rows in the same order each time, as
    a table read from files does.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))

    def find_anchors():
        def work(part):
            rows = part.column("row").to_pylist()
            found = [(row, *block) for row, text in zip(rows, part.column("text").to_pylist(), strict=True) for block in anchors(_raw(text))]
            join = lambda i: np.concatenate([f[i] for f in found]).view(np.int64) if found else []
            row = np.repeat([f[0] for f in found], [len(f[1]) for f in found]) if found else []
            return {"anchor": join(1), "around": join(2), "row": row, "place": join(3)}

        return work

    found = map_slices(texts, "anchor long, around long, row long, place long", find_anchors)
    found = _sorted_by(found, "anchor", "around", "row", "place")
    found = written(found.mapInArrow(_repeated_anchors, "row long, place long, settled boolean, open boolean"), "anchors")

    def pack():
        squeeze = zstandard.ZstdCompressor(level=3).compress
        return lambda part: {name: part.column(name) for name in ("doc_id", "row")} | {
            "packed": [squeeze((text or "").encode()) for text in part.column("text").to_pylist()]
        }

    packed = map_slices(texts, "doc_id long, row long, packed binary", pack)
    unpack = lambda part: map(zstandard.ZstdDecompressor().decompress, part.column("packed").to_pylist())

    def find_strings():
        def work(part):
            strings, rows, places = [], [], []
            for row, text, own in zip(part.column("row").to_pylist(), unpack(part), part.column("places").to_pylist(), strict=True):
                raw, own = np.frombuffer(text, np.uint8), np.unique(np.array(own, np.int64))
                starts, sizes = own >> 8, (own & 255) + 1
                at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                for block in range(0, len(raw), _BLOCK):
                    here = at[(at >= block) & (at < block + _BLOCK)]
                    if len(here):
                        strings.append(_hashes(raw[block : block + _BLOCK + LENGTH - 1])[1][here - block].view(np.int64))
                        rows.append(np.full(len(here), row))
                        places.append(here << 8)
            return {"string": np.concatenate(strings), "row": np.concatenate(rows), "place": np.concatenate(places)}

        return work

    to_compare = found.where("open").groupBy("row").agg(F.collect_list("place").alias("places"))
    strings = map_slices(packed.join(to_compare, "row"), "string long, row long, place long", find_strings)
    strings = _sorted_by(strings, "string", "row", "place")
    strings = written(strings.mapInArrow(_repeated_strings, "row long, place long, edge long"), "strings")
    edges = strings.where("edge is not null")
    across = edges.groupBy("edge").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = found.where("settled").select("row", "place").unionAll(strings.where("edge is null").select("row", "place"))
    places = places.unionAll(edges.join(across, "edge").select("row", "place"))
    places = places.groupBy("row").agg(F.collect_list("place").alias("places"))

    def cut():
        def work(part):
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            for text, own in zip(unpack(part), part.column("places").to_pylist(), strict=True):
                gone = _removed(len(text), np.array(own, np.int64)) if own else []
                kept = hashlib.sha256()
                for start, end in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(text)], strict=True):
                    kept.update(text[start:end])
                out["n_bytes"].append(len(text))
                out["n_removed"].append(sum(e - s for s, e in gone))
                out["n_spans"].append(len(gone))
                out["kept_sha256"].append(kept.hexdigest())
            return out | {"doc_id": part.column("doc_id")}

        return work

    return map_slices(packed.join(places, "row", "left"), SCHEMA, cut)
