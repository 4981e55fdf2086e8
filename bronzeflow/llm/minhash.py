"""Near-duplicate documents by the share of word shingles that they have in common.

Documents with the same set of shingles are one node. Nodes become candidates when a whole
band of their MinHash samples agrees; two nodes at the threshold miss each other in all bands
once in some 10^8 cases. More samples of each candidate are folded into an odd sketch: each
flips one bit, so a bit holds the parity of the samples that fell on it. Equal samples cancel
out in the XOR of two sketches, whose population count tells how many differ. This estimate is
sharp for similar sets and drops most other candidates; the rest are compared in full.

A bucket of candidates can hold a large share of all nodes: copies of one text, or texts that
share a long passage. Shingles that no other candidate has bound what two nodes can have in
common, which leaves out most of those that are alike but not alike enough. The members left
are not compared with each other but with a few hubs at a time, those with the fewest shingles
of their own first. Members that links connect by now need no more comparison, so a bucket of
copies ends with its first hub; in others every member becomes a hub in the end, with more of
them in each round.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b
from math import exp, log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bronzeflow.llm.batches import map_slices
from bronzeflow.llm.components import connected_components
from bronzeflow.llm.tables import written

WORDS = 3
PERCENT = 85
BANDS = 32
ROWS = 5
SKETCH_SAMPLES = 1024
SKETCH_BITS = 2048
# Sets at the threshold are estimated below this once in some 10^9 cases.
LEAST_ESTIMATE = 0.775
_BLOCK = 512
_MORE_HUBS, _MOST_HUBS = 64, 4096

_random = np.random.default_rng(7).integers(0, 1 << 63, SKETCH_SAMPLES + WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_PERMUTE, _COMBINE = _random[:SKETCH_SAMPLES], _random[SKETCH_SAMPLES:]
_SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * _COMBINE[0]
    return x ^ x >> np.uint64(32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct word shingles; of all its words when it has fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    hashes = np.concatenate([hashes, np.zeros(max(WORDS - len(words), 0), np.uint64)])
    runs = np.lib.stride_tricks.sliding_window_view(hashes, WORDS)
    return np.unique(_mixed((runs * _COMBINE[1 : WORDS + 1]).sum(1, dtype=np.uint64)))


def samples(hashes: np.ndarray, n: int) -> np.ndarray:
    """The least hash under each of ``n`` permutations."""
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _BLOCK):
        np.minimum(least, (hashes[start : start + _BLOCK, None] * _PERMUTE[:n]).min(0), out=least)
    return least


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of samples."""
    sums = (samples(hashes, BANDS * ROWS).reshape(BANDS, ROWS) * _PERMUTE[:ROWS]).sum(1, dtype=np.uint64)
    return _mixed(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of the samples that fall on each bit, as signed 64-bit numbers."""
    places = _mixed(samples(hashes, SKETCH_SAMPLES) + _PERMUTE) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def estimate(differing_bits: int) -> float:
    """Similarity of two sets whose sketches differ in so many bits."""
    return 1 + SKETCH_BITS / (4 * SKETCH_SAMPLES) * log(max(1 - 2 * differing_bits / SKETCH_BITS, 1e-9))


# The greatest number of differing bits that gives the least estimate.
_MOST_BITS = int(SKETCH_BITS / 2 * (1 - exp((LEAST_ESTIMATE - 1) * 4 * SKETCH_SAMPLES / SKETCH_BITS)))


def _signature(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _prints(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles, a signature of their set, and band keys."""

    def make():
        def work(part):
            sets = [shingles(text) for text in part.column("text").to_pylist()]
            return {
                "doc_id": part.column("doc_id"),
                "n_shingles": [len(s) for s in sets],
                "signature": [_signature(s) for s in sets],
                "keys": [band_keys(s) if len(s) else None for s in sets],
            }

        return work

    return written(map_slices(docs, "doc_id long, n_shingles long, signature binary, keys array<long>", make), "minhash")


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shingles and odd sketch of ``nodes`` (node, first, signature), from the texts of the documents they name."""

    def make():
        def work(part):
            sets = [shingles(text) for text in part.column("text").to_pylist()]
            found = {"signature": [_signature(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]}
            return found | dict(zip(_SKETCH, np.stack([odd_sketch(s) for s in sets]).T, strict=True))

        return work

    texts = docs.join(nodes, docs["doc_id"].eqNullSafe(nodes["first"]), "left_semi").select("text")
    schema = "signature binary, shingles array<long>, " + ", ".join(f"{s} long" for s in _SKETCH)
    found = map_slices(texts, schema, make).join(nodes, "signature").select("node", "shingles", *_SKETCH)
    return written(found.dropDuplicates(["node"]), "shingles")


def _differing_bits(a: DataFrame, b: DataFrame) -> Column:
    return reduce(Column.__add__, [F.bit_count(a[s].bitwiseXOR(b[s])) for s in _SKETCH])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both.cast("long") >= PERCENT * either).select("a", "b")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """Per node how many of its shingles are its ``own``, how many others have as well, ``common``, and its sketch."""
    alone = sets.select("node", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = alone.where("node = last").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    own = F.coalesce("own", F.lit(0))
    counts = sets.select("node", F.size("shingles").alias("n"), *_SKETCH).join(alone, "node", "left")
    return counts.select("node", own.alias("own"), (F.col("n") - own).alias("common"), *_SKETCH)


def _may_link(a: DataFrame, b: DataFrame) -> Column:
    """Whether two nodes can be similar enough, by their own shingles and their sketches.

    Nodes that share several bands meet in the first one only.
    """
    either = a["own"] + b["own"] + F.greatest(a["common"], b["common"])
    close = (100 * F.least(a["common"], b["common"]) >= PERCENT * either) & (_differing_bits(a, b) <= _MOST_BITS)
    return close & (F.get(F.array_intersect(a["keys"], b["keys"]), F.lit(0)) == a["key"])


def _open_buckets(members: DataFrame) -> DataFrame:
    """``members`` (key, node, group, ...) of buckets that still hold several groups."""
    several = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return members.join(several.select("key"), "key", "left_semi")


def link_nodes(docs: DataFrame, nodes: DataFrame) -> DataFrame | None:
    """Component (node, root) of all ``nodes`` that are similar to another; None without any.

    ``nodes`` has node, first, signature and keys; ``docs`` (doc_id, text) holds their texts.
    """
    members = nodes.select("node", F.col("node").alias("group"), F.explode("keys").alias("key"))
    members = written(_open_buckets(members), "members")
    sets = _sets(docs, nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "first", "signature"))
    counts = _own_shingles(sets).where(100 * F.col("common") >= PERCENT * (F.col("common") + F.col("own")))
    counts = written(counts.join(nodes.select("node", "keys"), "node"), "counts")
    members = written(_open_buckets(written(members.join(counts, "node"), "members")), "members")
    links, roots, hubs = None, None, 1
    while not members.isEmpty():
        order = F.row_number().over(Window.partitionBy("key").orderBy("own", "node"))
        hub = written(members.withColumn("order", order).where(F.col("order") <= hubs).drop("order"), "hubs")
        pairs = members.join(hub, (hub["key"] == members["key"]) & (hub["group"] != members["group"]) & _may_link(hub, members))
        pairs = pairs.select(F.least(hub["node"], members["node"]).alias("a"), F.greatest(hub["node"], members["node"]).alias("b"))
        found = written(_confirmed(pairs.distinct(), sets), "links")
        rest = members.join(hub, ["key", "node"], "left_anti")
        if not found.isEmpty():
            links = found if links is None else links.unionAll(found)
            roots = written(connected_components(links), "roots")
            rest = rest.drop("group").join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
        members = written(_open_buckets(written(rest, "rest")), "members")
        hubs = min(hubs * _MORE_HUBS, _MOST_HUBS)
    return roots


def link_similar(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the least id it is connected with by similar texts.

    Texts without words and null ones are linked with nothing. Repeated rows each get a row.
    Rows without an id take part but give no component id; they are kept when their component
    has none. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = _prints(docs)
    nodes = prints.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    roots = link_nodes(docs, nodes)
    found = nodes.select("node", "signature", "first")
    if roots is not None:
        found = found.join(roots, "node", "left")
        least = found.where("root is not null").groupBy("root").agg(F.min("first").alias("least"))
        found = found.join(least, "root", "left").withColumn("first", F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("least")))
    found = written(found.select("signature", F.col("first").alias("component_id"), F.lit(True).alias("linked")), "components")
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return prints.join(found, "signature", "left").select(
        "doc_id", "n_shingles", component, F.col("doc_id").eqNullSafe(component).alias("kept")
    )
