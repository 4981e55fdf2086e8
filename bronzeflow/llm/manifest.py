"""A Merkle manifest of documents: one digest for a whole table, and a proof for each row.

Every document is a leaf. The leaves of a language, in order of their ids, are hashed eight
at a time into parents, parents in turn, up to one digest for the language; the languages'
digests are hashed the same way up to the root. Who holds the root can tell from a document
and the digests beside its path whether the document is unchanged, without any other text.

A parent's children are spread into eight columns, one for each place below it. All columns
together give the parent's digest; without the child's own column they are its siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.tables import written
from bronzeflow.operators.sequence import rank_in_groups, sort_globally

FANOUT = 8
_SLOTS = [f"slot{i}" for i in range(FANOUT)]
_PATH = "array<struct<left: string, right: string>>"


def _joined(columns: list[Column]) -> Column:
    """The digests of ``columns`` as one text; null ones are left out."""
    return F.concat_ws("", *columns)


def leaf(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """Digest of a document: each value with its length in bytes before it, or a dash for null."""
    fields = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in fields)), 256)


def _same(left: DataFrame, right: DataFrame, place: Column) -> Column:
    return left["tree"].eqNullSafe(right["tree"]) & (place == right["place"])


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Grow trees over ``nodes`` (tree, place, size, digest, ...), places counted from 0.

    ``size`` is the number of the tree's nodes, ``largest`` its maximum. Returns the nodes with
    their ``path``, the siblings of each level from the bottom up, and each tree's ``top``.
    """
    levels, tops = [nodes], []
    while largest > 1:
        below = levels[-1]
        tops.append(below.where("size = 1").select("tree", "digest"))
        slot = F.col("place") % FANOUT
        spread = [F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
        up = F.floor(F.col("place") / FANOUT).alias("place")
        parents = below.where("size > 1").groupBy("tree", up).agg(F.ceil(F.max("size") / FANOUT).alias("size"), *spread)
        levels.append(written(parents.withColumn("digest", F.sha2(_joined([F.col(s) for s in _SLOTS]), 256)), "level"))
        largest = -(-largest // FANOUT)
    tops.append(levels[-1].where("size = 1").select("tree", "digest"))

    found = levels.pop().withColumn("path", F.array().cast(_PATH))
    while levels:
        below = levels.pop()
        above = found.select("tree", "place", F.col("path").alias("_above"), *(F.col(s).alias(f"_{s}") for s in _SLOTS))
        slot = below["place"] % FANOUT
        left = _joined([F.when(slot > i, above[f"_{s}"]) for i, s in enumerate(_SLOTS)])
        right = _joined([F.when(slot < i, above[f"_{s}"]) for i, s in enumerate(_SLOTS)])
        beside = F.array(F.struct(left.alias("left"), right.alias("right")))
        path = F.when(above["_above"].isNull(), F.array().cast(_PATH)).otherwise(F.concat(beside, above["_above"]))
        joined = below.join(above, _same(below, above, F.floor(below["place"] / FANOUT)), "left")
        found = joined.select(below["*"], path.alias("path"))
    return found, reduce(DataFrame.unionAll, tops).withColumnRenamed("digest", "top")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def build_manifest(docs: DataFrame, *further: Column) -> DataFrame:
    """Leaf, subroot, root and path of every row of ``docs`` (doc_id, source, lang, n_chars, text).

    ``further`` are columns to carry along. Leaves of a language are ordered by id, nulls first;
    rows that share an id by their digest. Repeated rows are leaves of their own. Other columns
    are not read. An empty table gives no rows.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = written(docs.select("doc_id", F.col("lang").alias("tree"), leaf(*fields).alias("digest"), *further), "leaves")
    ranked = rank_in_groups(sort_globally(leaves, ["tree"], ["doc_id", "digest"]), ["tree"], "place")
    sizes = ranked.groupBy(F.col("tree").alias("lang")).agg(F.count(F.lit(1)).alias("size"))
    sizes = written(sizes, "sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    rows = ranked.join(sizes, ranked["tree"].eqNullSafe(sizes["lang"]))
    rows = rows.select(*leaves.columns, (F.col("place") - 1).alias("place"), "size")
    placed, tops = _grow(rows, largest)

    order = rank_in_groups(sort_globally(tops.withColumn("all", F.lit(0)), ["all"], ["tree"]), ["all"], "place")
    languages = sizes.count()
    langs = order.select(F.lit(0).alias("tree"), F.col("place") - 1, F.lit(languages), F.col("top"), F.col("tree"))
    found, _ = _grow(langs.toDF("tree", "place", "size", "digest", "lang"), languages)
    root = fold(F.col("digest"), F.col("path"))
    upper = found.select("lang", F.col("digest").alias("subroot"), root.alias("root"), F.col("path").alias("_upper"))
    upper = written(upper, "languages")
    joined = placed.join(upper, placed["tree"].eqNullSafe(upper["lang"]))
    carried = [c for c in leaves.columns if c not in ("doc_id", "tree", "digest")]
    return joined.select(
        "doc_id", placed["digest"].alias("leaf"), "subroot", "root", F.concat("path", "_upper").alias("path"), *carried
    )


def verify_received(docs: DataFrame) -> DataFrame:
    """Check documents as they were received against the manifest of the originals.

    ``docs`` (doc_id, source, lang, n_chars, text, received) holds each original text beside the
    one received. Returns leaf, subroot, root, the digest of the proof, the root that the received
    text leads to, and whether that is the manifest's. See :func:`build_manifest` for odd rows.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "received")]
    found = build_manifest(docs, leaf(*fields).alias("_received"))
    beside = F.transform("path", lambda level: F.concat(level["left"], level["right"]))
    folded = fold(F.col("_received"), F.col("path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
