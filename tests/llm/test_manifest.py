"""The manifest against trees that are built in plain Python."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bronzeflow.llm import manifest
from tests.llm.rows import TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, place int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def grow(digests):
    """Top of the tree, and per digest its siblings on each level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i // 8 * 8
            path.append(("".join(digests[run:i]), "".join(digests[i + 1 : run + 8])))
        digests = [sha(*digests[i : i + 8]) for i in range(0, len(digests), 8)]
        at = [i // 8 for i in at]
    return digests[0], paths


def plain(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of every row."""
    order = lambda v: (v is not None, v if v is not None else 0)
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted(((order(r[0]), leaf(r[0], r[3], r[2], r[4], r[1]), r) for r in rows if r[2] == lang), key=lambda x: x[:2])
        trees.append((own, *grow([digest for _, digest, _ in own])))
    root, upper = grow([subroot for _, subroot, _ in trees])
    found = Counter()
    for (own, subroot, paths), above in zip(trees, upper, strict=True):
        for (_, digest, r), path in zip(own, paths, strict=True):
            folded = leaf(r[0], r[3], r[2], r[4], r[5])
            for left, right in path + above:
                folded = sha(left, folded, right)
            found[r[0], digest, subroot, root, sha(*(a + b for a, b in path + above)), folded, folded == root] += 1
    return found


def rows(n, langs):
    made = []
    for i in range(n):
        text = TEXTS[i % len(TEXTS)]
        text = text and text[:400] + str(i)
        received = text and text.lower() if i % 3 else (text or "") + "x"
        made.append((i * 7 % 1000, text, langs[i % len(langs)] if i % 5 else langs[0], None if i % 4 == 0 else "s:ü", i or None, received, 1, "t"))
    return made


@pytest.mark.parametrize(
    ("n", "langs"),
    [(1, ["en"]), (2, ["en"]), (8, ["en", None]), (9, ["en"]), (65, ["en"]), (150, ["en", "de", None, "", "é", "z"]), (40, [str(i) for i in range(20)])],
)
def test_manifest_equals_plain_trees(spark, n, langs):
    docs = rows(n, langs)
    docs += [docs[0], (None, None, None, None, None, None, 1, "t"), (None, "a", langs[0], None, None, "a", 1, "t")][: n // 20]
    found = manifest.verify_received(spark.createDataFrame(docs, SCHEMA).repartition(3))
    assert Counter(map(tuple, found.collect())) == plain(docs)


def test_an_empty_table_has_no_rows(spark):
    assert manifest.verify_received(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_path_leads_from_a_leaf_to_the_root(spark):
    found = manifest.build_manifest(spark.createDataFrame(rows(30, ["en", "de"]), SCHEMA))
    assert found.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 30
