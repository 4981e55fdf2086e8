"""Similar documents against a comparison of every two texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from bronzeflow.llm import minhash
from tests.llm.rows import ROWS, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def plain(rows):
    """(doc_id, n_shingles, component_id, kept) of every row, by comparing all pairs that share a shingle."""
    sets = [shingles(text) for _, text in rows]
    root, having = list(range(len(rows))), {}

    def find(i):
        while root[i] != i:
            i = root[i] = root[root[i]]
        return i

    for i, s in enumerate(sets):
        met = Counter(j for shingle in s for j in having.get(shingle, ()))
        for j, both in met.items():
            if 100 * both >= 85 * (len(s) + len(sets[j]) - both):
                root[find(i)] = find(j)
        for shingle in s:
            having.setdefault(shingle, []).append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    found = [(doc_id, len(s), least.get(find(i))) for i, ((doc_id, _), s) in enumerate(zip(rows, sets, strict=True))]
    return Counter((*f, f[0] == f[2]) for f in found)


def changed(text, n, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def rows():
    chain = [prose(70, 200)]
    for i in range(12):
        chain.append(changed(chain[-1], 3, i))
    near = [changed(prose(71, 120), 1 + i % 4, i) for i in range(60)]
    shared = [prose(72, 60) + " " + prose(100 + i, 40) for i in range(40)]
    return ROWS + list(enumerate(chain + near + shared, 100))


def test_components_equal_a_comparison_of_all(spark):
    found = minhash.link_similar(documents(spark, rows()).repartition(3))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(map(tuple, found.collect())) == plain(rows())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_of_the_sample_documents(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    found = minhash.link_similar(docs)
    assert Counter(map(tuple, found.collect())) == plain([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("some", [[], [(1, None), (2, " ")], [(1, "one text alone")], [(None, "a b"), (None, "a b")]])
def test_tables_without_links(spark, some):
    found = minhash.link_similar(documents(spark, some))
    assert Counter(map(tuple, found.collect())) == Counter((i, len(shingles(t)), i, True) for i, t in some)


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(5)
    for share in (0.7, 0.85, 0.95):
        off = []
        for _ in range(50):
            both, a, b = (rng.integers(0, 1 << 63, n, np.uint64) for n in (int(2000 * share), *[int(1000 * (1 - share))] * 2))
            sketches = [minhash.odd_sketch(np.concatenate([both, own])) for own in (a, b)]
            off.append(minhash.estimate(int(np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum())) - share)
        assert abs(np.mean(off)) < 0.03 and np.std(off) < 0.03
