"""Vector codes against k-means in plain Python."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from bronzeflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, v int"


def plain(rows):
    """The same codes by comparing each part with every entry, in Python's integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    part = lambda v, p: v[p * width : (p + 1) * width]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0], r[1]))[:16]
    books = [[part(v, p) for _, v, _ in first] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda v, p: min((apart(part(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(6):
        found = [[near(v, p)[1] for _, v, _ in kept] for p in range(8)]
        for p in range(8):
            for i in range(len(books[p])):
                own = [part(v, p) for (_, v, _), at in zip(kept, found[p], strict=True) if at == i]
                books[p][i] = [sum(c) // len(own) for c in zip(*own, strict=True)] if own else books[p][i]
    coded = [(i, [near(v, p) for p in range(8)], label) for i, v, label in kept]
    errors = Counter()
    for _, found, label in coded:
        errors[label] += sum(d for d, _ in found)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return Counter((i, "".join(f"{at:02x}" for _, at in f), sum(d for d, _ in f), errors[label], digest) for i, f, label in coded)


def vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, 16))
    return [(i, (centres[i % 5] + rng.normal(0, 0.05, 16)).astype(np.float32).tolist(), i % 3 or None) for i in range(n)]


@pytest.mark.parametrize("n", [1, 10, 150])
def test_codes_equal_plain_k_means(spark, n):
    rows = vectors(n)
    rows += [(900, None, 1), (901, [None] + [0.0] * 15, 1), (902, [math.nan] * 16, 1), (903, [math.inf] * 16, 2)]
    rows += [rows[0], (None, rows[0][1], None), (904, [0.0] * 16, 7), (905, [-0.25] * 16, 7)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = vector_codes.compress_vectors(docs)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert Counter(map(tuple, found.collect())) == plain(rows)


def test_no_vectors_and_vectors_of_other_lengths(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "", 1), (2, [], 1, "", 1)], SCHEMA)).count() == 0
    rows = [(i, v, 1, "", 1) for i, v, _ in vectors(5)] + [(9, [1.0] * 8, 1, "", 1), (10, [1.0] * 3, 1, "", 1), (11, [9e9] * 16, 1, "", 1)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {r.vec_id for r in found.collect()} == set(range(5))


def test_nearest_entry_equals_comparing_all():
    rng = np.random.default_rng(2)
    for _ in range(200):
        entries = rng.integers(-9, 9, (rng.integers(1, 65), rng.integers(1, 5)))
        rows = rng.integers(-12, 12, (50, entries.shape[1]))
        every = ((rows[:, None] - entries[None]) ** 2).sum(2)
        near, far = vector_codes.Slices(entries).nearest(rows)
        assert (near == every.argmin(1)).all() and (far == every.min(1)).all()
