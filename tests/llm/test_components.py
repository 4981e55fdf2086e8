"""Connected components against a plain union-find."""

import random

import pytest

from bronzeflow.llm.components import connected_components

_random = random.Random(5)
GRAPHS = {
    "path": [(i, i + 1) for i in range(200)],
    "star": [(0, i) for i in range(1, 50)],
    "random": [(_random.randrange(300), _random.randrange(300)) for _ in range(250)],
    "loops and repeats": [(3, 3), (2, 1), (1, 2), (2, 1)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_every_node_finds_the_least_node_it_reaches(spark, name):
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in GRAPHS[name]:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((node, find(node)) for node in list(root))
