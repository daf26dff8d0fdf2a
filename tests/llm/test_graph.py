"""Connected components against a plain search."""

from __future__ import annotations

import random

from spreadledger.llm.graph import components


def test_components_with_a_hub_equal_a_plain_search(spark):
    rng = random.Random(8)
    # One node with very many neighbours, a long chain, and a sparse random graph.
    edges = [(50_000, i) for i in range(50_001, 70_000)] + [(i + 1, i) for i in range(100, 180)] + [(150, 69_999)]
    edges += [(rng.randrange(1_000, 2_000), rng.randrange(1_000, 2_000)) for _ in range(600)]
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    want = {(node, find(node)) for node in root}
    found = components(spark.createDataFrame([*edges, (None, 5), (7, 7)], "a long, b long")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
