"""Tests that compare connected components with a flood-fill reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise

from settlekit.operators.components import connected_components
from settlekit.operators.frames import create_small_df
from tests.oracle import collect_sorted_rows


def flood_fill(edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return {node: root for node, root in roots.items() if node != root}


def test_matches_flood_fill_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    raw_edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *[(2999, leaf) for leaf in range(2000, 2200)],
        *[rng.sample(range(3000, 3300), 2) for _ in range(200)],
    ]
    edges = sorted({(max(edge), min(edge)) for edge in raw_edges})
    components_df = connected_components(
        create_small_df(spark, edges, "node int, root int")
    )
    assert sorted(collect_sorted_rows(components_df, "node", "root")) == sorted(
        flood_fill(edges).items()
    )
