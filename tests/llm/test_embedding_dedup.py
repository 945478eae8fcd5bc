from collections import Counter

import numpy as np
import pytest

from settlekit.llm.embedding_dedup import RecallError, Search, find_embedding_duplicates
from settlekit.llm.proximity_graph import (
    GraphParams,
    build_graph,
    range_search,
    robust_prune,
)
from settlekit.operators.frames import create_small_df
from tests.llm.corpus import (
    to_sorted_tuples,
    reference_connected_components,
    add_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors() -> np.ndarray:
    """Return random vectors, pairs above and below the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 32))
    perturbed = base_vectors[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.1, 0.5, (300, 1)
    )
    cluster = base_vectors[300] + 0.1 * rng.normal(size=(400, 32))
    return np.vstack([base_vectors, perturbed, cluster, perturbed[:20]])


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.radians([0, 10, 12, 14, -20, -22])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[0, 1, 2, 3, 4, 5, 6]]), GraphParams(3)
    )
    assert neighbours.tolist() == [[1, 4, 6]]


def test_range_search_is_not_limited_by_beam_width():
    points = l2_normalize(make_test_vectors()).astype(np.float32)
    np.random.default_rng(1).shuffle(points)
    graph = build_graph(points, GraphParams())
    shard_ids = np.zeros(len(points))
    actual = np.vstack(
        [
            mask
            for _, mask in range_search(points, graph, shard_ids, 0.93, GraphParams())
        ]
    )
    expected = points @ points.T >= 0.93
    assert not (actual & ~expected).any()
    assert ((actual | actual.T) == expected).all(axis=1).mean() > 0.98


@pytest.mark.parametrize("search", [Search(), Search(cell_rows=120, shard_rows=90)])
def test_links_have_high_recall_and_no_false_positives(spark, search):
    vectors = make_test_vectors()
    labels = np.arange(len(vectors)) % 2
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    actual = sorted(
        find_embedding_duplicates(
            create_small_df(spark, rows, EMBEDDINGS_SCHEMA), search
        ).collect()
    )

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    expected_degrees = adjacency.sum(axis=1)
    degrees = np.array([row.n_links for row in actual])
    assert (degrees <= expected_degrees).all()
    recall = np.mean(
        degrees[expected_degrees > 0] / expected_degrees[expected_degrees > 0]
    )
    assert recall > 0.97 and actual[0].audited_recall == pytest.approx(recall, abs=0.01)

    component_sizes = Counter(row.component_id for row in actual)
    assert all(roots[row.component_id] == roots[row.vec_id] for row in actual)
    assert np.mean([row.component_id == roots[row.vec_id] for row in actual]) > 0.99
    assert all(
        (component_sizes[row.component_id] > 1) == (row.n_links > 0) for row in actual
    )


def test_low_recall_raises_recall_error(spark):
    rows = [
        (n, vector, 0) for n, vector in enumerate(make_test_vectors()[:1_200].tolist())
    ]
    low_recall_search = Search(
        overlap=1, graph=GraphParams(degree=1, beam=1), attempts=2
    )
    with pytest.raises(RecallError):
        find_embedding_duplicates(
            create_small_df(spark, rows, EMBEDDINGS_SCHEMA), low_recall_search
        )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    singletons = [*((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10))]
    singletons += [
        (5, [1.0, 0.0], 2),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (8, [1.0], 1),
    ]
    singletons += [(None, [1.0, 0.0], 1)]
    linked_rows = [
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1.0, 0.3], 1),
        (3, [1.0, 0.3], 1),
    ]
    rows = [*singletons, *linked_rows, (4, [1.0, 0.6], 1)]

    result_df = find_embedding_duplicates(
        add_conflicting_columns(create_small_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        *[(3, 3, 1, False)] * 2,
        (4, 1, 1, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    assert to_sorted_tuples(row[:4] for row in result_df.collect()) == to_sorted_tuples(
        expected
    )


def test_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(create_small_df(spark, [], EMBEDDINGS_SCHEMA)).count()
        == 0
    )
