import itertools
import random
import re

import pytest

from settlekit.llm import jaccard_join
from settlekit.llm.jaccard_join import drop_near_duplicates, jaccard_components
from settlekit.llm.shingle_sets import SimilarityConfig
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    apply_random_edits,
    reference_connected_components,
    edge_case_rows,
    prose,
    add_conflicting_columns,
    words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_clusters(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [
        (doc_id, make_shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(sets_with_id, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(dict(sets_with_id), edges)
    return to_sorted_tuples(
        (doc_id, len(shingles), roots.get(doc_id)) for doc_id, shingles in shingle_sets
    )


def make_corpus() -> list[tuple]:
    """Build near-threshold clusters, a chain of edits, exact ties and small-vocabulary texts."""
    rng = random.Random(4)
    texts = ["ONE", "One two", "one  TWO", "É", "é"]
    for cluster_size, max_edits in [
        (120, 2),
        (60, 5),
        *((rng.randint(2, 5), 4) for _ in range(25)),
    ]:
        original = prose(rng, rng.randint(40, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    texts += itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edits(rng, text, 1),
        initial=prose(rng, 90),
    )
    texts += [" ".join(f"tie{n}" for n in range(length)) for length in (12, 11, 9, 8)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(80)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *edge_case_rows()]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilarityConfig(3, 90), 600_000),
        (SimilarityConfig(3, 90), 1_500),
        (SimilarityConfig(5, 80), 4_000),
    ],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, tile_shingles):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile_shingles)
    rows = make_corpus()
    result_df = jaccard_components(
        add_conflicting_columns(documents(spark, rows)), similarity
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force_jaccard_clusters(
        rows, similarity
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose(random.Random(0), 200)
    other_text = prose(random.Random(1), 50)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text),
        *[(4, other_text)] * 2,
        (None, text),
        (6, None),
    ]
    corpus_df = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    expected = [(2, text), (4, other_text), (None, text), (6, None)]
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
