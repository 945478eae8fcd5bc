import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from settlekit.llm.mixing import (
    MixtureLevel,
    Mixture,
    compute_leaf_budgets,
    mix_sources,
)
from settlekit.operators.frames import create_small_df
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    uses_python_udf,
    add_conflicting_columns,
    words,
)

LEVELS = (
    MixtureLevel("lang", {"en": 1, "de": 1, "xx": 0}),
    MixtureLevel("source", {"b": 3}),
)


@pytest.mark.parametrize(
    ("supply", "ratio", "expected"),
    [
        ((1000, 1000, 1000, 1000), 0.2, (100, 300, 100, 300)),
        ((1000, 50, 1000, 1950), 0.2, (350, 50, 100, 300)),
        ((30, 50, 1000, 2920), 0.2, (30, 50, 180, 540)),
        ((30, 50, 10, 10), 5.0, (30, 50, 10, 10)),
        ((100, 100, 100, 100), 0.0275, (1, 5, 1, 4)),
    ],
    ids=[
        "plenty",
        "sibling fills in",
        "ancestor fills in",
        "too little",
        "whole tokens",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, supply, ratio, expected
):
    paths = [["en", "a"], ["en", "b"], ["de", "a"], ["de", "b"]]
    leaves_df = create_small_df(
        spark, zip(paths, supply, strict=True), "path array<string>, tokens long"
    )
    budget_rows = compute_leaf_budgets(leaves_df, Mixture(LEVELS, ratio)).collect()
    budget_by_path = {tuple(row.path): row.budget for row in budget_rows}
    budgets = [budget_by_path[tuple(path)] for path in paths]
    assert sum(budgets) == sum(expected)
    assert budgets == pytest.approx(expected, abs=0 if sum(expected) > 11 else 1)


def test_each_leaf_samples_shortest_prefix_of_seeded_epochs(spark):
    rng = random.Random(0)
    sizes = {("en", "a"): 2_000, ("en", "b"): 600, ("de", "a"): 700, ("xx", "a"): 50}
    leaves = [leaf for leaf, size in sizes.items() for _ in range(size)]
    rows = [(n, prose(rng, rng.randint(1, 9)), *leaf) for n, leaf in enumerate(leaves)]
    corpus_df = documents(spark, rows)
    mixed_df = mix_sources(corpus_df, Mixture(LEVELS, max_epochs=4, seed=9))

    total_tokens = sum(len(words(row[1])) for row in rows)
    sampled_rows = mixed_df.collect()
    doc_hash = xxhash64("doc_id", "text")
    epoch_hashes = [
        xxhash64(lit(9), lit(epoch).cast("long"), doc_hash) for epoch in range(4)
    ]
    hashed_rows = corpus_df.withColumn("draws", array(*epoch_hashes)).collect()
    for leaf, share in {
        ("en", "a"): 1 / 8,
        ("en", "b"): 3 / 8,
        ("de", "a"): 1 / 2,
    }.items():
        sampling_order = sorted(
            (epoch, row.draws[epoch] % 2**64, row.doc_id)
            for row, epoch in itertools.product(hashed_rows, range(4))
            if (row.lang, row.source) == leaf
        )
        leaf_rows = [row for row in sampled_rows if (row.lang, row.source) == leaf]
        prefix = [
            (epoch, doc_id) for epoch, _, doc_id in sampling_order[: len(leaf_rows)]
        ]
        assert sorted((row.epoch, row.doc_id) for row in leaf_rows) == sorted(prefix)
        assert -2 < sum(row.n_tokens for row in leaf_rows) - share * total_tokens < 11
    assert all(row.lang != "xx" for row in sampled_rows)
    assert not uses_python_udf(mixed_df)


def test_handles_edge_case_rows_when_budget_exceeds_corpus(spark):
    rows = edge_case_rows()
    corpus_df = add_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(corpus_df, Mixture(LEVELS, budget_ratio=10, max_epochs=2))
    assert mixed_df.columns == corpus_df.columns
    expected = [
        (doc_id, text, len(words(text)), epoch)
        for doc_id, text in rows
        if words(text)
        for epoch in (0, 1)
    ]
    actual = mixed_df.collect()
    assert to_sorted_tuples(
        (r.doc_id, r.text, r.n_tokens, r.epoch) for r in actual
    ) == to_sorted_tuples(expected)
    assert Counter(row.path for row in actual) == {"extra": len(expected)}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), Mixture(LEVELS)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
