"""Test that operators that shuffle return the same rows when Spark recomputes their stages."""

import random

import numpy as np
import pytest

from settlekit.llm import queries
from settlekit.operators.frames import create_small_df
from tests.faults import losing_shuffles
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    apply_random_edits,
    junk,
    prose,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write texts and vectors with exact and near duplicates. Every fourth base text is junk."""
    rng = random.Random(0)
    corpus_path = tmp_path_factory.mktemp("corpus")
    texts = [(prose if n % 4 else junk)(rng, rng.randint(120, 900)) for n in range(120)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 3)) for text in texts[1:60:4] * 3
    ]
    rows = [
        (n, text, rng.choice(["en", "de"]), f"src{n % 5}")
        for n, text in enumerate(texts)
    ]

    np_rng = np.random.default_rng(0)
    vectors = np_rng.normal(size=(40, 16)).repeat(5, axis=0) + np_rng.normal(
        0, 0.2, (200, 16)
    )
    embedding_rows = [
        (n, vector, n // 100) for n, vector in enumerate(vectors.tolist())
    ]
    label_rows = [(n, min(n % 4, 1)) for n in range(120)]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_small_df(spark, label_rows, "doc_id long, quality int"),
        "embeddings": create_small_df(spark, embedding_rows, EMBEDDINGS_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_path}/{name}.parquet")
    return str(corpus_path)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.quality_scores,
        queries.host_quality_rules,
        queries.coded_token_files,
        queries.jaccard_groups,
        queries.source_mixture,
        queries.repeated_passages,
        queries.packed_sequences,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, corpus_dir, query):
    expected = to_sorted_tuples(query(spark, corpus_dir).collect())
    with losing_shuffles(spark):
        assert to_sorted_tuples(query(spark, corpus_dir).collect()) == expected
