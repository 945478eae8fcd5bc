"""Tests that compare the corpus queries with their reference SQL."""

import random

import pytest

from settlekit.llm import queries, reference_sql
from settlekit.llm.recipe import read_table
from tests.llm.corpus import documents, apply_random_edits, edge_case_texts, prose
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def corpus_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write the sample corpus plus synthetic single-host edge cases and a near-duplicate chain."""
    rng = random.Random(0)
    output_dir = tmp_path_factory.mktemp("corpus")
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    synthetic_docs = [(text, "odd") for text in edge_case_texts()] + [
        (text, None) for text in edit_chain
    ]
    rows = [
        (-n, text, None, source) for n, (text, source) in enumerate(synthetic_docs, 1)
    ]
    sample_df = read_table(spark, str(data_dir / "sf0.01"), "documents")
    sample_df.unionByName(documents(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["host_quality_rules", "jaccard_groups", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    result_df = getattr(queries, name)(spark, corpus_dir)
    assert (
        assert_matches_sql(result_df, corpus_dir, getattr(reference_sql, name.upper()))
        > 1_000
    )
