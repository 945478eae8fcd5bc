import random

import pytest

import corpus_pipeline
from settlekit.llm import recipe
from settlekit.operators.frames import create_small_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    junk,
    edge_case_rows,
    prose,
    add_conflicting_columns,
    words,
)

# The email address and the pseudonymization key are dummy test values.
EMAIL_ADDRESS = "ann.lee@mail.example.com"


@pytest.fixture(autouse=True)
def own_key(settings):
    settings({recipe.PSEUDONYM_KEY_CONF: "test key"})


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write 400 documents (every fourth is junk) plus near duplicates of clean ones (ids 400+)."""
    rng = random.Random(0)
    corpus_path = tmp_path_factory.mktemp("corpus")
    texts = [(prose if n % 4 else junk)(rng, rng.randint(120, 200)) for n in range(400)]
    texts[1] += f" {EMAIL_ADDRESS}"
    texts += [apply_random_edits(rng, text, 1) for text in texts[1:80:4]]
    rows = [
        (n, text, rng.choice(["en", "de"]), f"src{n % 3}")
        for n, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{corpus_path}/documents.parquet")
    label_rows = [(n, min(n % 4, 1)) for n in range(300)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{corpus_path}/labels.parquet")
    return str(corpus_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, out):
    pieces = corpus_pipeline.run(spark, corpus_dir, out).collect()
    filtered, deduped, masked, mixed = (
        {row.doc_id: row for row in spark.read.parquet(f"{out}/{name}").collect()}
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(filtered) == {n for n in range(420) if n % 4 or n >= 400}
    assert set(deduped) == {n for n in range(400) if n % 4}
    assert [n for n in deduped if masked[n] != deduped[n]] == [1]
    assert EMAIL_ADDRESS not in masked[1].text and masked[1].n_chars == len(
        masked[1].text
    )

    sampled_tokens, total_tokens = (
        sum(len(words(r.text)) for r in rows.values()) for rows in (mixed, masked)
    )
    assert sampled_tokens / total_tokens == pytest.approx(0.8, abs=0.03)
    assert {row.doc_id for row in pieces} == set(mixed)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["no rows", "odd rows"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, corpus_dir, name, stage, rows
):
    input_df = add_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, input_df, corpus_dir)
    actual = result_df.collect()
    assert bool(actual) == bool(rows)
    assert {row.doc_id for row in actual} <= dict(rows).keys()
    if name != "packing":
        assert result_df.dtypes == input_df.dtypes
        assert all(set(row[5:]) == {"extra"} for row in actual)
