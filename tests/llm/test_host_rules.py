import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from settlekit.llm.host_rules import (
    apply_host_rules,
    extract_host,
    fit_beta_prior,
    evaluate_documents,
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


def compute_reference_signals(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "#| ", " \n", "😀 "]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ] + edge_case_rows()
    result_df = apply_host_rules(
        add_conflicting_columns(documents(spark, rows)), col("source")
    )
    expected = [
        (
            doc_id,
            *compute_reference_signals(text),
            not compute_reference_signals(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(row[:8] for row in result_df.collect()) == to_sorted_tuples(
        expected
    )


def test_drops_clean_documents_from_bad_hosts_unless_sample_is_small(spark):
    rng = random.Random(1)
    host_stats = {f"good{n}": (n % 6, 40) for n in range(30)} | {
        "spam": (36, 40),
        "tiny": (2, 3),
    }
    rows = [
        (None, "too short" if n < num_failed else prose(rng, 40), "en", host)
        for host, (num_failed, num_docs) in host_stats.items()
        for n in range(num_docs)
    ]
    result_df = apply_host_rules(documents(spark, rows), col("source"))
    kept_counts = Counter(row.host for row in result_df.filter("kept").collect())
    assert (kept_counts["spam"], kept_counts["tiny"], kept_counts["good5"]) == (
        0,
        1,
        35,
    )


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3_000)
    counts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(4, 16, 3_000)).tolist(),
        strict=True,
    )
    prior = fit_beta_prior(
        create_small_df(spark, counts, "documents long, failures long")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = [
        ("https://WWW.Example.org/a?b",),
        ("http://m.example.net",),
        ("no url",),
        (None,),
    ]
    actual = (
        create_small_df(spark, urls, "url string")
        .select(extract_host(col("url")))
        .collect()
    )
    assert [row[0] for row in actual] == ["example.org", "example.net", None, None]


def test_handles_empty_input_and_avoids_python_udfs(spark):
    assert apply_host_rules(documents(spark, []), col("source")).count() == 0
    assert not uses_python_udf(
        evaluate_documents(documents(spark, [(1, "a")]), col("source"))
    )
