import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, size

from settlekit.llm import substrings
from settlekit.llm.expressions import split_words
from settlekit.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    add_conflicting_columns,
    words,
)


def brute_force_substring_dedup(rows: list[tuple], k: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(words(text)[offset:] for offset in range(k)), strict=False))

    ngram_counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    results = []
    for doc_id, text in rows:
        starts = [
            pos for pos, ngram in enumerate(get_ngrams(text)) if ngram_counts[ngram] > 1
        ]
        removed_positions = {start + offset for start in starts for offset in range(k)}
        retained_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words(text)),
                len(removed_positions),
                " ".join(retained_words),
                sorted(removed_positions),
            )
        )
    return to_sorted_tuples(results)


def run_substring_dedup(spark, rows: list[tuple], k: int) -> list[tuple]:
    results = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows)), k
    ).collect()
    return to_sorted_tuples(
        (
            *row[:4],
            [
                start + offset
                for start, length in row.removed_spans
                for offset in range(length)
            ],
        )
        for row in results
    )


def make_corpus() -> list[tuple]:
    """Build a corpus with partial overlaps, near-duplicates, periodic and low-vocabulary texts."""
    rng = random.Random(5)
    passage = words(prose(rng, 120))
    texts = [apply_random_edits(rng, " ".join(passage), 2) for _ in range(25)]
    for length in (34, 35, 36, 60, 90):
        shared = " ".join(f"w{length}x{n}" for n in range(length))
        excerpt = " ".join(passage[rng.randrange(30) :][:length])
        texts += [
            f"{prose(rng, 20)} a {shared} b {excerpt}",
            f"c {shared}\nd {prose(rng, 50)}",
        ]
    texts += [
        (prose(rng, period) + " ") * (100 // period + 1) for period in (1, 2, 7, 40, 70)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(30)]
    return [*enumerate(texts), (500, texts[0]), *edge_case_rows()]


@pytest.mark.parametrize("k", [2, 6, 35])
def test_substring_dedup_matches_brute_force(spark, k):
    assert run_substring_dedup(spark, make_corpus(), k) == brute_force_substring_dedup(
        make_corpus(), k
    )


@pytest.mark.parametrize("k", [6, 35])
def test_verification_is_exact_when_every_ngram_is_a_candidate(spark, monkeypatch, k):
    def select_all_spans(texts_df, k):
        edges = (size(split_words(col("text"))) - k + 1).cast("long").alias("edges")
        spans_df = texts_df.select("key", lit(0).cast("long").alias("start"), edges)
        return spans_df.filter("edges > 0").distinct()

    monkeypatch.setattr(substrings, "_suspect_stretches", select_all_spans)
    assert run_substring_dedup(spark, make_corpus(), k) == brute_force_substring_dedup(
        make_corpus(), k
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "nothing repeats here")]])
def test_removes_nothing_without_duplicates(spark, rows):
    assert run_substring_dedup(spark, rows, 3) == brute_force_substring_dedup(rows, 3)
