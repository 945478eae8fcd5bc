"""Tests that compare one-to-one matching of unmatched records with a brute-force greedy match."""

import random

import pytest

from settlekit.operators.frames import create_small_df
from settlekit.operators.leftovers import (
    MAX_LAG_SECONDS,
    find_candidate_pairs,
    match_one_to_one,
)
from tests.oracle import collect_sorted_rows

SCHEMA = "id string, is_internal boolean, merchant_id string, currency string, cents long, at long"


def get_candidate_pairs(items: list[tuple]) -> list[tuple]:
    """Return all candidates as (amount difference, lag, internal id, processor id), best first."""
    return sorted(
        (abs(cents - other_cents), other_timestamp - timestamp, id_, other_id)
        for id_, is_internal, *join_key, cents, timestamp in items
        for other_id, other_is_internal, *other_join_key, other_cents, other_timestamp in items
        if is_internal and not other_is_internal and join_key == other_join_key
        if abs(cents - other_cents) <= 1
        and 0 <= other_timestamp - timestamp <= MAX_LAG_SECONDS
    )


def reference_greedy_match(items: list[tuple]) -> list[tuple]:
    matched_ids, matched_pairs = set(), []
    for _, _, *pair_ids in get_candidate_pairs(items):
        if matched_ids.isdisjoint(pair_ids):
            matched_ids.update(pair_ids)
            matched_pairs.append(tuple(pair_ids))
    return sorted(matched_pairs)


def make_items_with_ties(seed: int, count: int) -> list[tuple]:
    """Generate items with few distinct amounts and timestamps to force ties and boundary lags.

    Merchant B's transactions have even amounts and its settlements have odd amounts.
    """
    rng = random.Random(seed)
    items = []
    for item_id in rng.sample(range(10_000), count):
        is_internal = rng.random() < 0.5
        merchant = rng.choice("AB")
        cents = rng.choice(
            range(6) if merchant == "A" else range(not is_internal, 6, 2)
        )
        timestamp = rng.randrange(12) * MAX_LAG_SECONDS // 3 + rng.randrange(2)
        items.append((f"{item_id:04}", is_internal, merchant, "BRL", cents, timestamp))
    return items


def collect_matched_pairs(spark, items: list[tuple]) -> list[tuple]:
    pairs_df = match_one_to_one(create_small_df(spark, items, SCHEMA))
    return collect_sorted_rows(pairs_df, "internal_id", "processor_id")


def test_matches_dense_candidates_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    items = make_items_with_ties(seed=1, count=600)
    assert collect_matched_pairs(spark, items) == reference_greedy_match(items)


def test_matches_chains_with_time_gaps_near_max_lag(spark):
    items = [
        (*item[:5], 3 * item[5]) for item in make_items_with_ties(seed=2, count=300)
    ]
    assert collect_matched_pairs(spark, items) == reference_greedy_match(items)


def test_matches_long_chain_of_conflicting_pairs_with_bounded_job_count(spark):
    items = [
        (
            f"{step:04}",
            step % 2 == 0,
            "A",
            "BRL",
            step,
            10_000 + step * (1 if step % 2 else -1),
        )
        for step in range(2_001)
    ]
    assert len(get_candidate_pairs(items)) == 2_000
    spark.sparkContext.setJobGroup("long chain", "")
    assert collect_matched_pairs(spark, items) == reference_greedy_match(items)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chain")) < 60


@pytest.mark.usefixtures("eager_for_hot_keys")
def test_matches_items_with_skewed_amounts(spark):
    items = [
        (*item[:2], "A", "BRL", 990 + (item[4] == 5), item[5])
        for item in make_items_with_ties(3, 200)
    ]
    assert collect_matched_pairs(spark, items) == reference_greedy_match(items)
    candidates_df = find_candidate_pairs(
        create_small_df(spark, items, SCHEMA), tile_side=7
    )
    candidate_pairs = collect_sorted_rows(candidates_df, "internal_id", "processor_id")
    assert candidate_pairs == sorted(pair[2:] for pair in get_candidate_pairs(items))
