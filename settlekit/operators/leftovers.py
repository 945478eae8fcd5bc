"""Second-pass reconciliation of records that could not be matched by id.

A processor sometimes reports a payment under the wrong id, leaving both the transaction and the
settlement unmatched. A transaction and a settlement form a *candidate pair* if merchant and
currency are equal, the amounts are at most a cent apart and the settlement follows within
`MAX_LAG_SECONDS`.
"""

import itertools
import operator
from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from settlekit.domain import SETTLED
from settlekit.functions.labels import is_true
from settlekit.functions.measures import has_status
from settlekit.functions.money import from_cents, to_cents
from settlekit.functions.times import DAY
from settlekit.operators.frames import first_per_key, prefix_columns, union_all
from settlekit.operators.settlements import get_first_settlements
from settlekit.operators.skew import (
    GroupWindows,
    find_hot_keys,
    lookup,
    apply_per_group,
    with_group_aggregates,
    with_running_values,
)
from settlekit.storage.scratch import Materializer, interim_storage, materialize

MAX_LAG_SECONDS = 7 * DAY

# Approximate maximum number of rows from each side per salted join key.
TILE_SIZE = 1_000

ACCOUNT_KEYS = ("merchant_id", "currency")
AMOUNT_KEYS = (*ACCOUNT_KEYS, "cents")
BLOCKING_KEYS = (*ACCOUNT_KEYS, "met_cents", "period")
SEGMENT_KEYS = (*ACCOUNT_KEYS, "chain", "pauses")
PAIR_SCHEMA = (
    "internal_id string, processor_id string, merchant_id string, currency string,"
    " internal_cents bigint, processor_cents bigint, lag_seconds bigint"
)


def get_unmatched_records(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return transactions without a valid line, and first settlements without a transaction.

    Both are materialized to scratch storage with a common schema: `id`, `is_internal`, merchant,
    currency, the amount in `cents` and the timestamp `at` in epoch seconds.
    """

    def normalize_side(
        df: DataFrame, timestamp_col: str, is_eligible: Column, side: str
    ) -> DataFrame:
        cents = to_cents(col("amount")).alias("cents")
        event_time = unix_seconds(timestamp_col).alias("at")
        details = struct(*ACCOUNT_KEYS, cents, event_time, is_eligible.alias("usable"))
        return df.select(col("transaction_id").alias("id"), details.alias(side))

    internal = normalize_side(transactions, "created_at", lit(True), "internal")
    processor = normalize_side(
        get_first_settlements(lines), "settled_at", has_status(SETTLED), "processor"
    )
    unmatched = (
        internal.join(processor, "id", "full")
        .where(col("internal").isNull() | col("processor").isNull())
        .withColumn("details", coalesce("internal", "processor"))
        .select("id", col("processor").isNull().alias("is_internal"), "details.*")
    )
    return materialize(
        unmatched.where(col("usable") & isnotnull("merchant_id")).drop("usable")
    )


def _format_pairs(pairs: DataFrame) -> DataFrame:
    internal_cents = col("internal_cents")
    processor_cents = col("processor_cents")
    return pairs.select(
        "internal_id",
        "processor_id",
        *ACCOUNT_KEYS,
        from_cents(internal_cents).alias("internal_amount"),
        from_cents(processor_cents).alias("processor_amount"),
        from_cents(F.abs(internal_cents - processor_cents)).alias("difference"),
        "lag_seconds",
    )


def _salt_and_replicate(blocked: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Salt both sides of each block (`slot`) and replicate rows across the other side's salts.

    Blocks with rows on only one side are dropped.
    """
    side_filters = {
        "internal_part": col("is_internal"),
        "processor_part": ~col("is_internal"),
    }
    bucket_counts = blocked.groupBy("slot").agg(
        *[
            ceil(count_if(is_side) / rows_per_bucket).alias(name)
            for name, is_side in side_filters.items()
        ]
    )
    salted = lookup(
        blocked, bucket_counts.where(least(*side_filters) > 0), "slot", "inner"
    )
    for name, is_side in side_filters.items():
        row_salt = array(pmod(xxhash64("id"), name))
        all_salts = sequence(lit(0), col(name) - 1)
        salted = salted.withColumn(
            name, explode(when(is_side, row_salt).otherwise(all_salts))
        )
    return salted


def find_candidate_pairs(records: DataFrame, tile_side: int = TILE_SIZE) -> DataFrame:
    """Return all candidate pairs of unmatched records, ranked per settlement.

    Amount and time are blocking keys, so a settlement is compared only with transactions of three
    amounts over two weeks, and the cost scales with the output size. Frequent amounts are salted
    in proportion to their row counts, so the pairs per join key stay bounded as the data grows.
    """
    cents = col("cents")
    period = floor(col("at") / MAX_LAG_SECONDS)
    is_internal = col("is_internal")
    amounts = when(is_internal, array(cents)).otherwise(sequence(cents - 1, cents + 1))
    periods = when(is_internal, array(period)).otherwise(array(period - 1, period))
    blocked = (
        records.withColumn("met_cents", explode(amounts))
        .withColumn("period", explode(periods))
        .withColumn("slot", xxhash64(*BLOCKING_KEYS))
    )
    join_keys = [*BLOCKING_KEYS, "internal_part", "processor_part"]
    lag = col("processor_at") - col("internal_at")
    with interim_storage(records.sparkSession) as store:
        salted = store(_salt_and_replicate(blocked, tile_side))
        internal, processor = (
            salted.where(is_side).select(
                *join_keys, *prefix_columns(side, "id", "cents", "at")
            )
            for side, is_side in (
                ("internal", is_internal),
                ("processor", ~is_internal),
            )
        )
        # Force a sort-merge join: with a broadcast, the few tasks that read the other side would
        # generate all the pairs.
        joined = processor.join(internal.hint("merge"), join_keys).withColumn(
            "lag_seconds", lag
        )
        pairs = materialize(
            _format_pairs(joined.where(lag.between(0, MAX_LAG_SECONDS)))
        )

    def rank_candidates(windows: GroupWindows, df: DataFrame) -> DataFrame:
        order_by = ["difference", "lag_seconds", "internal_id"]
        df = windows.running(df, order_by, totals={"rank_no": lit(1)})
        return windows.overall(df, options=count("*"))

    counted = with_group_aggregates(pairs, ["internal_id"], claims=count("*"))
    ranked = apply_per_group(
        counted, ["processor_id"], rank_candidates, find_hot_keys(pairs, "processor_id")
    )
    return ranked.select(
        "processor_id",
        *pairs.drop("processor_id").columns,
        "rank_no",
        ((col("options") == 1) & (col("claims") == 1)).alias("is_unambiguous"),
    )


def match_one_to_one(records: DataFrame) -> DataFrame:
    """Greedily pair unmatched records one to one, ordered by difference, lag and then ids.

    The candidate pairs, whose number can be quadratic, are never enumerated. Among pairs of equal
    difference, taking the shortest lag first is equivalent to processing settlements in time order
    and matching each to the latest unmatched transaction. Unmatched transactions of one amount
    therefore form a stack.

    1. Match equal amounts. Each settlement pops from a single stack, so running totals resolve
       these in one step.
    2. Each remaining settlement can match the stack one cent below or above. Mutual best pairs
       are always part of the result, and are found in the same way.
    3. The remaining matches can affect each other, but not across a gap in amounts or a time gap
       longer than the maximum lag. Split at those gaps and sweep each segment once in time order.
    """
    with interim_storage(records.sparkSession) as store:
        exact = store(
            _match_stack_tops(
                records.withColumn("stack", col("cents")), store, pops=True
            )
        )
        remaining = store(_exclude_matched(records, exact))
        mutual_best = store(_find_mutual_best_pairs(remaining, store))
        sweep_pairs = _sweep_line_match(
            _assign_match_segments(
                store(_exclude_matched(remaining, mutual_best)), store
            )
        )
        return materialize(_format_pairs(union_all([exact, mutual_best, sweep_pairs])))


def _exclude_matched(records: DataFrame, pairs: DataFrame) -> DataFrame:
    matched_ids = pairs.select(
        explode(array("internal_id", "processor_id")).alias("id")
    )
    return records.join(matched_ids, "id", "anti")


def _event_sort_order() -> list[Column | str]:
    """Order by time, then transactions (lowest id on top of the stack), then settlements."""
    return ["at", desc("is_internal"), when(col("is_internal"), col("id")).desc(), "id"]


def _match_stack_tops(events: DataFrame, store: Materializer, pops: bool) -> DataFrame:
    """Pair each settlement with the transaction on top of its `stack`, if within the maximum lag.

    Transactions push; settlements pop if `pops` is true and peek otherwise. As in bracket
    matching, the top is the latest preceding transaction at the settlement's depth.
    """
    is_internal = col("is_internal")
    depth_delta = when(is_internal, 1).otherwise(-1 if pops else 0)
    stack_keys = [*ACCOUNT_KEYS, "stack"]
    depths = with_running_values(
        events, stack_keys, _event_sort_order(), totals={"depth": depth_delta}
    )
    levels = store(
        depths.withColumn("depth", greatest("depth", col("depth") - depth_delta))
    )
    pushed = when(is_internal, struct("id", "at"))
    with_top = with_running_values(
        levels, [*stack_keys, "depth"], _event_sort_order(), previous={"top": pushed}
    )
    lag = col("at") - col("top.at")
    return with_top.where(~is_internal & (lag <= MAX_LAG_SECONDS)).select(
        col("top.id").alias("internal_id"),
        col("id").alias("processor_id"),
        *ACCOUNT_KEYS,
        col("stack").alias("internal_cents"),
        col("cents").alias("processor_cents"),
        lag.alias("lag_seconds"),
    )


def _find_mutual_best_pairs(records: DataFrame, store: Materializer) -> DataFrame:
    """Return the pairs, one cent apart, in which each record is the other's best match."""
    cents = col("cents")
    stacks = when(col("is_internal"), array(cents)).otherwise(
        array(cents - 1, cents + 1)
    )
    candidates = _match_stack_tops(
        records.withColumn("stack", explode(stacks)), store, pops=False
    )
    best_per_settlement = first_per_key(
        candidates, ["processor_id"], ["lag_seconds", "internal_id"]
    )
    return best_per_settlement.intersect(
        first_per_key(candidates, ["internal_id"], ["lag_seconds", "processor_id"])
    )


def _assign_match_segments(records: DataFrame, store: Materializer) -> DataFrame:
    """Add `chain` (a run of consecutive amounts) and `pauses` (its running count of long time gaps).

    Even amounts can only match odd amounts on the other side, so each run is also split by parity.
    """
    amounts = records.select(*AMOUNT_KEYS).distinct()
    hot_accounts = find_hot_keys(records, *ACCOUNT_KEYS)
    ranked = with_running_values(
        amounts, ACCOUNT_KEYS, ["cents"], hot_accounts, totals={"place": lit(1)}
    )
    amount_key = struct(*AMOUNT_KEYS).alias("price")
    cents = col("cents")
    event_time = col("at")
    chain_id = 2 * (cents - col("place")) + pmod(
        cents + col("is_internal").cast("int"), 2
    )
    with_rank = lookup(
        records.select("*", amount_key),
        ranked.select(amount_key, "place"),
        "price",
        "inner",
    )

    def count_time_gaps(windows: GroupWindows, df: DataFrame) -> DataFrame:
        df = windows.running(df, ["at", "id"], previous={"before": event_time})
        is_gap = is_true(event_time - col("before") > MAX_LAG_SECONDS)
        return windows.running(df, ["at", "id"], totals={"pauses": is_gap.cast("int")})

    with_chain = store(with_rank.select(*records.columns, chain_id.alias("chain")))
    return apply_per_group(with_chain, [*ACCOUNT_KEYS, "chain"], count_time_gaps)


def _sweep_line_match(records: DataFrame) -> DataFrame:
    """Match amounts one cent apart in time order, buffering only transactions within the maximum lag."""

    def match_segment(segment: Iterator) -> Iterator[tuple]:
        stacks, expiry_queue = defaultdict(deque), deque()
        for event in segment:
            while expiry_queue and event.at - expiry_queue[0].at > MAX_LAG_SECONDS:
                expired = expiry_queue.popleft()
                if stacks[expired.cents] and stacks[expired.cents][0] is expired:
                    stacks[expired.cents].popleft()
            if event.is_internal:
                stacks[event.cents].append(event)
                expiry_queue.append(event)
            elif tops := [
                stacks[c][-1] for c in (event.cents - 1, event.cents + 1) if stacks[c]
            ]:
                best = stacks[min(tops, key=lambda top: (-top.at, top.id)).cents].pop()
                account = (event.merchant_id, event.currency)
                yield best.id, event.id, *account, best.cents, event.cents, event.at - best.at

    def match_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        events = (event for batch in batches for event in batch.itertuples(index=False))
        segments = itertools.groupby(events, operator.attrgetter(*SEGMENT_KEYS))
        pairs = (pair for _, segment in segments for pair in match_segment(segment))
        while chunk := list(itertools.islice(pairs, 10_000)):
            yield pd.DataFrame(chunk)

    ordered = records.repartition(*SEGMENT_KEYS).sortWithinPartitions(
        *SEGMENT_KEYS, *_event_sort_order()
    )
    return ordered.mapInPandas(match_partition, PAIR_SCHEMA)
