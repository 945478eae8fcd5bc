"""Tests for hot key detection, correctness under data skew, and physical plans."""

import pytest
from pyspark.sql.functions import col, count, desc, lit

from settlekit import Books
from settlekit.cli import discover_jobs
from settlekit.operators.changes import get_current_state
from settlekit.operators.matching import RESULT_COLUMNS
from settlekit.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    GroupWindows,
    HotKeys,
    SlicedGroupWindows,
    find_hot_keys,
    lookup,
    apply_per_group,
)
from tests.costs import costs
from tests.oracle import collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return skewed rows: one third with key 0, one third with a null key, the rest across many keys."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE 1 + id % 1000 END AS key",
        "CASE WHEN id % 5000 = 4999 THEN id END AS rare",
    )


def test_detects_hot_keys_from_sample(skewed, settings):
    settings({HOT_KEY_ROWS_SETTING: 1_000})
    hot_keys = find_hot_keys(skewed, "key")
    assert collect_sorted_rows(hot_keys.split(skewed)[1].select("key").distinct()) == [
        (0,),
        (None,),
    ]
    assert not find_hot_keys(skewed, "id")


def test_rejects_hot_keys_with_mismatched_columns(skewed):
    with pytest.raises(ValueError):
        apply_per_group(skewed, ["key"], lambda windows, df: df, HotKeys(("id",)))


def test_sliced_windows_match_standard_windows(skewed, settings):
    settings({HOT_KEY_ROWS_SETTING: 1_000})
    window_types = []

    def add_window_columns(windows, df):
        window_types.append(type(windows))
        df = windows.running(
            df,
            [desc("id")],
            totals={"place": lit(1), "rare_total": col("rare")},
            previous={"last_rare": col("rare")},
            following={"next_id": col("id")},
        )
        return windows.overall(df, size=count("*"))

    sliced = apply_per_group(skewed, ["key"], add_window_columns)
    assert window_types == [GroupWindows, SlicedGroupWindows]
    assert collect_sorted_rows(sliced) == collect_sorted_rows(
        add_window_columns(GroupWindows(("key",)), skewed)
    )


def test_slicing_collects_only_small_sample_to_driver(spark, settings):
    settings({HOT_KEY_ROWS_SETTING: 10_000, "spark.sql.shuffle.partitions": 25})
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "0 AS key", "sha2(string(id), 512) AS id"
    )
    with costs(spark) as metrics:
        ranked = SlicedGroupWindows(("key",)).running(
            df, ["id"], totals={"place": lit(1)}
        )
    assert [rank for _, rank in collect_sorted_rows(ranked, "id", "place")] == list(
        range(1, 30_001)
    )
    assert metrics["resultSize"] < 30_000 * 128 / 10


def test_lookup_uses_aqe_skew_join_when_broadcast_is_disabled(spark, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS n", "id * (id % 2) AS key"
    )
    change_log = spark.range(1_000).selectExpr(
        "id", "id % 500 AS key", "'I' AS op", "id AS changed_at"
    )
    joined = lookup(df, get_current_state(change_log, "key"), "key")
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined)


def test_ledger_shuffles_each_side_once_and_prunes_description_column(
    spark, data_dir, settings
):
    settings({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": 1_000})
    plan = get_physical_plan(
        Books(spark, str(data_dir / "sf0.001")).ledger().select(*RESULT_COLUMNS)
    )
    assert plan.count("Exchange") == 2
    assert "description" not in plan


def test_ledger_uses_broadcast_join_for_hot_keys(
    spark, awkward_dir, eager_for_hot_keys, settings
):
    settings(NO_BROADCAST_CONF)
    books = Books(spark, awkward_dir)
    assert len(books.hot_settled_ids.hashes) == 1
    assert "BroadcastHashJoin" in get_physical_plan(books.ledger())


@pytest.mark.parametrize(
    "name",
    [
        "audit_stored_results",
        "discrepancy_trend",
        "merchant_at_transaction_time",
        "open_balance_rollforward",
        "rule_sensitivity",
        "settlement_cohorts",
    ],
)
def test_range_and_calendar_jobs_avoid_cross_joins_and_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, awkward_dir))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Pandas")
        if operator in plan
    ]
