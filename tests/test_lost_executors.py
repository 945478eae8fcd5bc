"""Tests that jobs that slice, number or iterate return the same rows after stage recomputation."""

import pytest

from settlekit.cli import discover_jobs
from settlekit.plans.reference_sql import reference_sql
from tests.faults import losing_shuffles
from tests.oracle import assert_matches_sql


@pytest.mark.usefixtures("eager_for_hot_keys")
@pytest.mark.parametrize(
    "name",
    [
        "reconcile_ledger",
        "merchant_statement",
        "match_leftovers_one_to_one",
        "merchant_ownership_groups",
    ],
)
def test_job_matches_reference_sql_after_shuffle_data_loss(spark, awkward_dir, name):
    with losing_shuffles(spark):
        assert_matches_sql(
            discover_jobs()[name](spark, awkward_dir), awkward_dir, reference_sql(name)
        )
