"""Tests for scalar column expressions."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from settlekit.functions import csv_text, identifiers, money, times
from settlekit.functions.draws import deterministic_uniform
from settlekit.operators.frames import create_small_df
from tests.oracle import collect_sorted_rows


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, dtype: str = "string") -> None:
        input_df = create_small_df(
            spark, [(value,) for value in expected], f"value {dtype}"
        )
        assert (
            dict(collect_sorted_rows(input_df.select("value", column_fn(col("value")))))
            == expected
        )

    return assert_outputs


def test_parses_amounts(check):
    max_amount = "9" * 16 + ".99"
    valid = {"152.30": "152.30", "152,3": "152.30", "-7": "-7", max_amount: max_amount}
    invalid = [
        "1,234",
        "1.234,56",
        "1e3",
        "NaN",
        "R$ 1",
        ".5",
        "5.",
        "+5",
        "5\n",
        "9" * 17,
        "",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    check(money.parse_amount, expected | dict.fromkeys([*invalid, None]))


def test_from_cents_returns_null_on_overflow(check):
    check(
        money.from_cents,
        {-1250: Decimal("-12.50"), 10**18: None, -(2**63): None},
        "bigint",
    )


def test_clamp_preserves_null(check):
    lower, upper = Decimal(1), Decimal(5)
    expected = {
        Decimal(0): lower,
        Decimal(3): Decimal(3),
        Decimal(9): upper,
        None: None,
    }
    check(lambda amount: money.clamp(amount, lower, upper), expected, money.MONEY_TYPE)


@pytest.mark.parametrize("parse", [times.parse_instant, times.parse_logged_instant])
def test_parses_timestamps(check, parse):
    # This wall-clock time falls in a daylight saving time (DST) gap in the session time zone.
    timestamp = datetime(2025, 9, 28, 2, 30)
    valid_utc = [f"2025-09-28T02:30:00{zone}" for zone in ("Z", "", "+00:00")]
    valid_with_offset = ["2025-09-27T23:30:00-03:00", "2025-09-28T08:00:00+05:30"]
    invalid = [
        "2025-04-31T10:00:00Z",
        "2025-04-09T24:00:00",
        "2025-04-09 10:00:00",
        "9/4/2025",
    ]
    check(
        parse,
        dict.fromkeys(valid_utc + valid_with_offset, timestamp)
        | dict.fromkeys([*invalid, None]),
    )


def test_timestamp_formatting_and_date_extraction_use_utc(check):
    # The first two map to the same wall-clock time in the session time zone (DST overlap).
    texts = ["2025-04-05T13:30:00Z", "2025-04-05T14:30:00Z", "1969-12-31T23:59:59Z"]
    check(
        lambda text: times.format_timestamp(times.parse_instant(text)),
        {t: t for t in texts},
    )
    expected_dates = {text: date.fromisoformat(text[:10]) for text in texts}
    check(lambda text: times.utc_date(times.parse_instant(text)), expected_dates)


def test_extracts_reference_date_from_file_name(check):
    valid = ["settlement_2025-04-09.csv", "feed/2024-01-01/resettlement_2025-04-09.csv"]
    invalid = [
        "settlement_latest.csv",
        "settlement_2025-04-31.csv",
        "settlement_2025-04-09.csv.gz",
    ]
    expected = dict.fromkeys(valid, date(2025, 4, 9)) | dict.fromkeys(
        [*invalid, "2025-04-09.csv"]
    )
    check(identifiers.file_reference_date, expected)


def test_upper_code_trims_only_spaces(check):
    check(
        identifiers.upper_code,
        {" merch_1 ": "MERCH_1", "\tm": "\tM", "  ": None, None: None},
    )


def test_splits_and_unquotes_csv_fields(check):
    long_field = 'ab"",' * 20_000
    check(
        lambda line: transform(csv_text.split_fields(line), csv_text.unquote),
        {
            "a,,c,": ["a", "", "c", ""],
            '"87,40","say ""hi""",""': ["87,40", 'say "hi"', ""],
            f'"{long_field}",x': [long_field.replace('""', '"'), "x"],
            '"open,b': None,
            '"closed"early,b': None,
            'stray"quote,b': None,
        },
    )


def test_deterministic_uniform_matches_md5_reference(check):
    expected = int(hashlib.md5(b"42:audit:17").hexdigest()[:8], 16) / 2**32
    check(
        lambda _: deterministic_uniform(42, "audit", "value"), {17: expected}, "bigint"
    )
