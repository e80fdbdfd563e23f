"""Tests for row-level column functions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from swipewatch.functions import features, risk
from swipewatch.functions.json_text import is_json_object
from swipewatch.functions.numeric import in_cents, rounded
from swipewatch.functions.times import history_time, parse_timestamp
from swipewatch.operators.messages import decode_messages
from swipewatch.sources.tables import from_records
from tests.support import NAN, collect_rows


def apply(spark, function, values, value_type="double"):
    df = from_records(spark, [{"x": value} for value in values], f"x {value_type}")
    return [row["y"] for row in collect_rows(df.select(function(col("x")).alias("y")))]


def test_risk_level_is_set_before_rounding(spark):
    probabilities = [0.45, 0.4499999, 0.8, 0.79996]
    assert apply(spark, risk.risk_level, probabilities) == [
        "MEDIUM",
        "LOW",
        "HIGH",
        "MEDIUM",
    ]
    assert apply(spark, rounded, probabilities) == [0.45, 0.45, 0.8, 0.8]


def test_rounds_half_to_even(spark):
    assert apply(spark, rounded, [1 / 32, 3 / 32, -1 / 32]) == [0.0312, 0.0938, -0.0312]


def test_is_probability_rejects_nan_and_out_of_range_values(spark):
    assert apply(spark, risk.is_probability, [0.0, 1.0, 1.01, NAN]) == [
        True,
        True,
        False,
        False,
    ]


def test_velocity_score_is_capped_for_gaps_under_thirty_seconds(spark):
    assert apply(spark, features.velocity_score, [0, 10, 30, 60, 7200]) == [
        120,
        120,
        120,
        60,
        0.5,
    ]


def test_night_hours(spark):
    is_night = apply(spark, features.is_night, list(range(24)), "int")
    assert [hour for hour in range(24) if is_night[hour]] == [0, 1, 2, 3, 4, 5, 22, 23]


@pytest.mark.parametrize(
    ("overall_mean", "expected"), [(20.0, [2, 50, 0, 5]), (0.0, [2, 50, 0, 0])]
)
def test_amount_ratio_is_clipped_and_handles_zero_means(spark, overall_mean, expected):
    ratios = apply(
        spark,
        lambda mean: features.amount_ratio(lit(100.0), mean, overall_mean),
        [50, 1, -5, 0],
    )
    assert ratios == expected


def test_in_cents_sums_exactly_and_preserves_fractional_cents(spark):
    cents = apply(spark, in_cents, [0.1, 0.2, -0.3, 0.125])
    assert (sum(cents[:3]), cents[3]) == (0, 12.5)


def test_history_time_preserves_milliseconds(spark):
    expected = [
        datetime(2024, 1, 1, 0, 0, 1, 1000),
        datetime(2023, 12, 31, 23, 59, 59, 500_000),
    ]
    assert apply(spark, history_time, [1.001, -0.5]) == expected


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = [
        "2024-02-29T10:00:00Z",
        "2024-02-29 10:00:00",
        "2024-02-29T15:30:00.000+05:30",
        "2024-02-29 08:00:00-02:00",
    ]
    invalid = [
        "2023-02-29T10:00:00",
        "2024-02-29",
        "now",
        " 2024-02-29 10:00:00",
        "2024-02-29T10:00:00Z\n",
        "",
        None,
    ]
    expected = [datetime(2024, 2, 29, 10)] * len(valid) + [None] * len(invalid)
    assert apply(spark, parse_timestamp, valid + invalid, "string") == expected


def test_is_json_object_requires_single_well_formed_object(spark):
    # Synthetic payloads that are deliberately malformed or not JSON objects.
    invalid = [
        '{"a":1}x',
        '{"a":1}{"a":1}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid += [
        '{"a":1,}',
        '{"a":"}',
        '{"a":"\\x"}',
        '{"a":"\t"}',
        "[{}]",
        "1",
        "null",
        "",
        " ",
        None,
    ]
    valid = [
        "{}",
        ' {"a": "}"}\n',
        '{"a":{"b":[1,{}]}}',
        '{"a":1e999}',
        '{"a":123456789012345678901234567890123456789012}',
    ]
    expected = [False] * len(invalid) + [True] * len(valid)
    assert apply(spark, is_json_object, invalid + valid, "string") == expected
    messages_df = from_records(
        spark, [{"payload": text} for text in invalid + valid], "payload string"
    )
    assert [
        row["is_object"] for row in collect_rows(decode_messages(messages_df))
    ] == expected


def test_invalid_field_does_not_affect_other_fields(spark):
    payload = (
        '{"Amount": {"region": "inner"}, "hour_of_day": 3.0, "account_age_days": 2147483648, "amount": 5,'
        ' "transaction_id": 17, "account_id": true, "Region": "no", "region": "europe"}'
    )
    (row,) = collect_rows(
        decode_messages(
            from_records(spark, [{"payload": payload}], "payload string")
        ).drop("payload")
    )
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    assert non_null_fields == {
        "is_object": True,
        "transaction_id": "17",
        "account_id": "true",
        "region": "europe",
    }
