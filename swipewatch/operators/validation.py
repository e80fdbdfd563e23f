"""Record validation. A rule set maps each required field to a missing-value check and an optional range check."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from swipewatch.functions.json_text import is_json_object
from swipewatch.functions.numeric import null_if_missing
from swipewatch.functions.risk import RISK_LEVELS
from swipewatch.schemas import CATEGORIES, IDENTIFIERS


@dataclass(frozen=True)
class ValidationRule:
    """Failure conditions for a field. The two conditions are mutually exclusive."""

    missing: Column
    out_of_range: Column


def required_rule(column: str, is_allowed: Column | None = None) -> ValidationRule:
    value = col(column)
    return ValidationRule(
        value.isNull(),
        lit(False) if is_allowed is None else value.isNotNull() & ~is_allowed,
    )


def range_rule(
    column: str, low: float = float("-inf"), high: float = float("inf")
) -> ValidationRule:
    value = null_if_missing(column)
    return ValidationRule(value.isNull(), ~value.between(low, high))


def transaction_rules() -> dict[str, ValidationRule]:
    """Return the rules for transactions submitted for scoring, sorted by field name."""
    required_fields = (*IDENTIFIERS, *CATEGORIES, "event_time", "weekend_flag")
    unbounded_fields = ("txn_velocity_score", "region_risk_score", "amount_zscore")
    non_negative_fields = (
        "amount",
        "account_age_days",
        "previous_txn_count",
        "merchant_txn_count",
        "avg_spend_rolling",
        "amount_to_avg_ratio",
        "time_delta_seconds",
    )
    rules = {
        **{name: required_rule(name) for name in required_fields},
        **{name: range_rule(name) for name in unbounded_fields},
        **{name: range_rule(name, low=0) for name in non_negative_fields},
        "hour_of_day": range_rule("hour_of_day", 0, 23),
    }
    return {name: rules[name] for name in sorted(rules)}


def message_rules() -> dict[str, ValidationRule]:
    """Return the rules for decoded raw messages, using the wire format's field names and order."""
    return {
        **{name: required_rule(name) for name in (*IDENTIFIERS, *CATEGORIES)},
        "timestamp": required_rule("event_time"),
        "Amount": range_rule("amount", low=0),
        "account_age_days": range_rule("account_age_days", low=0),
        "hour_of_day": range_rule("hour_of_day", 0, 23),
    }


def scored_event_rules() -> dict[str, ValidationRule]:
    """Return the rules for scored events.

    The risk level is not checked against the probability, because it was assigned before rounding.
    """
    return {
        "fraud_probability": range_rule("fraud_probability", 0, 1),
        "latency_ms": range_rule("latency_ms", low=0),
        "raw_transaction": required_rule(
            "raw_transaction", is_json_object(col("raw_transaction"))
        ),
        "risk_level": required_rule("risk_level", col("risk_level").isin(*RISK_LEVELS)),
    }


def validate(df: DataFrame, rules: Mapping[str, ValidationRule]) -> DataFrame:
    """Add ``valid`` and ``failed_fields``, which lists the failing fields in the order of ``rules``."""
    failures = {name: rule.missing | rule.out_of_range for name, rule in rules.items()}
    failed_fields = array_compact(
        array(*[when(failed, name) for name, failed in failures.items()])
    )
    return df.withColumns(
        {"valid": ~reduce(or_, failures.values()), "failed_fields": failed_fields}
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``validate`` into valid and invalid rows. Invalid rows keep ``failed_fields``."""
    return df.filter("valid").drop("valid", "failed_fields"), df.filter(
        ~col("valid")
    ).drop("valid")


def combine_validation_results(
    valid_df: DataFrame, invalid_df: DataFrame, id_column: str
) -> DataFrame:
    """Union both outputs of ``split_valid``, returning each row's id, ``valid`` and ``failed_fields``."""
    valid_results = valid_df.select(
        id_column,
        lit(True).alias("valid"),
        array().cast("array<string>").alias("failed_fields"),
    )
    return valid_results.union(
        invalid_df.select(id_column, lit(False), "failed_fields")
    )


def count_failures(
    df: DataFrame, rules: Mapping[str, ValidationRule], period_column: str
) -> DataFrame:
    """Count missing and out-of-range values per field and period, omitting combinations with no failures."""
    field_counts = [
        struct(
            lit(name).alias("field_name"),
            count_if(rule.missing).alias("missing_count"),
            count_if(rule.out_of_range).alias("range_count"),
        )
        for name, rule in rules.items()
    ]
    failure_count = col("missing_count") + col("range_count")
    return (
        df.groupBy(period_column)
        .agg(count("*").alias("rows"), array(*field_counts).alias("fields"))
        .select(period_column, "rows", inline("fields"))
        .filter(failure_count > 0)
        .select(
            period_column,
            "field_name",
            "missing_count",
            "range_count",
            (failure_count / col("rows")).alias("failure_rate"),
        )
    )
