"""Decode raw JSON transaction messages into typed records, and encode stored transactions as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, expr, hour, lit, when

from swipewatch.functions.json_text import (
    computed_once,
    to_json_object,
    parse_fields,
    with_json_fields,
)
from swipewatch.functions.numeric import fill_missing, null_if_not_finite
from swipewatch.functions.times import history_time, parse_timestamp
from swipewatch.schemas import CATEGORIES, IDENTIFIERS, MESSAGE_FIELDS

RECORD_SCHEMA = (
    "transaction_id string, account_id string, merchant_category string, transaction_type string, "
    "region string, event_time timestamp, amount double, account_age_days int, hour_of_day int"
)
RECORD_COLUMNS = (
    *IDENTIFIERS,
    *CATEGORIES,
    "event_time",
    "amount",
    "account_age_days",
    "hour_of_day",
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``RECORD_COLUMNS`` from ``payload``. Unparseable values become null and never raise."""
    parsed = with_json_fields(messages, "payload", MESSAGE_FIELDS)
    return computed_once(
        parsed, "event_time", parse_timestamp(_field("timestamp"))
    ).select(
        *messages.columns,
        "is_object",
        *[_field(name).alias(name) for name in (*IDENTIFIERS, *CATEGORIES)],
        "event_time",
        null_if_not_finite(_field("Amount")).alias("amount"),
        *[_field(name).alias(name) for name in ("account_age_days", "hour_of_day")],
    )


def filter_account_activity(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a non-null account ID and event time."""
    return decode_messages(messages).filter(
        col("account_id").isNotNull() & col("event_time").isNotNull()
    )


def encode_message_payload() -> Column:
    """Serialize a stored transaction in the raw topic's format. Labels and signals are never published."""
    event_time = history_time(fill_missing("time_s"))
    return to_json_object(
        *IDENTIFIERS,
        *CATEGORIES,
        date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("timestamp"),
        fill_missing("amount").alias("Amount"),
        coalesce("account_age_days", lit(0)).alias("account_age_days"),
        hour(event_time).alias("hour_of_day"),
    )


def with_transaction_details(events: DataFrame) -> DataFrame:
    """Add the three category columns and the amount, parsed from each scored event's ``raw_transaction``.

    Producers have used both ``Amount`` and ``amount`` as the key; the first with a numeric value is used.
    """
    details_schema = ", ".join(
        [*(f"{name} string" for name in CATEGORIES), "Amount double"]
    )
    fallback_amount = when(
        col("is_object"),
        parse_fields(col("raw_transaction"), "amount double")["amount"],
    )
    return with_json_fields(events, "raw_transaction", details_schema).select(
        *events.columns,
        *[_field(name).alias(name) for name in CATEGORIES],
        coalesce(_field("Amount"), fallback_amount).alias("amount"),
    )


def _field(name: str) -> Column:
    return expr(f"IF(is_object, _fields.{name}, NULL)")
