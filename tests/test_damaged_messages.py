"""Fuzz test comparing message decoding with Python's strict JSON parser on synthetically corrupted payloads."""

import json
import math
import random
import re
from datetime import UTC, datetime

from swipewatch.operators.messages import decode_messages
from swipewatch.sources.tables import from_records
from tests.support import collect_rows

VALID_PAYLOAD = json.dumps(
    {
        "transaction_id": "t1",
        "region": "océanie",
        "timestamp": "2024-02-28T23:59:01.25+05:30",
        "Amount": 12.5,
        "extra": [1, "x"],
        "account_age_days": 400,
        "account_id": "a",
        "hour_of_day": 3,
    },
    ensure_ascii=False,
)
MUTATION_FRAGMENTS = [
    *'{}[]",:\\ \t\n\0-+.e019TZé\ufeff',
    "",
    "",
    "null",
    "true",
    "NaN",
    "{}",
    "[]",
    "\\u00e9",
    "1e400",
    "/**/",
]
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def generate_corrupted_payload(rng):
    text = VALID_PAYLOAD
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(MUTATION_FRAGMENTS)
            + text[start + rng.choice([0, 1, 1, 3, 4]) :]
        )
    return text


def parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_timestamp(text):
    try:
        parsed = datetime.fromisoformat(re.fullmatch(TIMESTAMP_PATTERN, text)[0])
    except (TypeError, ValueError):
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def find_mismatches(row):
    fields = parse_json_object(row["payload"])
    get_field = (fields or {}).get
    is_number = type(get_field("Amount")) in (int, float) and math.isfinite(
        get_field("Amount")
    )
    expected = {
        "is_object": fields is not None,
        "event_time": parse_timestamp(get_field("timestamp")),
        "amount": get_field("Amount") if is_number else None,
        **{
            name: get_field(name) if type(get_field(name)) is int else None
            for name in ("account_age_days", "hour_of_day")
        },
        **{
            name: get_field(name)
            for name in ("account_id", "region")
            if isinstance(get_field(name), str | None)
        },
    }
    return {
        name: (row[name], value)
        for name, value in expected.items()
        if row[name] != value
    }


def test_decoding_corrupted_messages_matches_python_json_parser(spark):
    rng = random.Random(11)
    payloads = [generate_corrupted_payload(rng) for _ in range(30_000)] + [
        '{"a":' + "[" * 5_000
    ]
    rows = collect_rows(
        decode_messages(
            from_records(
                spark, [{"payload": text} for text in payloads], "payload string"
            )
        )
    )
    assert 0.2 < sum(row["is_object"] for row in rows) / len(payloads) < 0.8
    assert [
        (find_mismatches(row), row["payload"]) for row in rows if find_mismatches(row)
    ] == []
