"""Generate small tables of edge cases: missing values, ties, duplicates, a hot key, unusual strings and malformed JSON.

All data is synthetic, including the corrupted payloads and CSV lines.
"""

from __future__ import annotations

import json
import random

from swipewatch.schemas import (
    DERIVED_FEATURES,
    QUALITY_METRICS,
    SIGNALS,
    TRACKED_FEATURES,
)
from tests.support import MODEL_TABLES, NAN, DataFolder, timestamp_at, read_stored_rows

DAY = 86_400
ACCOUNTS = ["hot"] * 5 + [
    "acct_2000",
    "acct_10000",
    "HOT",
    " hot",
    "",
    "café",
    "café",
    "\U0001f600",
    "～",
    "x" * 700,
]
TEXTS = [
    "grocery",
    "grocery",
    "online",
    "europe",
    "Grocery",
    " grocery",
    "",
    None,
    'a "quoted", text\n\\',
    "é",
]
AMOUNTS = [
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    19.99,
    19.99,
    250.0,
    700.0,
    4_000.5,
    -900.0,
    None,
    NAN,
]
LABELS = [0, 0, 0, 1, None]
PROBABILITIES = [
    0.0,
    0.07,
    0.29,
    0.45,
    0.4499999,
    0.5,
    0.5,
    0.57,
    0.79996,
    0.8,
    0.99,
    1.0,
    None,
    NAN,
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    "heartbeat",
    '{"account_id": "hot"',
    "{'account_id': 'hot'}",
]
TIMESTAMP_SUFFIXES = ["Z", "", ".5Z", ".123456", "+00:00", "-00:03"]
BAD_TIMESTAMPS = [
    "2024-02-30T10:00:00Z",
    "2024-01-01",
    "now",
    "",
    "2024-01-01T24:00:00",
    "2024-01-01T00:00:00.1234567",
    17,
]


def fill(folder: DataFolder, model_data_dir: str, seed: int = 7) -> DataFolder:
    """Populate all tables with edge-case rows, copying the model and reference tables from ``model_data_dir``."""
    rng = random.Random(seed)
    versions = [
        row["model_version"]
        for row in read_stored_rows(model_data_dir, "model_registry")
    ] + ["never registered"]
    folder.copy(model_data_dir, *MODEL_TABLES, "nation", "region")
    tables = {
        "card_transactions": [
            {"row_id": n, **_random_transaction(rng), "time_s": _random_seconds(rng)}
            for n in _random_ids(rng, 240)
        ],
        "card_file_lines": _random_file_lines(rng),
        "transaction_messages": [
            _random_message(rng, n) for n in _random_ids(rng, 220)
        ],
        "prediction_requests": [_random_request(rng, n) for n in _random_ids(rng, 200)],
        "scored_events": [
            _random_event(rng, n, versions) for n in _random_ids(rng, 200)
        ],
        "drift_alert_log": [_random_alert(rng, n) for n in _random_ids(rng, 101)],
        "holdout_scores": [_score(rng) for _ in range(400)],
        "training_runs": [_random_run(rng, n) for n in _random_ids(rng, 200)],
        "events": [
            {
                "event_id": n % 50,
                "user_id": rng.choice([1, 1, 2, 3, 4, 99, None]),
                "value": rng.choice([*AMOUNTS, 1e999]),
            }
            for n in range(80)
        ],
        "customer": [
            {"c_custkey": key, "c_nationkey": nation}
            for key, nation in enumerate([0, 1, 2, None, 77])
        ],
    }
    for name, records in tables.items():
        folder.add(name, records[::2]).add(name, records[1::2])
    return folder


def _random_ids(rng: random.Random, count: int) -> list[int]:
    return [*rng.sample(range(-count, 5 * count), count - 1), 2**53 + 1]


def _random_seconds(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            NAN,
            -0.5,
            600.0,
            14_399.999,
            *[rng.randrange(3) * DAY + rng.randrange(40) * 30.0] * 9,
        ]
    )


def _random_transaction(rng: random.Random) -> dict:
    return {
        "transaction_id": f"t{rng.randrange(90)}",
        "account_id": rng.choice(ACCOUNTS),
        "amount": rng.choice(AMOUNTS),
        **{
            name: rng.choice(TEXTS)
            for name in ("merchant_category", "transaction_type", "region")
        },
        "account_age_days": rng.choice([30, 400, 400, 3_000, -1, None]),
        **{
            name: rng.choice([None, NAN, *[round(rng.gauss(0, 1), 2)] * 8])
            for name in SIGNALS
        },
        "v27": 0.25,
        "v28": None,
        "is_fraud": rng.choice(LABELS),
    }


def _random_request(rng: random.Random, request_id: int) -> dict:
    request = {
        name: rng.choice([None, NAN, -3.0, 120.0, *[rng.random() * 4] * 20])
        for name in DERIVED_FEATURES
    }
    request |= {
        name: rng.choice([0, 5, 5, 23, 24, -1, None])
        for name in request
        if name.endswith(("_count", "_day"))
    }
    request |= {
        "request_id": request_id,
        "received_at": timestamp_at(rng.randrange(60) * 2_000),
        **_random_transaction(rng),
    }
    request |= {
        "event_time": rng.choice([timestamp_at(0), timestamp_at(9), None]),
        "weekend_flag": rng.choice([True, False, None]),
    }
    return request | {rng.choice(["transaction_id", "account_id", *["v1"] * 8]): None}


def _random_payload(rng: random.Random, fields: dict) -> str | None:
    """Serialize ``fields`` to JSON, occasionally dropping, altering or adding a field or corrupting the payload."""
    fields = {name: None if value != value else value for name, value in fields.items()}
    name = rng.choice(list(fields))
    variants = [
        {key: value for key, value in fields.items() if key != name},
        {**fields, name: rng.choice([None, "12", True, 3.5, 2**31, [1], {"a": 1}])},
        {"extra": {"Amount": 5, "region": "}"}, **fields},
        {**fields, "Amount": None, "amount": 12.5},
    ]
    payload = json.dumps(
        rng.choice([fields] * 8 + variants),
        ensure_ascii=rng.random() < 0.5,
        separators=(",", ":"),
    )
    return rng.choice(
        [
            *[payload] * 30,
            f" {payload}\n",
            payload + "}",
            payload + payload,
            payload[:-1],
            f"[{payload}]",
            rng.choice(BROKEN_JSON),
        ]
    )


def _random_details(rng: random.Random) -> dict:
    transaction = _random_transaction(rng)
    field_names = (
        "transaction_id",
        "account_id",
        "merchant_category",
        "transaction_type",
        "region",
        "account_age_days",
    )
    return {
        **{name: transaction[name] for name in field_names},
        "Amount": transaction["amount"],
    }


def _random_message(rng: random.Random, message_id: int) -> dict:
    arrival_seconds = rng.randrange(80) * 60
    event_time = timestamp_at(
        arrival_seconds - rng.choice([0, 0, 0, 30, 120, 121, 400, 3_000])
    )
    raw_timestamp = rng.choice(
        [
            *[event_time.isoformat(rng.choice("T ")) + rng.choice(TIMESTAMP_SUFFIXES)]
            * 12,
            rng.choice(BAD_TIMESTAMPS),
        ]
    )
    fields = {
        **_random_details(rng),
        "timestamp": raw_timestamp,
        "hour_of_day": rng.choice([0, 5, 6, 21, 22, 23, 24]),
    }
    return {
        "message_id": message_id,
        "received_at": timestamp_at(arrival_seconds),
        "payload": _random_payload(rng, fields),
    }


def _random_event(rng: random.Random, log_id: int, versions: list[str]) -> dict:
    return {
        "log_id": log_id,
        "event_timestamp": timestamp_at(
            rng.choice([-40, 2, 15, 15, 28]) * DAY
            + rng.choice([0.000001, 39_744, 77_760])
        ),
        "stored_at": rng.choice([None, timestamp_at(0.654321)]),
        "transaction_id": rng.choice(
            ["hot", f"t{rng.randrange(150)}", f"t{rng.randrange(150)}"]
        ),
        "model_name": "m",
        "model_version": rng.choice(versions),
        "fraud_probability": rng.choice([*PROBABILITIES, 1.5, -0.1]),
        "risk_level": rng.choice(
            ["HIGH"] * 6 + ["LOW", "MEDIUM", "high", "HIGH ", "", None]
        ),
        "latency_ms": rng.choice(
            [0.0, -1.0, None, NAN, rng.random() * 50, rng.random() * 50]
        ),
        "raw_transaction": _random_payload(rng, _random_details(rng)),
        "actual_label": rng.choice(LABELS),
    }


def _random_alert(rng: random.Random, alert_id: int) -> dict:
    return {
        "alert_id": alert_id,
        "raised_at": timestamp_at(rng.randrange(12) * 20_000.25),
        "feature_name": rng.choice([*TRACKED_FEATURES, "Amount"]),
        "direction": rng.choice(["positive", "negative"]),
        **{
            name: rng.choice(AMOUNTS)
            for name in ("drift_score", "threshold", "observed_value")
        },
        "message": rng.choice(TEXTS),
    }


def _score(rng: random.Random) -> dict:
    candidate = rng.choice(
        ["incumbent", "incumbent", "a", "a", "b", "B", "no frauds", "apart"]
    )
    return {
        "transaction_id": (
            "elsewhere"
            if candidate == "apart"
            else rng.choice(["hot", f"t{rng.randrange(60)}"])
        ),
        "candidate": candidate,
        "probability": rng.choice([*PROBABILITIES, *[rng.random()] * 8]),
        "is_fraud": 0 if candidate == "no frauds" else rng.choice(LABELS),
    }


def _random_run(rng: random.Random, run_id: int) -> dict:
    metrics = {
        name: rng.choice([0.0, 0.5, 0.5, 0.5, 0.6001, 0.6001, 0.7, 0.7, 0.7, None, NAN])
        for name in QUALITY_METRICS
    }
    return {
        "run_id": run_id,
        "suite_id": rng.choice([0, rng.randrange(90), rng.randrange(90)]),
        "logged_at": timestamp_at(rng.randrange(30)),
        "started_by": rng.choice(["train", "retrain", "retrain", "retrain"]),
        "run_name": rng.choice(["a", "A", "b"]),
        "metrics": rng.choice([*[metrics] * 9, None]),
        "feature_names": rng.choice([None, [], ["amount", None]]),
    }


def _random_file_lines(rng: random.Random) -> list[dict]:
    standard_header = ["Time", *(name.upper() for name in SIGNALS), "Amount", "Class"]
    headers = {
        "usual.csv": standard_header,
        "quoted.csv": [f'"{name}"' for name in reversed(standard_header)],
        "narrow.csv": ["Class", "Amount", "Amount", "V3", "Extra", "Time"],
        "lower.csv": ["time", "Amount", " Class"],
        "headless.csv": None,
    }
    lines = [("only_header.csv", 0, ",".join(standard_header))]
    for file_name, header in headers.items():
        lines += [(file_name, 0, ",".join(header))] if header else []
        for line_no in range(1, 40):
            fields = [
                rng.choice(
                    ["", "NaN", '""', '"1"', "0", "1", "-.5", "+2.", "1e-2", "0.75"]
                )
                for _ in header or "abc"
            ]
            malformed_fields = [
                rng.choice(["nan", "1 ", "Infinity", "1d", "0x1", '"1', "--1", "."]),
                *fields[1:],
            ]
            variants = [
                *[fields] * 12,
                malformed_fields,
                malformed_fields,
                fields[:-1],
                [*fields, "1"],
                [],
                header or [],
            ]
            lines.append((file_name, line_no, ",".join(rng.choice(variants))))
    return [
        {"line_id": n, "file_name": file_name, "line_no": line_no, "line": line}
        for n, (file_name, line_no, line) in enumerate(lines)
    ]
