"""Tests for file ingestion, message publishing, synthetic data and the enriched table."""

import json
import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from swipewatch.plans import features
from swipewatch.schemas import SIGNALS
from swipewatch.sources import channels
from swipewatch.sources.stores import Table, read_parquet
from swipewatch.sources.synthetic import generate_synthetic_rows
from swipewatch.sources.tables import from_records, read_table
from tests.support import timestamp_at, collect_by_key, collect_rows


def zero_if_missing(value):
    return 0 if value is None or value != value else value


def test_enriched_table_is_sorted_and_preserves_input_columns(
    spark, odd_data, output, tiny_slices
):
    features.enrich_transactions(spark, odd_data, output)
    rows = [
        row
        for file in sorted(Path(output).rglob("part-*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [(row["account_id"], row["time_s"], row["row_id"]) for row in rows]
    input_df = read_table(spark, odd_data, "card_transactions")
    assert sort_keys == sorted(sort_keys)
    assert len(rows) == input_df.count()
    assert (
        read_parquet(spark, f"{output}/enriched").dtypes[: len(input_df.columns)]
        == input_df.dtypes
    )
    assert all(
        row[name] == zero_if_missing(row[name])
        for row in rows
        for name in (*SIGNALS, "account_age_days")
    )


def test_enrichment_error_lists_all_missing_columns(spark, small_data, output):
    read_table(spark, small_data, "card_transactions").drop(
        "time_s", "is_fraud"
    ).write.parquet(output)
    with pytest.raises(ValueError, match="required columns: is_fraud, time_s$"):
        features.enrich_transactions(spark, output)


def test_kafka_uri_parsing_and_record_round_trip(spark):
    assert channels.parse_channel(
        "kafka://one:9092,two:9092/raw"
    ) == channels.KafkaChannel("one:9092,two:9092", "raw")
    with pytest.raises(ValueError):
        channels.parse_channel("kafka://one:9092")
    kafka_df = channels.to_kafka_records(
        from_records(spark, [{"payload": "é"}], "payload string")
    )
    metadata = {
        "offset": lit(2).cast("bigint"),
        "partition": lit(3),
        "timestamp": timestamp_seconds(lit(0)),
    }
    received = collect_rows(channels.from_kafka_records(kafka_df.withColumns(metadata)))
    assert received == [
        {
            "message_id": 2 * 65_536 + 3,
            "received_at": datetime(1970, 1, 1),
            "payload": "é",
        }
    ]


def test_synthetic_rows_depend_on_seed_not_partitioning(spark, request):
    baseline = collect_by_key(generate_synthetic_rows(spark, 64, seed=7), "row_no")
    assert (
        collect_by_key(generate_synthetic_rows(spark, 64, seed=8), "row_no") != baseline
    )
    request.getfixturevalue("tiny_slices")
    assert (
        collect_by_key(generate_synthetic_rows(spark, 64, seed=7), "row_no") == baseline
    )
