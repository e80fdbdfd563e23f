"""Tests that stored tables handle retries and interrupted writes."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, spark_partition_id

from swipewatch.operators.history import with_account_history
from swipewatch.operators.upserts import (
    AccountHistoryTable,
    AccountProfileTable,
    LatestScoreTable,
)
from swipewatch.plans import maintenance
from swipewatch.schemas import TABLE_SCHEMAS
from swipewatch.session import materialize, get_shared_dir
from swipewatch.sources.stores import JsonStateStore, KeyedTable, CompactingTable, Table
from swipewatch.sources.tables import from_records, read_table
from swipewatch.workspace import Workspace
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    collect_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"


def make_key_value_df(spark, values):
    return from_records(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def snapshot_files(path):
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}


def transactions(spark, *rows):
    records = [
        dict(zip(("row_id", "account_id", "time_s", "amount"), row)) for row in rows
    ]
    return from_records(spark, records, TABLE_SCHEMAS["card_transactions"])


def test_append_is_idempotent_and_preserves_existing_files(spark, output):
    table = Table(spark, f"{output}/odd [name]", KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append(make_key_value_df(spark, {"a": 1}), "first/batch")
    files_before = snapshot_files(output)
    table.append(make_key_value_df(spark, {"a": 1}), "first/batch")
    assert snapshot_files(output) == files_before
    table.append(make_key_value_df(spark, {"b": 2}), 2)
    assert snapshot_files(output).items() >= files_before.items()
    assert dict(table.read().collect()) == {"a": 1, "b": 2}


def test_replace_supersedes_rows_without_deleting_files(spark, output):
    table = Table(spark, output)
    table.replace(make_key_value_df(spark, {"a": 1}))
    folders_before = table.folders()
    files_before = snapshot_files(output)
    table.replace(make_key_value_df(spark, {"b": 2}))
    assert dict(Table(spark, output).read().collect()) == {"b": 2}
    assert snapshot_files(output).items() >= files_before.items()
    assert table.unused_folders() == folders_before


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, {"a": 1}), 1)
    table.upsert(make_key_value_df(spark, {"a": 2}), 2)
    Path(table.folders()[0], "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(make_key_value_df(spark, {"a": 3}), 2)
    assert dict(table.read().collect()) == {"a": 3}


def test_upserts_use_tiered_compaction(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], merged_at_once=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 1}, {"a": 2, "b": 2}, {None: 3}, {"b": 4}]
    ):
        table.upsert(make_key_value_df(spark, updates), batch_id)
        expected |= updates
        assert {
            key: row["value"]
            for key, row in collect_by_key(table.read(), "key").items()
        } == expected
        assert len(table.folders()) <= 2


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_round_trip_preserves_values_and_types(spark, output, file_format):
    texts = [
        None,
        "",
        " outer ",
        'a "quoted", text',
        "two\nlines",
        "back\\slash",
        "é\U0001f600",
    ]
    numbers = [None, NAN, 0.1 + 0.2, -1e-300, 1e300, 0.0, 5.0]
    records = [
        {"id": n, "text": text, "x": x, "at": timestamp_at(n + 0.000001)}
        for n, (text, x) in enumerate(zip(texts, numbers))
    ]
    input_df = from_records(
        spark, records, "id bigint, text string, x double, at timestamp"
    )
    stored_df = Table(spark, output, file_format=file_format).replace(input_df)
    assert stored_df.dtypes == input_df.dtypes
    assert_same_rows(collect_rows(stored_df), records)


def test_state_store_commits_are_idempotent(spark, output):
    state_store = JsonStateStore(spark, output)
    assert state_store.read() == {}
    for change_id in [*range(12), 1]:
        state_store.commit({"count": state_store.read().get("count", 0) + 1}, change_id)
    assert (state_store.read(), state_store.read(1)) == ({"count": 12}, {"count": 2})


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_file = (
        materialize(spark.range(5))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert get_shared_dir(spark) == checkpoint_dir
    assert checkpoint_dir in checkpoint_file


def test_late_and_corrected_rows_recompute_only_subsequent_history(spark, output):
    table = AccountHistoryTable(spark, output)
    table.apply(
        transactions(
            spark,
            (1, "a", 10, 5),
            (2, "a", 30, 7),
            (3, "b", 10, 1),
            (4, "b", 20, 2),
            (5, "c", 1, 1),
        ),
        1,
    )
    table.apply(transactions(spark, (6, "a", 20, 9), (3, "a", 40, 4)), 2)
    table.apply(transactions(spark, (7, "b", 50, 3)), 3)
    final_rows = [
        (1, "a", 10, 5),
        (6, "a", 20, 9),
        (2, "a", 30, 7),
        (3, "a", 40, 4),
        (4, "b", 20, 2),
        (5, "c", 1, 1),
    ]
    final_rows.append((7, "b", 50, 3))
    expected_df = with_account_history(transactions(spark, *final_rows)).select(
        *table.read().columns
    )
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))
    rewritten_rows = (
        Table(spark, output)
        .written(2)
        .select("row_id", "account_id", "time_s")
        .collect()
    )
    assert sorted(rewritten_rows) == [
        (2, "a", 30),
        (3, "a", 40),
        (3, "b", None),
        (4, "b", 20),
        (6, "a", 20),
    ]


@pytest.mark.parametrize(
    ("table_type", "source"),
    [
        (AccountHistoryTable, "card_transactions"),
        (AccountProfileTable, "card_transactions"),
        (LatestScoreTable, "scored_events"),
    ],
)
def test_applying_a_batch_is_idempotent(spark, small_data, output, table_type, source):
    batch_df = read_table(spark, small_data, source)
    table_type(spark, output).apply(batch_df, "monday")
    files_before = snapshot_files(output)
    table_type(spark, output).apply(batch_df, "monday")
    assert snapshot_files(output) == files_before


def test_account_profiles_seed_features_for_next_transaction(spark, output):
    table = AccountProfileTable(spark, output)
    table.apply(transactions(spark, (1, "a", 100, 10), (2, "a", 40, 20)), 1)
    history_df = with_account_history(
        transactions(spark, (3, "a", 160, 99)), opening=table.tallies()
    )
    features_df = history_df.select(
        "previous_txn_count",
        "earlier_mean_amount",
        "merchant_txn_count",
        "txn_velocity_score",
    )
    assert features_df.collect() == [(2, 15.0, 2, 60.0)]


def test_event_store_has_one_complete_json_line_per_event_after_retry(
    spark, small_data, output
):
    events_df = read_table(spark, small_data, "scored_events")
    for num_batches in (3, 2):
        stored_df = maintenance.append_event_store(
            spark, small_data, output, num_batches
        )
    lines = [
        line
        for file in Path(output).rglob("part-*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [
        events_df.columns
    ] * events_df.count()
    assert stored_df.filter(col("stored_at").isNull()).isEmpty()


def test_compacting_small_upserts_does_not_rewrite_base(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], merged_at_once=2)
    table.replace(make_key_value_df(spark, {"a": 0, "b": 0}))
    (base_folder,) = table.folders()
    for batch_id in range(1, 5):
        table.upsert(make_key_value_df(spark, {"a": batch_id}), batch_id)
    assert table.folders()[1:] == [base_folder]
    assert dict(table.read().collect()) == {"a": 4, "b": 0}


def test_small_batch_lookup_prunes_buckets(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    batch_df = make_key_value_df(spark, {"7": 0, "8": 0})
    table.replace(
        spark.range(0, 1_000_000, numPartitions=1).selectExpr(
            "STRING(id) AS key", "INT(id) AS value"
        )
    )
    assert dict(table.read_matching(batch_df).collect()) == {"7": 7, "8": 8}
    pruned_df = table.read(lambda df: df.filter(table.buckets_of(batch_df)))
    pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_log_is_partitioned_by_day_before_and_after_compaction(spark, folder, output):
    log = Workspace(spark, folder.path, output).log("drift_alert_log")
    for alert_id in range(9):
        log.append(
            from_records(
                spark,
                [
                    {
                        "alert_id": alert_id,
                        "raised_at": timestamp_at(alert_id % 3 * 86_400),
                    }
                ],
                log.schema,
            )
        )
    assert len(log.folders()) == 2 and len(log.appended()) == 9
    partition_df = (
        log.read().filter("day = '2024-01-03'").select("alert_id", input_file_name())
    )
    assert [
        (alert_id, "/day=2024-01-03/" in file)
        for alert_id, file in sorted(partition_df.collect())
    ] == [(alert_id, True) for alert_id in (2, 5, 8)]


def test_table_with_many_batches_opens_quickly(spark, output):
    # Simulate committed batches that wrote no rows.
    for batch_id in range(2_000):
        Path(output, f"{batch_id:012d}-append@batch-{batch_id}").mkdir(parents=True)
        Path(output, f"{batch_id:012d}-append@batch-{batch_id}", "_SUCCESS").touch()
    CompactingTable(spark, output, KEY_VALUE_SCHEMA).append(
        make_key_value_df(spark, {"a": 1})
    )
    start_time = time.monotonic()
    stored_df = CompactingTable(spark, output, KEY_VALUE_SCHEMA).read()
    assert time.monotonic() - start_time < 2
    assert stored_df.collect() == [("a", 1)] and CompactingTable(
        spark, output, KEY_VALUE_SCHEMA
    ).has("batch-0")


def test_large_single_partition_csv_export_is_split_for_parallel_reads(spark, output):
    input_df = spark.range(250_000, numPartitions=1).withColumn(
        "note", lit("two\nlines")
    )
    stored_df = Table(spark, output, file_format="csv").replace(input_df)
    partition_stats_df = stored_df.groupBy(spark_partition_id(), "note").agg(
        count("*").alias("n"), F.sum("id").alias("ids")
    )
    _, notes, counts, id_sums = zip(*partition_stats_df.collect())
    assert (set(notes), sum(counts), sum(id_sums)) == (
        {"two\nlines"},
        250_000,
        sum(range(250_000)),
    )
    assert len(stored_df.inputFiles()) == 3 and len(counts) > 1
