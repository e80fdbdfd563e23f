"""Per-account sliding window aggregations over the raw message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from swipewatch.functions.json_text import to_json_object, parse_fields
from swipewatch.operators.messages import filter_account_activity
from swipewatch.operators.windows import (
    WINDOW_SCHEMA,
    aggregate_streaming_account_windows,
)
from swipewatch.schemas import SCHEMA_VERSION
from swipewatch.sources.channels import parse_channel
from swipewatch.sources.files import FileSystemClient
from swipewatch.sources.tables import from_records
from swipewatch.streaming.feeds import Feed
from swipewatch.workspace import Workspace


def stream_account_window_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    sink: str | None = None,
) -> DataFrame:
    """Publish each account's count and mean amount per sliding ten-minute window as JSON to a topic or directory.

    A two-minute watermark allows for late messages, after which each window is emitted once and its state is evicted.
    Messages without an account or a parseable timestamp are skipped. Returns the published messages, parsed.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job = "window_features"
    destination = parse_channel(sink or workspace.live_path(f"{job}/messages"))

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        windows = aggregate_streaming_account_windows(filter_account_activity(messages))
        payload = to_json_object(
            *windows.columns, lit(SCHEMA_VERSION).alias("schema_version")
        )
        return destination.stream_writer(windows.select(payload.alias("payload")))

    feed.run(workspace, job, "transaction_messages", build_writer)
    parsed_payload = parse_fields(
        col("payload"), f"{WINDOW_SCHEMA}, schema_version string"
    )
    return (
        destination.read(spark)
        .select(parsed_payload.alias("window"))
        .select("window.*")
    )


def stream_windows_with_late_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(batches=4),
) -> DataFrame:
    """Write account windows to Parquet as the watermark advances. Late messages are excluded from closed windows."""
    workspace = Workspace(spark, data_dir, output_dir)
    job = "running_windows"
    windows_dir = workspace.live_path(f"{job}/windows")

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        windows = aggregate_streaming_account_windows(filter_account_activity(messages))
        return windows.writeStream.format("parquet").option("path", windows_dir)

    feed.run(workspace, job, "transaction_messages", build_writer)
    if not FileSystemClient(spark).exists(windows_dir):
        return from_records(spark, [], WINDOW_SCHEMA)
    return spark.read.schema(WINDOW_SCHEMA).parquet(windows_dir)
