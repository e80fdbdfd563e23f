"""Streaming jobs that score transactions. All three append to the scored events log in the output directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.functions.features import is_night
from swipewatch.functions.json_text import parse_fields
from swipewatch.models.base import Model
from swipewatch.models.candidates import LOGISTIC
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.scoring import EventWriter, identified
from swipewatch.models.training import TrainingSet
from swipewatch.operators.drift import collect_baselines, fit_baselines
from swipewatch.operators.enrichment import enrich
from swipewatch.schemas import REQUEST_NUMERIC_COLUMNS
from swipewatch.session import run_concurrently
from swipewatch.streaming.feeds import Feed, foreach_batch_writer
from swipewatch.streaming.messages import QUARANTINE_SCHEMA, validate_and_route_messages
from swipewatch.workspace import Workspace


def stream_scored_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Score incoming requests with the active model and log each as a full scored event."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _score_requests(
        workspace, "scoring", ModelRegistry(workspace).load(), feed
    ).select(
        "request_id",
        "schema_version",
        "transaction_id",
        "model_name",
        "model_version",
        "fraud_probability",
        "risk_level",
        "actual_label",
        "features",
        "raw_transaction",
    )


def stream_score_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Train and register an initial model if this job has none, then score incoming requests with it.

    The job uses a dedicated registry, so restarts reuse its model and other jobs' active model is unaffected.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    registry = ModelRegistry(workspace, own="first_model_registry")
    if registry.active() is None:
        history_df = workspace.history()
        model, baselines = run_concurrently(
            spark,
            lambda: TrainingSet(history_df, REQUEST_NUMERIC_COLUMNS).fit(LOGISTIC),
            lambda: collect_baselines(fit_baselines(enrich(history_df))),
        )
        registry.save(replace(model, baselines=baselines))
        registry.register(model.version)
    events_df = _score_requests(workspace, "first_model_scoring", registry.load(), feed)
    return events_df.select(
        "request_id",
        "transaction_id",
        "fraud_probability",
        "risk_level",
        "model_version",
        "actual_label",
    )


def stream_score_raw_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Decode, validate and score raw messages in one job, quarantining invalid ones.

    Messages contain only a subset of the model's features. The rest are imputed with the model's fill values.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    job = "message_scoring"
    model = ModelRegistry(workspace).load()
    event_writer = EventWriter(workspace.log("scored_events"), job)
    quarantine_table = workspace.live_records(f"{job}/quarantine", QUARANTINE_SCHEMA)

    def score_records(valid_df: DataFrame, batch_id: str) -> None:
        transactions_df = valid_df.withColumn(
            "weekend_flag", is_night(col("hour_of_day"))
        )
        event_writer.write(
            model,
            transactions_df.withColumnRenamed("message_id", "request_id"),
            batch_id,
        )

    def process_batch(messages_df: DataFrame, batch_id: str) -> None:
        validate_and_route_messages(
            messages_df, batch_id, quarantine_table, score_records
        )

    feed.run(
        workspace, job, "transaction_messages", foreach_batch_writer(job, process_batch)
    )
    return (
        event_writer.logged()
        .withColumnRenamed("request_id", "message_id")
        .withColumn(
            "transaction",
            parse_fields(
                col("raw_transaction"), "account_id string, event_time timestamp"
            ),
        )
        .select(
            "message_id",
            "transaction_id",
            "transaction.*",
            "fraud_probability",
            "risk_level",
        )
    )


def _score_requests(
    workspace: Workspace, job: str, model: Model, feed: Feed
) -> DataFrame:
    """Score the request stream and return the logged events. Unlabelled requests are treated as non-fraud."""
    event_writer = EventWriter(workspace.log("scored_events"), job, unknown_label=0)
    make_writer = foreach_batch_writer(
        job, lambda df, batch_id: event_writer.write(model, identified(df), batch_id)
    )
    feed.run(workspace, job, "prediction_requests", make_writer)
    return event_writer.logged()
