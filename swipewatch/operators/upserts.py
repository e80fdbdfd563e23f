"""Tables maintained incrementally by upserts. Applying a batch is idempotent."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from swipewatch.functions.features import combined_risk, is_night
from swipewatch.functions.numeric import fill_missing, mean_of_cents, null_if_missing
from swipewatch.functions.times import history_time
from swipewatch.operators import cusum
from swipewatch.operators.bounded import SizedLookup
from swipewatch.operators.enrichment import (
    ZERO_STATISTICS,
    HistoryStatistics,
    compute_region_risks_and_moments,
)
from swipewatch.operators.history import (
    ACCOUNT,
    ACCOUNT_AND_MERCHANT,
    BY_TRANSACTION_TIME,
    HISTORY_THEN_ARRIVAL,
    with_account_history,
    roll_up_by_account,
    aggregate_transactions,
)
from swipewatch.operators.ordering import get_latest_rows
from swipewatch.schemas import DERIVED_FEATURES, EVENT_ORDER, REQUEST_ORDER
from swipewatch.session import run_concurrently, holding, materialize
from swipewatch.sources.stores import KeyedTable, Table, WriteId, parse_write_id


def _select_history_inputs(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "row_id",
        *ACCOUNT_AND_MERCHANT,
        fill_missing("time_s").alias("time_s"),
        fill_missing("amount").alias("amount"),
    )


class AccountHistoryTable:
    """All transactions with their account history features, updated incrementally to match a full recompute."""

    SCHEMA = """
        row_id bigint, account_id string, merchant_category string, time_s double, amount double,
        previous_txn_count bigint, earlier_mean_amount double, merchant_txn_count bigint,
        time_delta_seconds double, txn_velocity_score double"""
    # When a correction moves a row to another account, a key-only tombstone marks the old key as deleted.
    _NOT_WITHDRAWN = "time_s IS NOT NULL"

    def __init__(self, spark: SparkSession, path: str):
        # Including the account in the key lets a merge filter by account before deduplicating row versions.
        self._table = KeyedTable(spark, path, self.SCHEMA, [*ACCOUNT, "row_id"])

    def read(self) -> DataFrame:
        return self._table.read().filter(self._NOT_WITHDRAWN)

    def apply(self, batch: DataFrame, batch_id: WriteId) -> None:
        """Upsert by ``row_id`` and recompute the stored rows that follow a late or corrected row.

        Only the affected accounts' buckets are read. Rows before an account's earliest change are only aggregated.
        """
        if self._table.has(batch_id):
            return
        incoming = _select_history_inputs(batch)
        if not self._table.exists():
            self._table.upsert(with_account_history(incoming), batch_id)
            return
        superseded = self._stored_versions(incoming)
        first_changes = (
            incoming.unionByName(superseded)
            .groupBy(*ACCOUNT)
            .agg(F.min("time_s").alias("first_change"))
        )
        lookup = SizedLookup(first_changes, ACCOUNT)
        in_buckets = self._table.buckets_of(lookup.table)
        affected = self._table.read(
            lambda df: lookup.attach(df.filter(in_buckets)).dropna(
                subset="first_change"
            )
        )
        existing = affected.filter(self._NOT_WITHDRAWN).join(
            superseded, "row_id", "left_anti"
        )
        existing = materialize(
            existing.select(
                *incoming.columns,
                (col("time_s") < col("first_change")).alias("settled"),
            )
        )

        prior_totals = materialize(
            aggregate_transactions(existing.filter("settled"), BY_TRANSACTION_TIME)
        )
        to_recompute = (
            existing.filter(~col("settled")).drop("settled").unionByName(incoming)
        )
        tombstones = superseded.join(incoming, self._table.key, "left_anti").select(
            *self._table.key
        )
        updates = with_account_history(to_recompute, opening=prior_totals).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._table.upsert(updates, batch_id)

    def _stored_versions(self, incoming: DataFrame) -> DataFrame:
        """Return the stored rows that the batch corrects. File min/max statistics usually show all its ids are new."""
        min_id, max_id = incoming.agg(F.min("row_id"), F.max("row_id")).first()
        in_range = _select_history_inputs(self.read()).filter(
            col("row_id").between(min_id, max_id)
        )
        return (
            in_range.limit(0)
            if in_range.isEmpty()
            else materialize(in_range.join(incoming, "row_id", "left_semi"))
        )


class AccountProfileTable:
    """One profile per account, rolled up from its aggregates per merchant category."""

    SCHEMA = """
        account_id string, txn_count bigint, mean_amount double, last_row_id bigint, last_time_s double,
        merchant_categories bigint"""

    def __init__(self, spark: SparkSession, path: str):
        self._profiles = KeyedTable(spark, f"{path}/accounts", self.SCHEMA, ACCOUNT)
        self._tallies = KeyedTable(
            spark,
            f"{path}/merchants",
            BY_TRANSACTION_TIME.tally_schema,
            ACCOUNT_AND_MERCHANT,
        )

    def read(self) -> DataFrame:
        return self._profiles.read()

    def tallies(self) -> DataFrame:
        """Return the aggregates to pass as ``opening`` to ``with_account_history`` for subsequent transactions."""
        return self._tallies.read()

    def apply(self, batch: DataFrame, batch_id: WriteId) -> None:
        """Update the batch's accounts. Aggregates are written last, so a retry after a failure repeats the same work."""
        if self._tallies.has(batch_id):
            return
        incoming = _select_history_inputs(batch)
        prior_totals = self._tallies.read_matching(incoming)
        totals = materialize(
            aggregate_transactions(incoming, BY_TRANSACTION_TIME, prior_totals)
        )
        profiles = roll_up_by_account(totals).withColumns(
            {
                "mean_amount": mean_of_cents("cents", "txn_count"),
                "last_row_id": col("last_txn.row_id"),
                "last_time_s": col("last_txn.time_s"),
            }
        )
        self._profiles.upsert(profiles, batch_id)
        self._tallies.upsert(totals, batch_id)


class LiveEnrichment:
    """Adds all features of the enriched table to incoming transactions, continuing from each account's history.

    Global statistics and region rates are computed from the history only, and default to 0 if it is empty.
    """

    def __init__(self, history: DataFrame, path: str):
        spark = history.sparkSession
        self._tallies = KeyedTable(
            spark, path, HISTORY_THEN_ARRIVAL.tally_schema, ACCOUNT_AND_MERCHANT
        )
        inputs = self._on_timeline(
            _select_history_inputs(history).withColumn(
                "event_time", history_time("time_s")
            )
        )
        (self._regions, moments), _ = run_concurrently(
            spark,
            lambda: compute_region_risks_and_moments(history),
            lambda: self._tallies.replace(
                aggregate_transactions(inputs, HISTORY_THEN_ARRIVAL), "history"
            ),
        )
        self._statistics = (
            HistoryStatistics.of(history, moments) if moments else ZERO_STATISTICS
        )

    def apply(
        self,
        records: DataFrame,
        batch_id: WriteId,
        sink: Callable[[DataFrame, WriteId], object],
    ) -> None:
        """Enrich decoded, valid messages, pass them to ``sink``, then update the account aggregates."""
        if self._tallies.has(batch_id):
            return
        incoming = self._on_timeline(records)
        features = self._statistics.amount_features(
            col("earlier_mean_amount"), col("region_risk_score")
        )
        risk = combined_risk(
            col("amount_to_avg_ratio"),
            col("txn_velocity_score"),
            col("region_risk_score"),
        )
        with holding() as hold:
            prior_totals = hold(self._tallies.read_matching(records))
            enriched = (
                with_account_history(
                    self._regions.attach(incoming),
                    HISTORY_THEN_ARRIVAL,
                    prior_totals,
                    basis=incoming,
                )
                .withColumns({"weekend_flag": is_night(col("hour_of_day")), **features})
                .withColumn("risk_aggregation_score", risk)
            )
            sink(
                hold(
                    enriched.select(
                        *records.drop("hour_of_day").columns, *DERIVED_FEATURES
                    )
                ),
                batch_id,
            )
            self._tallies.upsert(
                aggregate_transactions(incoming, HISTORY_THEN_ARRIVAL, prior_totals),
                batch_id,
            )

    @staticmethod
    def _on_timeline(df: DataFrame) -> DataFrame:
        sort_fields = zip(
            HISTORY_THEN_ARRIVAL.order_by, HISTORY_THEN_ARRIVAL.order_types
        )
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in sort_fields
            if name not in df.columns
        }
        return df.withColumns(
            {**missing_columns, HISTORY_THEN_ARRIVAL.clock: unix_micros("event_time")}
        )


class LatestScoreTable:
    """The latest score of each transaction. An older event never overwrites a newer one."""

    SCHEMA = """
        transaction_id string, log_id bigint, event_timestamp timestamp, model_version string,
        fraud_probability double, risk_level string, times_scored bigint, first_scored_at timestamp"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, ["transaction_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, events: DataFrame, batch_id: WriteId) -> None:
        incoming = events.withColumns(
            {
                "fraud_probability": null_if_missing("fraud_probability"),
                "times_scored": lit(1),
                "first_scored_at": col("event_timestamp"),
            }
        ).select(*self._table.schema.names)
        merged = (
            incoming.unionByName(self._table.read_matching(events))
            .groupBy("transaction_id")
            .agg(
                F.max(
                    struct(
                        *EVENT_ORDER, "model_version", "fraud_probability", "risk_level"
                    )
                ).alias("latest"),
                F.sum("times_scored").alias("times_scored"),
                F.min("first_scored_at").alias("first_scored_at"),
            )
        )
        self._table.upsert(merged.select("*", "latest.*"), batch_id)


class AccountDriftStates:
    """CUSUM state per account and tracked feature. Batches must be applied in arrival order."""

    def __init__(
        self, spark: SparkSession, path: str, detectors: Sequence[cusum.Detector]
    ):
        self._table = KeyedTable(
            spark,
            path,
            f"account_id string, {cusum.STATE_SCHEMA}",
            [*ACCOUNT, "feature_name"],
        )
        self._rebuilt_up_to = Table(
            spark, f"{path}/rebuilt_up_to", "received_at timestamp, request_id bigint"
        )
        self._detectors = detectors

    def rebuild(self, requests: DataFrame) -> DataFrame:
        """Rebuild all states from ``requests``. The last request becomes the high-water mark for later batches.

        The high-water mark and the states share a write id, so they take effect atomically.
        """
        write_id = f"rebuild-{uuid.uuid4().hex}"
        steps, _ = run_concurrently(
            requests.sparkSession,
            lambda: cusum.run_detectors(
                requests, self._detectors, REQUEST_ORDER, "account_id"
            ),
            lambda: self._rebuilt_up_to.append(
                get_latest_rows(requests, REQUEST_ORDER, 1), write_id
            ),
        )
        return self._table.replace(
            cusum.compute_final_states(steps, REQUEST_ORDER, "account_id"), write_id
        )

    def apply(
        self,
        requests: DataFrame,
        batch_id: WriteId,
        sink: Callable[[DataFrame], object],
    ) -> None:
        """Update the batch's account states. ``sink`` receives the detector steps before the new states are written."""
        if self._table.has(batch_id):
            return
        write_dirs = self._table.folders()
        if write_dirs and self._rebuilt_up_to.has(parse_write_id(write_dirs[-1])):
            high_water_mark = (
                self._rebuilt_up_to.written(parse_write_id(write_dirs[-1]))
                .select(struct(*REQUEST_ORDER))
                .scalar()
            )
            requests = requests.filter(
                coalesce(struct(*REQUEST_ORDER) > high_water_mark, lit(True))
            )
        with holding() as hold:
            prior_states = (
                hold(self._table.read_matching(requests)) if write_dirs else None
            )
            steps = hold(
                cusum.run_detectors(
                    requests,
                    self._detectors,
                    REQUEST_ORDER,
                    "account_id",
                    prior_states,
                    hold=hold,
                )
            )
            sink(steps)
            self._table.upsert(
                cusum.compute_final_states(
                    steps, REQUEST_ORDER, "account_id", prior_states
                ),
                batch_id,
            )
