"""Input and output locations for jobs.

A workspace pairs a read-only *data directory* with an *output directory*. Jobs that share an output directory
build on each other's results: a model registered by one job is used for scoring by the next, and the logs they
append to extend the logs in the data directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.schemas import (
    ALERT_ORDER,
    COUNTERS,
    EVENT_ORDER,
    QUALITY_METRICS,
    TABLE_SCHEMAS,
    UNTRAINED,
)
from swipewatch.session import prepare_session, new_scratch_dir
from swipewatch.sources.deliveries import InputSnapshot
from swipewatch.sources.files import FileSystemClient, file_name
from swipewatch.sources.history import read_history
from swipewatch.sources.stores import (
    JsonStateStore,
    LogTable,
    CompactingTable,
    Table,
    WriteId,
)
from swipewatch.sources.tables import (
    from_records,
    has_table,
    read_table,
    stream_table,
    table_files,
    table_path,
)

# Generated log IDs start far above those in the data directory, so both logs can grow without ID collisions.
FIRST_GENERATED_ID = 1 << 62
# Columns that the output logs have in addition to those of the source logs in the data directory.
_EXTRA_LOG_COLUMNS = {
    "scored_events": ", job string, request_id bigint, received_at timestamp, features string",
    "drift_alert_log": ", job string, request_id bigint, account_id string, model_version string",
    "training_runs": ", settings map<string, string>",
    "model_registry": "",
    "model_baselines": "",
}
_LIVE_LOG_ORDER = {"scored_events": EVENT_ORDER, "drift_alert_log": ALERT_ORDER}
_DECISIONS_SCHEMA = """
    request_no bigint, request_id bigint, decided_at timestamp, candidate string, model_version string,
    compared_transactions bigint, challenger_metric double, incumbent_version string, incumbent_metric double,
    accepted boolean, reason string, active_version string"""


class Workspace:
    """Without an ``output_dir``, results go to a new folder inside ``spark.checkpoint.dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = (
            output_dir.rstrip("/") if output_dir else new_scratch_dir(spark)
        )
        self._resets = JsonStateStore(spark, self.path("live/resets"))
        self._generation = self._resets.read().get("generation", 0)

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def table(
        self, name: str, schema: str | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, self.path(name), schema, file_format)

    def read(self, name: str) -> DataFrame:
        """Read a table from the data directory. Logs include rows appended by jobs; a missing log reads as empty."""
        source_df = self._given(name)
        if name in _EXTRA_LOG_COLUMNS and (output_log := self.log(name)).exists():
            return source_df.unionByName(output_log.read().select(*source_df.columns))
        return source_df

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Return the same data as ``read``, as a stream that also picks up rows added later."""
        source_df = stream_table(self.spark, self.data_dir, name, max_files)
        if name in _LIVE_LOG_ORDER:
            return source_df.unionByName(
                self.log(name).stream().select(*source_df.columns)
            )
        FileSystemClient(self.spark).require(table_path(self.data_dir, name))
        return source_df

    def inputs(self, name: str) -> InputSnapshot:
        """Return a snapshot of the files behind ``read``, for incremental jobs that process each file once."""
        source_files = (
            {}
            if self._is_absent_log(name)
            else table_files(self.spark, self.data_dir, name)
        )
        appended_files = (
            dict.fromkeys(self.log(name).appended(), 0)
            if name in _LIVE_LOG_ORDER
            else {}
        )
        return InputSnapshot(
            self.spark, source_files | appended_files, TABLE_SCHEMAS[name]
        )

    def history(self) -> DataFrame:
        """Read the labelled history with its stored columns. ``data_dir`` may be the table itself, or CSV files."""
        has_history_table = has_table(self.spark, self.data_dir, "card_transactions")
        return read_history(
            self.spark,
            (
                table_path(self.data_dir, "card_transactions")
                if has_history_table
                else self.data_dir
            ),
        )

    def log(self, name: str) -> LogTable | CompactingTable:
        """Return the output log for scored events, drift alerts, training runs, model registrations or baselines."""
        if name in _LIVE_LOG_ORDER:
            return self._live_log(name, self._generation)
        return CompactingTable(
            self.spark, self.path(name), TABLE_SCHEMAS[name] + _EXTRA_LOG_COLUMNS[name]
        )

    def model_folder(self, version: str) -> str:
        return self.path(f"models/{file_name(version)}")

    @property
    def enriched(self) -> Table:
        return self.table("enriched")

    @property
    def decisions(self) -> Table:
        """The retraining log."""
        return self.live_records("retraining_log", _DECISIONS_SCHEMA)

    @property
    def metrics(self) -> CurrentMetrics:
        return CurrentMetrics(
            JsonStateStore(self.spark, self.live_path("current_metrics"))
        )

    def live_path(self, name: str) -> str:
        """Return a path in the *live state*, which holds events, alerts, decisions, counters and all streaming state."""
        return self.path(f"live/{self._generation}/{name}")

    def live_table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, self.live_path(name), schema)

    def live_records(self, name: str, schema: str) -> CompactingTable:
        """Return a live state table that a stream appends to in every micro-batch."""
        return CompactingTable(self.spark, self.live_path(name), schema)

    def drift_state_folder(self, version: str) -> str:
        """Return a model version's drift state directory. Detector state is only valid with that version's baselines."""
        return self.live_path(f"account_drift_states/{file_name(version)}")

    def clear_live_state(self) -> None:
        """Start a new, empty live state generation. Running jobs keep using the old one, whose files are retained."""
        self._generation += 1
        self._resets.commit({"generation": self._generation}, self._generation)

    def _live_log(self, name: str, generation: int) -> LogTable:
        """Return a generation's log. IDs continue from the source log and from earlier, possibly archived, generations."""

        def get_first_id() -> int:
            if generation:
                return self._live_log(name, generation - 1).next_id()
            (max_id,) = self._given(name).agg(F.max(_LIVE_LOG_ORDER[name][-1])).first()
            return max(FIRST_GENERATED_ID, (max_id or 0) + 1)

        schema = TABLE_SCHEMAS[name] + _EXTRA_LOG_COLUMNS[name]
        return LogTable(
            self.spark,
            self.path(f"live/{generation}/{name}"),
            schema,
            _LIVE_LOG_ORDER[name],
            get_first_id,
        )

    def _is_absent_log(self, name: str) -> bool:
        return name in _EXTRA_LOG_COLUMNS and not has_table(
            self.spark, self.data_dir, name
        )

    def _given(self, name: str) -> DataFrame:
        if self._is_absent_log(name):
            return from_records(self.spark, [], TABLE_SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)


class CurrentMetrics:
    """Dashboard summary: three counters, plus the active model's version and quality metrics."""

    _INITIAL = {
        **dict.fromkeys(COUNTERS, 0),
        "latest_model_version": UNTRAINED,
        **dict.fromkeys(QUALITY_METRICS),
        "last_retrained_at": None,
    }

    def __init__(self, state_store: JsonStateStore):
        self._journal = state_store

    def read(self) -> dict:
        return {**self._INITIAL, **self._journal.read()}

    def has(self, batch_id: WriteId) -> bool:
        return self._journal.has(batch_id)

    def add(
        self,
        counts: Mapping[str, int],
        model_fields: Mapping[str, object],
        batch_id: WriteId,
    ) -> None:
        """Add a batch's counts to the totals. Idempotent per ``batch_id``."""
        current = self.read()
        totals = {name: current[name] + count for name, count in counts.items()}
        self._journal.commit({**current, **totals, **model_fields}, batch_id)

    def reset(self, model_fields: Mapping[str, object]) -> None:
        self._journal.commit({**self._INITIAL, **model_fields}, uuid.uuid4().hex)

    def note_retraining(
        self,
        model_fields: Mapping[str, object],
        retrained_at: datetime,
        retraining_id: WriteId,
    ) -> None:
        self._journal.commit(
            {
                **self.read(),
                **model_fields,
                "last_retrained_at": retrained_at.isoformat(),
            },
            retraining_id,
        )
