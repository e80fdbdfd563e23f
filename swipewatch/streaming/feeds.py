"""Run streaming jobs on input from a table, an ordered replay of a table, or a topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from swipewatch.functions.json_text import computed_once, parse_fields
from swipewatch.schemas import ALERT_ORDER, MESSAGE_ORDER, REQUEST_ORDER, TABLE_SCHEMAS
from swipewatch.session import default_settings
from swipewatch.sources.channels import parse_channel, assign_message_ids
from swipewatch.sources.stores import JsonStateStore
from swipewatch.workspace import Workspace

ARRIVAL_ORDER = {
    "transaction_messages": MESSAGE_ORDER,
    "prediction_requests": REQUEST_ORDER,
    "drift_alert_log": ALERT_ORDER,
    "scored_events": ("log_id",),
}
# Window state can exceed the heap on high-volume streams, so default to RocksDB unless the session overrides it.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

WriterFactory = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class Feed:
    """Runs a streaming query. By default, it processes all available rows of a table in the data directory and stops.

    ``source``: a topic or directory of JSON messages to read instead (see ``sources.channels``). Unless the job reads
    raw messages, each must match the table's schema; messages missing the table's timestamp or ID are dropped.
    ``interval``: keep running with this processing-time trigger interval, such as ``"10 seconds"``.
    ``batches``: replay the table's pending rows in arrival order, in this many micro-batches.
    ``checkpoint``: the checkpoint location, by default inside the output directory. The two must stay paired.
    ``batch_limit``: the maximum number of files, or topic messages, per micro-batch.

    For log tables, the stream also includes rows that jobs have appended in the output directory.
    """

    source: str | None = None
    interval: str | None = None
    batches: int | None = None
    checkpoint: str | None = None
    batch_limit: int | None = None

    def __post_init__(self) -> None:
        if self.batches and (self.source or self.interval or self.batch_limit):
            raise ValueError(
                "A replay in batches takes no source, interval or batch limit."
            )

    def run(
        self,
        workspace: Workspace,
        job: str,
        table: str,
        make_writer: WriterFactory,
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Stream rows with the schema of ``table`` to the writer, using the job's own checkpoint.

        Spark cannot prune columns through ``foreachBatch``, so jobs that need only a few should pass ``columns``.
        """
        _require_unchanged(
            workspace, job, "feed", "replay" if self.batches else "direct"
        )
        if self.batches:
            self._replay(workspace, job, table, make_writer, columns)
            return
        if self.source is None:
            df = workspace.stream(table, self.batch_limit)
        else:
            df = parse_channel(self.source).subscribe(workspace.spark, self.batch_limit)
            if table != "transaction_messages":
                df = computed_once(
                    df, "row", parse_fields(col("payload"), TABLE_SCHEMAS[table])
                ).select("row.*")
                df = df.dropna(subset=list(ARRIVAL_ORDER[table]))
        self._drain(workspace, job, make_writer(df.select(*columns)))

    def _replay(
        self,
        workspace: Workspace,
        job: str,
        table: str,
        make_writer: WriterFactory,
        columns: Sequence[str],
    ) -> None:
        """Append each range of rows to a landing table and stream it as one micro-batch, which may span many files."""
        landing_table = workspace.live_table(f"{job}/landing")
        for batch_number, batch_df in workspace.inputs(table).deliveries(
            ARRIVAL_ORDER[table], self.batches, landing_table.path
        ):
            landing_table.append(batch_df.select(*columns), batch_number)
            self._drain(workspace, job, make_writer(landing_table.stream()))

    def _drain(self, workspace: Workspace, job: str, writer: DataStreamWriter) -> None:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(workspace.spark, _STATE_STORE_CONFIG):
            query = writer.start(
                checkpointLocation=self.checkpoint
                or workspace.live_path(f"{job}/checkpoint")
            )
        try:
            _require_unchanged(workspace, job, "checkpoint", query.id)
            query.awaitTermination()
        finally:
            query.stop()


def foreach_batch_writer(
    job: str, process_batch: Callable[[DataFrame, str], object]
) -> WriterFactory:
    """Return a writer factory that calls ``process_batch`` per micro-batch, with an ID that is stable on retry."""

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        process_batch(
            assign_message_ids(batch_df, batch_number), f"{job}-{batch_number}"
        )

    return lambda stream_df: stream_df.writeStream.foreachBatch(handle_batch)


def _require_unchanged(
    workspace: Workspace, job: str, setting: str, value: str
) -> None:
    """Raise if ``setting`` has changed since the job's first run.

    A new checkpoint would skip new batches as already committed, and a different feed would reprocess old rows.
    """
    initial_settings = JsonStateStore(
        workspace.spark, workspace.live_path(f"{job}/first_start")
    )
    initial_settings.commit({setting: value}, setting)
    if initial_settings.read(setting)[setting] != value:
        raise ValueError(
            f"This stream was started with another {setting}. Use that, a new output folder, or reset_state."
        )
