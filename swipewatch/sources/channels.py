"""Sources and sinks for JSON messages: a Kafka topic, or a directory of text files with one message per line.

Both expose the message text in a ``payload`` column. Topics require Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft, struct
from pyspark.sql.streaming import DataStreamWriter

from swipewatch.operators.ordering import with_row_number
from swipewatch.session import prepare_session

_TOPIC_PREFIX = "kafka://"
_PARTITION_BITS = 16
_LINE_BITS = 40
_FILE_BLOCK = "_file_block"


@dataclass(frozen=True)
class FolderChannel:
    """A directory of text files with one message per line."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.path).toDF("payload")

    def subscribe(
        self, spark: SparkSession, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` files per micro-batch.

        Streaming DataFrames do not support row numbering, so ``assign_message_ids`` adds the ids per micro-batch.
        """
        prepare_session(spark)
        reader = spark.readStream.options(
            **({"maxFilesPerTrigger": batch_limit} if batch_limit else {})
        )
        return reader.text(self.path).select(
            struct("_metadata.file_path", "_metadata.file_block_start").alias(
                _FILE_BLOCK
            ),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("payload"),
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("payload").write.mode("append").text(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once semantics."""
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaChannel:
    """A Kafka topic. A new subscription begins at ``starting_offsets``."""

    servers: str
    name: str
    starting_offsets: str = "latest"

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self._source_options()).load()
        )

    def subscribe(
        self, spark: SparkSession, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` messages per micro-batch."""
        prepare_session(spark)
        limit_options = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        reader = spark.readStream.format("kafka").options(
            **self._source_options(), **limit_options
        )
        return from_kafka_records(
            reader.option("startingOffsets", self.starting_offsets).load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._sink_options()
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once semantics, the strongest guarantee of Spark's Kafka sink."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._sink_options())
        )

    def _source_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}

    def _sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


Channel = FolderChannel | KafkaChannel


def parse_channel(address: str) -> Channel:
    """Parse ``kafka://host:port[,host:port]/name`` as a Kafka topic and any other address as a directory."""
    if not address.startswith(_TOPIC_PREFIX):
        return FolderChannel(address)
    servers, _, topic = address.removeprefix(_TOPIC_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaChannel(servers, topic)


def assign_message_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add ``message_id`` to a file source micro-batch, ordered by batch, file and line. Other batches are unchanged."""
    if _FILE_BLOCK not in batch.columns:
        return batch
    lines = batch.withColumn("place", monotonically_increasing_id())
    numbered = with_row_number(lines, ["received_at", _FILE_BLOCK, "place"], "line_no")
    return numbered.select(
        (col("line_no") + (batch_id << _LINE_BITS)).alias("message_id"),
        "received_at",
        "payload",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``transaction_messages`` schema, deriving the id from the offset and partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records without a key, so that a hot account does not cause partition skew."""
    return messages.select(col("payload").cast("binary").alias("value"))
