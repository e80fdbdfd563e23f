"""Spark session defaults and helpers for the shared checkpoint and scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from swipewatch.sources.files import FileSystemClient, escape_glob

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Whole-stage codegen over a transaction's 40-50 columns emits a method so large that it is JIT-compiled late, or
    # never if it includes a model's formula. Narrower stages, up to a scan of all numeric columns, still use codegen.
    "spark.sql.codegen.maxFields": "34",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_METHOD_BYTES = 8_000
MIN_TASK_BYTES = 128 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("swipewatch").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC and, unless already configured, limit the size of generated methods.

    Stored timestamps have no time zone and represent UTC, as do all days and hours in the results. The limit restricts
    whole-stage codegen to methods that the JVM will JIT-compile. The method that enriches and imputes a full
    transaction exceeds it, and would otherwise be interpreted for every row.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD_BYTES)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="swipewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/swipewatch-{uuid.uuid4().hex}"


def temporary_work_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory under the shared one. It is deleted on exit, so materialize results needed later."""
    return FileSystemClient(spark).temporary_folder(get_shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss.

    The columns get new expression ids, so that the result can be joined back to its source DataFrames.
    """
    get_shared_dir(df.sparkSession)
    return df.toDF(*df.columns).checkpoint()


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory, by default under the shared directory, and read it back.

    Unlike a checkpoint, Parquet is columnar and compact, which benefits large tables that are only partially read.
    """
    path = path or new_scratch_dir(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def holding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames until exit, so that a micro-batch does not leak cached data."""
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield persist


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Each Parquet row group is read by a single task, so a table with only one or two leaves most cores idle. Inputs
    with more row groups are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if num_partitions <= 2 or size_bytes > 2 * ROW_GROUP_BYTES:
        return df
    if (
        size_bytes > 2 * MIN_SPLIT_BYTES
        and df.select(spark_partition_id()).distinct().count() > 2
    ):
        return df
    return df.repartition(num_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
