"""Spark session configuration and shared scratch storage."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Correctness depends on these settings, so they are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # For duplicate attribute keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so user-provided values take precedence.
TUNING_SETTINGS = {
    # Telemetry compresses about 100x, so a small input on disk is enough to fill a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, and codegen for full rows exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Each stage and scan broadcasts a few kilobytes, for which Spark allocates a full block. Default
# 4 MB blocks bypass the JVM's young generation, so many short stages grow the heap to its limit.
_BROADCAST_BLOCK_SETTING = "spark.broadcast.blockSize", "256k"

# A metrics row takes about 10 bytes on disk, 100 in a shuffle and 1,000 in memory.
ROWS_PER_TASK = 500_000
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 4 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

_task_size_lock = threading.Lock()
_active_override_counts: Counter[SparkSession] = Counter()
_original_task_sizes: dict[SparkSession, dict[str, str | None]] = {}


def configure(
    spark: SparkSession, tuning: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply the library's settings to a running session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in tuning.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.sparkContext._conf.setIfMissing(*_BROADCAST_BLOCK_SETTING)
    return spark


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. The master and resources come from spark-submit or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording a call site for every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("fleetgauge").config(
        map=defaults | (settings or {})
    )
    return configure(builder.getOrCreate())


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that each task can sort full rows in memory.

    Spark sizes tasks by compressed bytes, and the default 128 MB of telemetry expands to over
    10 GB. Aggregations perform better with large tasks, so the original settings are restored
    when the session's last active context exits, on any thread.
    """
    with _task_size_lock:
        if spark not in _active_override_counts:
            parse_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            original = _original_task_sizes[spark] = {
                key: spark.conf.get(key, None) for key in SMALL_TASK_BYTES
            }
            for key, limit in SMALL_TASK_BYTES.items():
                spark.conf.set(
                    key,
                    min(limit, parse_bytes(original[key])) if original[key] else limit,
                )
        _active_override_counts[spark] += 1
    try:
        yield
    finally:
        with _task_size_lock:
            _active_override_counts[spark] -= 1
            if not _active_override_counts[spark]:
                del _active_override_counts[spark]
                for key, size in _original_task_sizes.pop(spark).items():
                    if size is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, size)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, below `spark.checkpoint.dir`."""
    return f"{_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to scratch Parquet files to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return context.getCheckpointDir()
