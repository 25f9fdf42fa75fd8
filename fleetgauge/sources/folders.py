"""File utilities for any file system that Spark can access. None of them delete data."""

import math
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import HOUR, time_bucket_index
from fleetgauge.session import ROWS_PER_TASK, small_tasks

_MAX_PARALLEL_MOVES = 16
# A file's label sets exceed the default 1 MB dictionary page, forcing a fallback to plain encoding.
_FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 * 2**20}


class Folder:
    """A path on a Hadoop file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path(name))

    def create(self, name: str = "") -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.isFile(self._path())

    def children(self, name: str = "") -> list[str]:
        """List the names of the entries in a directory."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(name))
        ]

    def partitions(self, name: str = "") -> list[str]:
        """List the `column=value` entries, or return an empty list if the directory is missing."""
        return (
            [child for child in self.children(name) if "=" in child]
            if self.exists(name)
            else []
        )

    def data_files(self, name: str = "") -> Iterator[str]:
        """Yield the relative paths of the Parquet files in a directory and its partitions."""
        for child in self.children(name):
            if child.endswith(".parquet"):
                yield child
            elif "=" in child:
                yield from (
                    f"{child}/{file}" for file in self.data_files(f"{name}/{child}")
                )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.location}/{target}")
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target} in {self.location}")

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move a file to the same relative path in another directory on the same file system."""
        if not self._files.rename(self._path(name), target._path(name)):
            raise OSError(
                f"Could not move {name} from {self.location} to {target.location}"
            )

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.location}/{name}" if name else self.location)


def append_files(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    once: str | None = None,
) -> None:
    """Append `rows` to a Parquet directory, using `once` as an optional idempotency token.

    Safe for concurrent streaming and batch writers. Spark's built-in appends are not: they share
    one temporary directory, which the first writer to finish deletes.
    """
    publish_files(
        rows.sparkSession, stage_files(rows, location, partition_by, once), location
    )


def stage_files(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    once: str | None = None,
) -> str:
    """Write `rows` to a unique hidden staging directory under `location` and return its path.

    A marker file records the committed attempt for the idempotency token `once`. A retry with that
    token skips the write and returns the same directory, containing any files not yet published.
    """
    folder = Folder(rows.sparkSession, location)
    token = once or uuid.uuid4().hex
    marker = f"_staging/{token}/chosen"
    if not folder.exists(marker):
        attempt_dir = f"_staging/{token}/{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by).options(**_FILE_OPTIONS)
        with small_tasks(rows.sparkSession):
            writer.parquet(f"{folder.location}/{attempt_dir}")
        folder.publish_text(marker, attempt_dir)
    return f"{folder.location}/{folder.read_text(marker)}"


def publish_files(spark: SparkSession, staged: str, location: str) -> list[str]:
    """Move the remaining `staged` files to `location` in parallel and return their relative paths."""
    source = Folder(spark, staged)
    target = Folder(spark, location)
    files = list(source.data_files()) if source.exists() else []
    for partition in {"", *(file.rpartition("/")[0] for file in files)}:
        target.create(partition)
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(lambda file: source.hand_over(file, target), files))
    return files


def read_files(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read Parquet or JSON Lines with an explicit schema, failing on malformed records."""
    reader = spark.read.schema(schema).format(file_format).option("mode", "FAILFAST")
    return reader.load(location).selectExpr(*schema.fieldNames())


def refresh_file_index(rows: DataFrame) -> None:
    """Refresh the cached file listing of `rows` so that later actions read the current files."""
    rows._jdf.queryExecution().analyzed().refresh()


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_batch: int | None = 1000,
) -> DataFrame:
    """Read a directory or file as a stream, processing any backlog in bounded micro-batches."""
    if Folder(spark, location).is_file():
        # Spark only streams from directories and globs, so convert the file path to a glob.
        parent, separator, name = location.rpartition("/")
        location = f"{parent}{separator}{{{name}}}"
    reader = (
        spark.readStream.schema(schema).format(file_format).option("mode", "FAILFAST")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(location).selectExpr(*schema.fieldNames())


def ensure_parallelism(
    rows: DataFrame, partition_by: Sequence[Column | str]
) -> DataFrame:
    """Repartition `rows` before expensive parsing if there are fewer partitions than cores.

    Streams and inputs that already have enough partitions are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, *partition_by)


def repartition_for_expansion(
    rows: DataFrame, order: Sequence[Column | str], point_count: Column
) -> DataFrame:
    """Like `ensure_parallelism`, for rows that each expand to `point_count` metrics rows.

    If any task would produce more rows than it can sort in memory, the input is range-partitioned
    by `order` before expansion, while it is still compact.
    """
    total_points, max_task_points = _total_and_max_points_per_task(rows, point_count)
    if max_task_points <= ROWS_PER_TASK:
        return ensure_parallelism(rows, order)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(math.ceil(total_points / ROWS_PER_TASK), parallelism), *order
    )


def repartition_by_weight(
    rows: DataFrame, time: str, key: str, point_count: Column
) -> DataFrame:
    """Like `repartition_for_expansion`, for rows with a skewed `point_count`.

    Spark's range partitioning weights all rows equally. Here, each hour of `time` gets a
    consecutive offset range sized by its point count, and the full range is split into equal
    partitions. Rows are hashed to an offset within their hour to distribute bursts of large rows.
    """
    _, max_task_points = _total_and_max_points_per_task(rows, point_count)
    if max_task_points <= ROWS_PER_TASK:
        return ensure_parallelism(rows, [time, key])
    hour = F.coalesce(time_bucket_index(time, HOUR), F.lit(0))
    hourly_weights = rows.groupBy(hour).agg(F.greatest(F.sum(point_count), F.lit(1)))
    range_entries, total_weight = [], 0
    for hour_index, weight in sorted(hourly_weights.collect()):
        range_entries.append(f"{hour_index}L, array({total_weight}L, {weight}L)")
        total_weight += weight
    hour_range = F.expr(f"map({', '.join(range_entries)})")[hour]
    offset = hour_range[0] + F.pmod(F.xxhash64(time, key), hour_range[1])
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_weight / ROWS_PER_TASK), parallelism)
    return rows.repartitionById(
        num_partitions, (offset / total_weight * num_partitions).cast("int")
    )


def _total_and_max_points_per_task(
    rows: DataFrame, point_count: Column
) -> tuple[int, int]:
    points_per_task = rows.groupBy(F.spark_partition_id()).agg(
        F.sum(point_count).alias("points")
    )
    total_points, max_task_points = points_per_task.agg(
        F.sum("points"), F.max("points")
    ).first()
    return total_points or 0, max_task_points or 0
