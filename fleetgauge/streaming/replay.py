"""Replay a stored feed as a stream, preserving its arrival order and batching."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import time_bucket_index
from fleetgauge.session import scratch_folder
from fleetgauge.sources.folders import Folder, stream_files


def replay_by_slot(
    feed: DataFrame,
    arrival_column: str,
    bucket_size: timedelta,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay `feed` through `start_query`, one micro-batch per time bucket of `arrival_column`.

    Which rows a watermark drops depends on batch boundaries, so a replay shows how much data a
    given watermark delay would lose.
    """
    spark = feed.sparkSession
    folder = Folder(spark, scratch_folder(spark, "replay"))
    bucketed_df = feed.withColumn(
        "_slot", time_bucket_index(arrival_column, bucket_size)
    )
    bucketed_df.write.partitionBy("_slot").parquet(f"{folder.location}/waiting")
    buckets = sorted(
        int(name.partition("=")[2]) for name in folder.partitions("waiting")
    )
    folder.create("arrived/none")
    input_glob = f"{folder.location}/arrived/*"
    query = start_query(
        stream_files(spark, input_glob, feed.schema, max_files_per_batch=None)
    )
    try:
        for bucket in buckets:
            folder.move(f"waiting/_slot={bucket}", f"arrived/{bucket}")
            query.processAllAvailable()
    finally:
        query.stop()
