"""Helpers for running `foreachBatch` streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import duration_text


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` on each micro-batch.

    `every` is the trigger interval. With `every=None` the query processes all available input and
    then stops. The last batch is reprocessed after a failure, so `process_batch` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=duration_text(every)).start()


def batch_token(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch's idempotency token, stable across restarts and unique per query."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "A batch token exists only while a stream is handling that batch."
        )
    return f"{query_id}-{batch_id}"
