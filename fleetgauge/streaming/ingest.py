"""Streaming ingest. Runs the batch ingest job on each micro-batch with exactly-once writes."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import SECOND
from fleetgauge.jobs.ingest import ingest_otlp, ingest_scrapes, route_otlp
from fleetgauge.sources.folders import refresh_file_index
from fleetgauge.sources.metrics_table import MetricsTable
from fleetgauge.sources.quarantine import Quarantine
from fleetgauge.streaming.running import batch_token, start_foreach_batch
from fleetgauge.vocabulary import FLEET_TAGS, KEEP_PATTERN

FLUSH_INTERVAL = 5 * SECOND


def start_scrape_ingest(
    scrapes: DataFrame,
    targets: DataFrame,
    table: MetricsTable,
    quarantine: Quarantine,
    checkpoint: str,
    *,
    keep: str = KEEP_PATTERN,
    tags: Mapping[str, str] = FLEET_TAGS,
    every: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Ingest a stream of scrapes with `ingest_scrapes`. `every=None` stops when caught up.

    The file index of `targets` is refreshed for each batch, so targets can be added at runtime.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_token = batch_token(batch_df, batch_id)
        refresh_file_index(targets)
        ingest_scrapes(
            batch_df,
            targets,
            table,
            quarantine,
            keep=keep,
            tags=tags,
            once=idempotency_token,
        )

    return start_foreach_batch(scrapes, process_batch, checkpoint, every)


def start_otlp_ingest(
    requests: DataFrame,
    table: MetricsTable,
    quarantine: Quarantine,
    checkpoint: str,
    *,
    keep: str | None = None,
    tags: Mapping[str, str] | None = None,
    every: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Ingest a stream of OTLP requests with `ingest_otlp`. `every=None` stops when caught up."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_token = batch_token(batch_df, batch_id)
        ingest_otlp(
            batch_df, table, quarantine, keep=keep, tags=tags, once=idempotency_token
        )

    return start_foreach_batch(requests, process_batch, checkpoint, every)


def start_otlp_routing(
    requests: DataFrame,
    tables: Mapping[str, MetricsTable],
    quarantine: Quarantine,
    checkpoint: str,
    *,
    every: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Route a stream of OTLP requests with `route_otlp`. `every=None` stops when caught up."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        route_otlp(batch_df, tables, quarantine, once=batch_token(batch_df, batch_id))

    return start_foreach_batch(requests, process_batch, checkpoint, every)
