"""Streaming views, each run over all available data and then read from its output table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import MINUTE, time_bucket_start
from fleetgauge.operators.validation import validate_metrics
from fleetgauge.session import scratch_folder, small_tasks
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.otlp import extract_datapoints
from fleetgauge.streaming import views
from fleetgauge.streaming.dedupe import DedupedTable
from fleetgauge.streaming.replay import replay_by_slot
from fleetgauge.streaming.sessions import HostSessions
from fleetgauge.streaming.windows import LiveTable, WindowedView, start_closed_windows


def live_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct metrics per minute."""
    return _run_live_view(spark, data_dir, views.ingest_rate())


def live_power_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum power samples per cloud and minute."""
    return _run_live_view(spark, data_dir, views.power_draw())


def closed_minute_power_draw(
    spark: SparkSession, data_dir: str, max_delay: timedelta = 2 * MINUTE
) -> DataFrame:
    """Emit power per cloud and minute once the watermark closes the window, dropping late samples.

    The requests are replayed in ten-minute batches by arrival time.
    """
    requests = Dataset(spark, data_dir).read("otlp_requests")
    output = scratch_folder(spark, "closed")
    checkpoint = scratch_folder(spark, "checkpoint")

    def start_query(stream: DataFrame) -> StreamingQuery:
        valid_df, _ = validate_metrics(extract_datapoints(stream))
        gauges = valid_df.filter("gauge IS NOT NULL")
        view = views.power_draw()
        return start_closed_windows(
            gauges, view, output, checkpoint, max_delay=max_delay, every=timedelta(0)
        )

    Folder(spark, output).create()
    replay_by_slot(requests, "received_at", 10 * MINUTE, start_query)
    output_schema = "cloud string, minute timestamp, kilowatts double, samples bigint"
    return spark.read.schema(output_schema).parquet(output)


def live_thermal_throttling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPU-minutes that ran hot and stayed below the rated clock speed."""
    return _run_live_view(spark, data_dir, views.thermal_throttling())


def live_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilization percentiles per cloud and region over a one-hour sliding window."""
    return _run_live_view(spark, data_dir, views.utilization_percentiles())


def live_underutilized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPUs whose p95 utilization is below 10% over a one-hour sliding window."""
    return _run_live_view(spark, data_dir, views.underutilized_gpus())


def live_xid_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return XID codes and affected GPUs per cloud and region over a one-day sliding window."""
    return _run_live_view(spark, data_dir, views.xid_errors())


def live_xid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per GPU, XID error code and day."""
    return _run_live_view(spark, data_dir, views.xid_alerts())


def live_hottest_gpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest GPUs in each five-minute sliding window."""
    return _run_live_view(spark, data_dir, views.hottest_gpus())


def live_memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPUs using more than 80% of their memory in each five-minute sliding window."""
    return _run_live_view(spark, data_dir, views.memory_pressure())


def live_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's reporting activity using a one-minute inactivity gap."""
    return _catch_up_and_read(
        HostSessions(spark, scratch_folder(spark, "sessions")), spark, data_dir
    )


def live_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table into a deduplicated copy and count its rows per minute and metric."""
    schema = Dataset(spark, data_dir).metrics_table().schema
    table = DedupedTable(spark, scratch_folder(spark, "deduped"), schema)
    with small_tasks(spark):
        deduped = _catch_up_and_read(table, spark, data_dir)
    return deduped.groupBy(
        time_bucket_start("time", MINUTE).alias("minute"), "name"
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(record_id IS NULL) AS rows_without_id"),
    )


def _run_live_view(spark: SparkSession, data_dir: str, view: WindowedView) -> DataFrame:
    return _catch_up_and_read(
        LiveTable(spark, scratch_folder(spark, "live"), view), spark, data_dir
    )


def _catch_up_and_read(
    table: LiveTable | HostSessions | DedupedTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    table.start(
        Dataset(spark, data_dir).metrics_table().stream(), every=None
    ).awaitTermination()
    return table.read()
