"""End-to-end pipeline for a large fleet: scrapes to OTLP requests to one shared table."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.attributes import get_attribute
from fleetgauge.functions.clock import SECOND
from fleetgauge.functions.payloads import number_field, point_attribute
from fleetgauge.jobs import export
from fleetgauge.jobs.concurrency import run_concurrently
from fleetgauge.jobs.ingest import ingest_otlp
from fleetgauge.sources.metrics_table import MetricsTable
from fleetgauge.sources.otlp import extract_datapoints
from fleetgauge.sources.quarantine import Quarantine
from fleetgauge.vocabulary import LABELS, LOCATION_KEYS

# With hundreds of hosts, fewer and larger requests are worth the added latency.
LARGE_FLEET_POINTS = 2000
LARGE_FLEET_WAIT = 10 * SECOND


def deliver_scrapes(
    scrapes: DataFrame,
    targets: DataFrame,
    collectors: DataFrame,
    requests_dir: str,
    table: MetricsTable,
    quarantine: Quarantine,
    *,
    max_points: int = LARGE_FLEET_POINTS,
    max_wait: timedelta = LARGE_FLEET_WAIT,
    num_writers: int = 2,
) -> None:
    """Export scrapes to a new `requests_dir`, then ingest its files in `num_writers` parallel jobs."""
    spark = table.spark
    table_name = table.name or table.location
    batch_options = {"max_points": max_points, "max_wait": max_wait}
    requests = export.build_otlp_batches(
        scrapes, targets, collectors, table_name, **batch_options
    )
    export.write_requests(requests, requests_dir)
    files = sorted(export.read_exported_requests(spark, requests_dir).inputFiles())
    shards = [
        export.read_exported_requests(spark, files[i::num_writers])
        for i in range(num_writers)
    ]
    run_concurrently(
        spark, [partial(ingest_otlp, shard, table, quarantine) for shard in shards]
    )


def reconcile_delivery(
    requests: DataFrame, table: MetricsTable, quarantine: Quarantine
) -> DataFrame:
    """Per cloud, region and metric, the points that were sent and where they ended up."""

    def key_columns(resource: Column | str, source: str) -> list[Column | str]:
        location_cols = (
            get_attribute(resource, key).alias(name)
            for name, key in LOCATION_KEYS.items()
        )
        return [*location_cols, "name", F.lit(source).alias("found_in")]

    sent_df = extract_datapoints(requests).select(
        *key_columns("resource.attributes", "requests"), "request_id"
    )
    rejected_resource = F.get_json_object("content", "$.resource.attributes")
    rejected_df = quarantine.read().select(key_columns(rejected_resource, "quarantine"))
    ingested_df = table.read().select(
        *key_columns("resource.attributes", "table"),
        point_attribute(LABELS["gpu_uuid"], ["gauge", "sum"]).alias("gpu_uuid"),
        number_field("value").alias("value"),
        "time",
    )
    return (
        sent_df.unionByName(rejected_df, allowMissingColumns=True)
        .unionByName(ingested_df, allowMissingColumns=True)
        .groupBy(*LOCATION_KEYS, "name")
        .agg(
            F.expr("count(DISTINCT request_id) AS requests"),
            F.expr("count_if(found_in = 'requests') AS sent_points"),
            F.expr("count_if(found_in = 'quarantine') AS rejected_points"),
            F.expr("count_if(found_in = 'table') AS landed_rows"),
            F.expr("count(DISTINCT gpu_uuid) AS gpus"),
            F.expr("sum(value) AS value_sum"),
            F.expr("max(time) AS last_time"),
        )
    )
