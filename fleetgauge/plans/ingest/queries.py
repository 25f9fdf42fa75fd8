"""Batch and streaming ingestion, routing and forwarding of the raw feeds."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics.utilization import utilization_percentiles
from fleetgauge.functions.attributes import get_attribute
from fleetgauge.functions.payloads import number_field, point_attribute, point_value
from fleetgauge.jobs import delivery, export, ingest
from fleetgauge.operators.series import gauge_samples
from fleetgauge.plans.instants import NOW
from fleetgauge.session import materialize, scratch_folder, small_tasks
from fleetgauge.sources import otlp
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.metrics_table import MetricsTable
from fleetgauge.sources.quarantine import Quarantine
from fleetgauge.streaming.ingest import (
    start_otlp_ingest,
    start_otlp_routing,
    start_scrape_ingest,
)
from fleetgauge.vocabulary import (
    FLEET_TAGS,
    INSTANCE_KEY,
    KEEP_PATTERN,
    LABELS,
    LOCATION_KEYS,
)

# Table names that senders use to address the fleet's two metrics tables.
PRODUCTION_TABLE = "ops.fleet.prod_otel_metrics"
STAGING_TABLE = "ops.fleet.stage_otel_metrics"
# Misspelled table names, mapped to the intended table as confirmed by their senders.
TABLE_NAME_CORRECTIONS = dict.fromkeys(
    ["ops.fleet.prod_otel_metric", "OPS.Fleet.prod_otel_metrics"], PRODUCTION_TABLE
)

_DISTRIBUTION_KINDS = ("histogram", "exponential_histogram", "summary")


def ingest_scrapes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep: str = KEEP_PATTERN,
    tags: Mapping[str, str] = FLEET_TAGS,
) -> DataFrame:
    """Ingest the scrapes into a metrics table and return its rows."""
    dataset = Dataset(spark, data_dir)
    table, quarantine = _create_table_and_quarantine(spark, output)
    scrapes = dataset.read("scrapes")
    targets = dataset.read("scrape_targets")
    ingest.ingest_scrapes(scrapes, targets, table, quarantine, keep=keep, tags=tags)
    labels = ("host", "cloud", "region", "gpu_uuid")
    return table.read().select(
        get_attribute("resource.attributes", INSTANCE_KEY).alias("instance"),
        "time",
        "date",
        "service_name",
        "name",
        "description",
        "metric_type",
        number_field("value").alias("value"),
        *(
            point_attribute(LABELS[name], ["gauge", "sum"]).alias(name)
            for name in labels
        ),
    )


def ingest_otlp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the OTLP requests into a metrics table and return its rows."""
    table, quarantine = _create_table_and_quarantine(spark, output)
    ingest.ingest_otlp(
        Dataset(spark, data_dir).read("otlp_requests"), table, quarantine
    )
    return table.read().select(
        "time_unix_nano",
        "time",
        "date",
        "service_name",
        F.expr("instrumentation_scope.name AS scope_name"),
        "name",
        "unit",
        "metric_type",
        number_field("value").alias("value"),
        F.coalesce(*(f"{kind}.count" for kind in _DISTRIBUTION_KINDS)).alias(
            "point_count"
        ),
        F.coalesce(*(f"{kind}.sum" for kind in _DISTRIBUTION_KINDS)).alias("point_sum"),
        point_attribute(LABELS["gpu_uuid"]).alias("gpu_uuid"),
    )


def ingest_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the wide-format snapshots into a metrics table and summarize it by date and gauge."""
    table, _ = _create_table_and_quarantine(spark, output)
    ingest.ingest_snapshots(Dataset(spark, data_dir).read("gpu_snapshots"), table)
    return (
        gauge_samples(table.read(), ["gpu_uuid"], "date")
        .groupBy("date", "name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("gpu_uuid").alias("gpus"),
            F.avg("value").alias("value_avg"),
        )
    )


def raw_feeds_to_utilization(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest both raw feeds into one new table and compute utilization percentiles from it."""
    dataset = Dataset(spark, data_dir)
    table, quarantine = _create_table_and_quarantine(spark)
    ingest.ingest_scrapes(
        dataset.read("scrapes"), dataset.read("scrape_targets"), table, quarantine
    )
    ingest.ingest_otlp(dataset.read("otlp_requests"), table, quarantine)
    return utilization_percentiles(table.read(), now)


def ingest_scrapes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the scrapes as a stream and summarize ingested and rejected lines per target."""
    dataset = Dataset(spark, data_dir)
    table, quarantine = _create_table_and_quarantine(spark)
    scrapes = dataset.stream("scrapes")
    targets = dataset.read("scrape_targets")
    checkpoint = scratch_folder(spark, "checkpoint")
    query = start_scrape_ingest(
        scrapes, targets, table, quarantine, checkpoint, every=None
    )
    query.awaitTermination()
    ingested = table.read().select(
        get_attribute("resource.attributes", INSTANCE_KEY).alias("instance"),
        F.lit("landed").alias("outcome"),
        number_field("value").alias("value"),
        "time",
    )
    rejected = quarantine.read().selectExpr("instance", "reject_reason AS outcome")
    return (
        ingested.unionByName(rejected, allowMissingColumns=True)
        .groupBy("instance", "outcome")
        .agg(
            F.count("*").alias("lines"),
            F.sum("value").alias("value_sum"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def ingest_otlp_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the OTLP requests as a stream and count ingested and rejected records per service."""
    table, quarantine = _create_table_and_quarantine(spark)
    requests = Dataset(spark, data_dir).stream("otlp_requests")
    checkpoint = scratch_folder(spark, "checkpoint")
    start_otlp_ingest(
        requests, table, quarantine, checkpoint, every=None
    ).awaitTermination()
    group_keys = ("service_name", "metric_type")
    ingested = table.read().selectExpr(
        *group_keys, "'landed' AS outcome", "time_unix_nano"
    )
    rejected = quarantine.read().selectExpr(*group_keys, "reject_reason AS outcome")
    return (
        ingested.unionByName(rejected, allowMissingColumns=True)
        .groupBy(*group_keys, "outcome")
        .agg(
            F.count("*").alias("records"),
            F.max("time_unix_nano").alias("last_time_unix_nano"),
        )
    )


def route_otlp_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request to its target table and reconcile the results per requested table name."""
    requests = Dataset(spark, data_dir).read("otlp_requests")
    tables = _create_named_tables(spark, PRODUCTION_TABLE, STAGING_TABLE)
    quarantine = Quarantine(spark, scratch_folder(spark, "quarantine"))
    ingest.route_otlp(requests, tables, quarantine)
    return ingest.reconcile_routing(requests, tables, quarantine)


def route_otlp_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the requests as a stream and count records per table name, service and outcome."""
    requests = Dataset(spark, data_dir).stream("otlp_requests")
    tables = _create_named_tables(spark, PRODUCTION_TABLE, STAGING_TABLE)
    quarantine = Quarantine(spark, scratch_folder(spark, "quarantine"))
    checkpoint = scratch_folder(spark, "checkpoint")
    start_otlp_routing(
        requests, tables, quarantine, checkpoint, every=None
    ).awaitTermination()
    return (
        ingest.read_routed_records(tables, quarantine)
        .groupBy("table_name", "service_name", "outcome")
        .agg(
            F.count("*").alias("records"),
            F.max("time_unix_nano").alias("last_time_unix_nano"),
        )
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    corrections: Mapping[str, str] = TABLE_NAME_CORRECTIONS,
) -> DataFrame:
    """Count records before and after creating a missing staging table and replaying quarantine."""
    requests = Dataset(spark, data_dir).read("otlp_requests")
    tables = _create_named_tables(spark, PRODUCTION_TABLE)
    quarantine = Quarantine(spark, scratch_folder(spark, "quarantine"))

    def summarize_outcomes(replayed: bool) -> DataFrame:
        table_name = ingest.correct_table_name(F.col("table_name"), corrections).alias(
            "table_name"
        )
        grouped = ingest.read_routed_records(tables, quarantine).groupBy(
            table_name, "outcome"
        )
        totals = grouped.agg(
            F.count("*").alias("records"), F.sum("value").alias("value")
        )
        return totals.withColumn("replayed", F.lit(replayed))

    ingest.route_otlp(requests, tables, quarantine)
    before_replay = materialize(summarize_outcomes(replayed=False))
    tables |= _create_named_tables(spark, STAGING_TABLE)
    ingest.replay_quarantine(quarantine, tables, corrections)
    return (
        before_replay.unionByName(summarize_outcomes(replayed=True))
        .groupBy("table_name", "outcome")
        .agg(
            F.expr("sum(if(replayed, 0, records)) AS records_before"),
            F.expr("sum(if(replayed, records, 0)) AS records_after"),
            F.expr("sum(value) FILTER (WHERE replayed) AS value_sum"),
        )
    )


def deliver_scrapes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_points: int = delivery.LARGE_FLEET_POINTS,
    max_wait: timedelta = delivery.LARGE_FLEET_WAIT,
) -> DataFrame:
    """Deliver the scrapes to one table as OTLP requests and reconcile the datapoint counts."""
    inputs = map(
        Dataset(spark, data_dir).read, ("scrapes", "scrape_targets", "collectors")
    )
    export_dir = scratch_folder(spark, "export")
    sinks = _create_table_and_quarantine(spark, output)
    delivery.deliver_scrapes(
        *inputs, export_dir, *sinks, max_points=max_points, max_wait=max_wait
    )
    report = delivery.reconcile_delivery(
        export.read_exported_requests(spark, export_dir), *sinks
    )
    with small_tasks(spark):
        return materialize(report)


def export_otlp_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scrapes as batched OTLP requests, then read back and summarize each batch."""
    dataset = Dataset(spark, data_dir)
    export_dir = scratch_folder(spark, "export")
    inputs = map(dataset.read, ("scrapes", "scrape_targets", "collectors"))
    export.write_requests(
        export.build_otlp_batches(*inputs, PRODUCTION_TABLE), export_dir
    )
    points = otlp.extract_datapoints(export.read_exported_requests(spark, export_dir))
    tag_keys = {"instance": INSTANCE_KEY, **LOCATION_KEYS}
    tagged = points.withColumns(
        {
            name: get_attribute("resource.attributes", key)
            for name, key in tag_keys.items()
        }
    )
    batch_stats = tagged.groupBy("collector_id", "slot_start", "batch_no").agg(
        F.count("*").alias("points"),
        F.count_distinct("instance").alias("instances"),
        F.count_distinct("name").alias("metric_names"),
        F.sum(point_value()).alias("value_sum"),
        *(F.max(name).alias(name) for name in LOCATION_KEYS),
    )
    with small_tasks(spark):
        return materialize(batch_stats)


def _create_table_and_quarantine(
    spark: SparkSession, folder: str | None = None
) -> tuple[MetricsTable, Quarantine]:
    folder = folder or scratch_folder(spark, "landed")
    table = MetricsTable.create(spark, f"{folder}/metrics")
    return table, Quarantine(spark, f"{folder}/quarantine")


def _create_named_tables(spark: SparkSession, *names: str) -> dict[str, MetricsTable]:
    return {
        name: MetricsTable.create(spark, scratch_folder(spark, name)) for name in names
    }
