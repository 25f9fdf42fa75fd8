"""Metrics table maintenance: provisioning, validation, rewrites, merges and rollups."""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics import catalog
from fleetgauge.functions.clock import HOUR, time_bucket_start
from fleetgauge.functions.payloads import finite_or_null, point_value
from fleetgauge.jobs import derived, upkeep
from fleetgauge.operators import feeds, tagging
from fleetgauge.operators.measures import max_measure, min_measure, row_count
from fleetgauge.operators.series import aggregate_by_labels
from fleetgauge.plans.instants import TODAY, YESTERDAY
from fleetgauge.schema import require_metrics_schema
from fleetgauge.session import scratch_folder, small_tasks
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.folders import ensure_parallelism
from fleetgauge.sources.metrics_table import MetricsTable
from fleetgauge.sources.versioned_table import VersionedTable
from fleetgauge.vocabulary import FLEET_TAGS

_NUM_APPENDS = 4


def provision_metrics_table(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    prefix: str = "prod",
) -> DataFrame:
    """Create a catalog table, load the ingested metrics if it is empty, and profile its columns."""
    metrics = Dataset(spark, data_dir).checked_metrics()
    namespace = namespace or f"fleet_{uuid.uuid4().hex}"
    table = MetricsTable.provision(
        spark, namespace, prefix, scratch_folder(spark, "warehouse")
    )
    if table.read().isEmpty():
        with small_tasks(spark):
            table.append(
                tagging.with_typed_attributes(ensure_parallelism(metrics, ["time"]))
            )
    return upkeep.column_profile(table.read())


def validate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows into a table, quarantine the rest, and return the quarantined rows."""
    metrics = Dataset(spark, data_dir).checked_metrics()
    rejects_dir = scratch_folder(spark, "rejects")
    upkeep.validate_and_load(metrics, _create_scratch_table(metrics), rejects_dir)
    columns = ("record_id", "time", "name", "metric_type", "reject_reason")
    return spark.read.parquet(rejects_dir).select(*columns)


def cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy clustered by time and service, and summarize it by date and service."""
    metrics = Dataset(spark, data_dir).checked_metrics()
    clustered_table = _create_scratch_table(metrics)
    upkeep.cluster_metrics(metrics, clustered_table)
    group_keys = ["date", "service_name"]
    measures = {
        "rows": row_count(),
        "first": min_measure("time"),
        "last": max_measure("time"),
    }
    host_stats = aggregate_by_labels(
        clustered_table.read(), ["host"], group_keys, measures
    )
    flagged = feeds.flag_duplicate_candidates(clustered_table.read())
    record_counts = flagged.groupBy(*group_keys).agg(
        feeds.count_distinct_records().alias("records")
    )
    return (
        host_stats.unionByName(record_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("records").alias("record_ids"),
            F.count("host").alias("hosts"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )


def compact_metrics(
    spark: SparkSession,
    data_dir: str,
    first: date = YESTERDAY.date(),
    last: date = TODAY.date(),
) -> DataFrame:
    """Compact a date range, appending the replica feed before the commit, and summarize by hour."""
    main, replica = _load_both_feeds(spark, data_dir)
    table = _create_scratch_table(main)
    for bucket in range(_NUM_APPENDS):
        table.append(
            main.filter(F.pmod(F.xxhash64("time"), F.lit(_NUM_APPENDS)) == bucket)
        )
    commit_compaction = upkeep.prepare_compaction(table, first, last)
    table.append(replica)
    commit_compaction()
    flagged = feeds.flag_duplicate_candidates(table.read())
    by_hour = flagged.groupBy(
        "date", time_bucket_start("time", HOUR).alias("hour"), "service_name"
    )
    return by_hour.agg(
        F.count("*").alias("row_count"),
        feeds.count_distinct_records().alias("record_ids"),
        F.sum(finite_or_null("gauge.value")).alias("value_sum"),
    )


def expire_metrics(
    spark: SparkSession, data_dir: str, cutoff: date = YESTERDAY.date()
) -> DataFrame:
    """Archive the dates that fleet queries no longer read, and summarize both tables."""
    metrics = Dataset(spark, data_dir).checked_metrics()
    table = _create_scratch_table(metrics)
    archive = _create_scratch_table(metrics)
    table.append(metrics)
    upkeep.expire_metrics(table, archive, cutoff)
    columns = ("date", "name", "record_id", "time")
    live = table.read().selectExpr("'live' AS store", *columns)
    combined = feeds.flag_duplicate_candidates(
        live.union(archive.read().selectExpr("'archive'", *columns))
    )
    return combined.groupBy("store", "date", "name").agg(
        F.count("*").alias("row_count"),
        feeds.count_distinct_records().alias("record_ids"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def debug_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the first five rows of each second and every 200th row after that."""
    return feeds.debug_sample(Dataset(spark, data_dir).metrics())


def upsert_resource_attributes(
    spark: SparkSession, data_dir: str, tags: Mapping[str, str] = FLEET_TAGS
) -> DataFrame:
    """Upsert the fleet tags into each row's resource attributes and profile the result."""
    metrics = (
        Dataset(spark, data_dir)
        .metrics()
        .selectExpr("*", "service_name AS old_service_name")
    )
    tagged = tagging.upsert_resource(metrics, tags)
    return catalog.resource_attribute_profile(
        tagged, "old_service_name", "service_name"
    ).select(
        "old_service_name",
        "attribute_key",
        "value_type",
        "service_name",
        "row_count",
        "distinct_values",
        "least_value",
    )


def resolve_cloud_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing location labels from resource tags and count the changes per region."""
    metrics = (
        Dataset(spark, data_dir)
        .metrics()
        .selectExpr("*", "gauge.attributes AS as_landed")
    )
    return catalog.location_profile(tagging.resolve_cloud_context(metrics), "as_landed")


def assign_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each row's time, date and record ID from its content, and count rows per ID."""
    metrics = Dataset(spark, data_dir).metrics().filter("time_unix_nano > 0")
    keyed = tagging.with_record_keys(
        metrics.selectExpr("*", "record_id AS old_record_id")
    )
    columns = ("old_record_id", "name", "time_unix_nano", "time", "date", "record_id")
    return feeds.with_copy_count(keyed.select(*columns))


def dedupe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy deduplicated by record ID and return its rows."""
    metrics = Dataset(spark, data_dir).checked_metrics()
    deduped_table = _create_scratch_table(metrics)
    deduped_table.append(feeds.dedupe_metrics(metrics))
    return deduped_table.read().select(
        "record_id", "time", "name", point_value().alias("value")
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into one table and compare merged and source counts per date and metric."""
    main, replica = _load_both_feeds(spark, data_dir)
    table = _create_scratch_table(main)
    table.append(feeds.merge_feeds(main, replica))
    merged = table.read().selectExpr(
        "date", "name", "'merged' AS source", "record_id", "time"
    )
    combined = feeds.flag_duplicate_candidates(merged)
    for source, feed in {"main": main, "replica": replica}.items():
        source_df = feed.selectExpr("date", "name", f"'{source}' AS source")
        combined = combined.unionByName(source_df, allowMissingColumns=True)
    return combined.groupBy("date", "name").agg(
        F.expr("count_if(source = 'main') AS main_rows"),
        F.expr("count_if(source = 'replica') AS replica_rows"),
        F.expr("count_if(source = 'merged') AS row_count"),
        feeds.count_distinct_records().alias("record_ids"),
        F.expr("max(time) AS last_time"),
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per metric, the records missing from either feed or mismatched between them."""
    dataset = Dataset(spark, data_dir)
    return feeds.reconcile_feeds(dataset.metrics(), dataset.metrics("replica_metrics"))


def merge_late_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the table from the replica feed and count the inserted rows."""
    main, replica = _load_both_feeds(spark, data_dir)
    table = _create_scratch_table(main)
    table.append(main)
    unmatched_table = VersionedTable(spark, scratch_folder(spark, "unmatched"))
    inserted = upkeep.merge_late_feed(table, replica, unmatched_table)
    stored_rows = table.read().selectExpr("date", "name", "true AS stored")
    new_rows = inserted.select(
        "date", "name", F.expr("false AS stored"), point_value().alias("value")
    )
    return (
        stored_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy("date", "name")
        .agg(
            F.expr("count_if(stored) AS row_count"),
            F.expr("count_if(NOT stored) AS inserted_rows"),
            F.expr("sum(value) AS inserted_value_sum"),
        )
    )


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the main feed, then the replica, and return the latest value per GPU and metric."""
    state_table = VersionedTable(spark, scratch_folder(spark, "latest"))
    for feed in _load_both_feeds(spark, data_dir):
        derived.upsert_latest_readings(state_table, feed)
    return state_table.read()


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feed's hourly rollup, then refresh it with the late-arriving replica feed."""
    main, replica = _load_both_feeds(spark, data_dir)
    rollup = VersionedTable(spark, scratch_folder(spark, "rollup"))
    derived.build_hourly_rollup(rollup, main)
    derived.refresh_hourly_rollup(rollup, main, replica)
    return rollup.read()


def _load_both_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.checked_metrics(), dataset.checked_metrics("replica_metrics")


def _create_scratch_table(template_df: DataFrame) -> MetricsTable:
    spark = template_df.sparkSession
    return MetricsTable.create(
        spark, scratch_folder(spark, "table"), require_metrics_schema(template_df)
    )
