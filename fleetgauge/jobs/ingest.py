"""Ingest raw feeds, writing each record to a metrics table or to the quarantine.

A feed is parsed once and written once, to a staging directory partitioned by destination. Its
files are then moved into place, so the tables and the quarantine must share a file system.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.payloads import number_field
from fleetgauge.operators.selection import filter_by_name_pattern
from fleetgauge.operators.tagging import upsert_resource, with_record_keys
from fleetgauge.operators.validation import with_reject_reason
from fleetgauge.schema import METRIC_COLUMNS
from fleetgauge.sources.folders import Folder, publish_files, stage_files
from fleetgauge.sources.metrics_table import APPEND_SORT_COLUMNS, MetricsTable
from fleetgauge.sources.otlp import flatten_otlp
from fleetgauge.sources.quarantine import REJECTION_COLUMN, Quarantine, rejection_struct
from fleetgauge.sources.scrapes import (
    parse_label_sets,
    samples_to_metrics,
    with_target_labels,
)
from fleetgauge.sources.snapshots import snapshot_label_sets
from fleetgauge.vocabulary import FLEET_TAGS, KEEP_PATTERN

TABLE_NOT_FOUND = "table_not_found"

# Source SQL expressions for the quarantine columns.
_VALIDATION_FIELDS = {
    name: name for name in ("reject_reason", "service_name", "name", "metric_type")
}
_REQUEST_FIELDS = {
    "feed": "'otlp'",
    "document_id": "request_id",
    "collector_id": "collector_id",
    "arrived_at": "received_at",
    "table_name": "table_name",
}


def ingest_scrapes(
    scrapes: DataFrame,
    targets: DataFrame,
    table: MetricsTable,
    quarantine: Quarantine,
    *,
    keep: str = KEEP_PATTERN,
    tags: Mapping[str, str] = FLEET_TAGS,
    once: str | None = None,
) -> None:
    """Parse, label, filter, tag and validate scrapes, and append them to `table`.

    Args:
        scrapes: Raw scrapes, as returned by `read_scrapes`.
        targets: The labels to add for each job and instance.
        keep: A regex that must match the full metric name. Other metrics are silently dropped.
        tags: Resource attributes to set on every row.
        once: An idempotency key. Rerunning with the same key adds no duplicate rows.
    """
    label_sets = with_target_labels(parse_label_sets(scrapes, portioned=True), targets)
    metrics = filter_by_name_pattern(samples_to_metrics(label_sets, tags), keep)
    rejection_details = rejection_struct(
        **_VALIDATION_FIELDS,
        feed="'scrape'",
        document_id="scrape_id",
        position="line_no",
        collector_id="collector_id",
        arrived_at="scrape_time",
        instance="instance",
        content="line",
    )
    _commit_staged(
        _validate_and_stage(
            metrics, rejection_details, F.lit(_destination_key(table)), quarantine, once
        ),
        [table],
        quarantine,
    )


def ingest_otlp(
    requests: DataFrame,
    table: MetricsTable,
    quarantine: Quarantine,
    *,
    keep: str | None = None,
    tags: Mapping[str, str] | None = None,
    once: str | None = None,
) -> None:
    """Flatten and validate export requests, and append their datapoints to `table`.

    A malformed request is quarantined in full. An invalid datapoint does not block the rest of its
    request. Options are the same as for `ingest_scrapes`, but filtering and tagging default to off.
    """
    metrics = flatten_otlp(requests)
    if keep is not None:
        metrics = filter_by_name_pattern(metrics, keep)
    if tags:
        metrics = with_record_keys(upsert_resource(metrics, tags))
    staging_dir = _validate_and_stage(
        metrics,
        _otlp_rejection_details(),
        F.lit(_destination_key(table)),
        quarantine,
        once,
    )
    _commit_staged(staging_dir, [table], quarantine)


def route_otlp(
    requests: DataFrame,
    tables: Mapping[str, MetricsTable],
    quarantine: Quarantine,
    *,
    once: str | None = None,
) -> None:
    """Route each request to the entry in `tables` that exactly matches its `table_name`.

    Unmatched requests are quarantined in full, because a misspelled name must not create a table.
    """
    _commit_staged(
        _stage_routed_requests(requests, tables, quarantine, once),
        tables.values(),
        quarantine,
    )


def replay_quarantine(
    quarantine: Quarantine,
    tables: Mapping[str, MetricsTable],
    corrections: Mapping[str, str] | None = None,
) -> None:
    """Replay `TABLE_NOT_FOUND` requests whose table now exists, after applying name `corrections`.

    One atomic step removes them from the quarantine and records their staging directory. A rerun
    first completes any interrupted replay, so no request is ingested twice.
    """
    for staging_dir in quarantine.files().handovers():
        _commit_staged(staging_dir, tables.values(), quarantine)
    rejection = F.col(REJECTION_COLUMN)
    corrected_name = correct_table_name(rejection["table_name"], corrections or {})
    is_replayable = (
        (rejection["reject_reason"] == TABLE_NOT_FOUND) & corrected_name.isin(*tables)
    ).eqNullSafe(True)
    affected_partitions = quarantine.files().snapshot().dates_with(is_replayable)
    if not affected_partitions.files:
        return
    rejected_df = affected_partitions.read()
    requests = rejected_df.filter(is_replayable).select(
        rejection["document_id"].alias("request_id"),
        rejection["collector_id"].alias("collector_id"),
        rejection["arrived_at"].alias("received_at"),
        corrected_name.alias("table_name"),
        rejection["content"].alias("payload"),
    )
    staging_dir = _stage_routed_requests(requests, tables, quarantine, None)
    commit_replacement = affected_partitions.prepare_replacement(
        rejected_df.filter(~is_replayable), handover=staging_dir
    )
    commit_replacement()
    _commit_staged(staging_dir, tables.values(), quarantine)


def correct_table_name(table_name: Column, corrections: Mapping[str, str]) -> Column:
    """Map `table_name` through `corrections`, leaving names without a correction unchanged."""
    cases = (
        F.when(table_name == old_name, new_name)
        for old_name, new_name in corrections.items()
    )
    return F.coalesce(*cases, table_name)


def read_routed_records(
    tables: Mapping[str, MetricsTable], quarantine: Quarantine
) -> DataFrame:
    """Return the `table_name`, `service_name` and `outcome` of every record written by routing.

    Successfully ingested records also include `time_unix_nano` and `value`.
    """
    outcome = f"if(reject_reason = '{TABLE_NOT_FOUND}', 'not_found', reject_reason) AS outcome"
    records = quarantine.read().selectExpr("table_name", "service_name", outcome)
    for name, table in tables.items():
        ingested_df = table.read().select(
            F.lit(name).alias("table_name"),
            "service_name",
            F.lit("landed").alias("outcome"),
            "time_unix_nano",
            number_field("value").alias("value"),
        )
        records = records.unionByName(ingested_df, allowMissingColumns=True)
    return records


def reconcile_routing(
    requests: DataFrame, tables: Mapping[str, MetricsTable], quarantine: Quarantine
) -> DataFrame:
    """Reconcile `requests` with the rows that `route_otlp` wrote, per table name."""
    is_unmatched = F.col("reject_reason") == TABLE_NOT_FOUND
    rejected_df = quarantine.read().withColumnsRenamed(
        {"position": "point_no", "content": "payload"}
    )
    unmatched_df = rejected_df.filter(is_unmatched).select(
        "document_id", "table_name", "payload"
    )
    rejection_kind = "if(point_no IS NULL, 'malformed', 'rejected') AS kind"
    dfs = [
        requests.selectExpr("table_name", "'request' AS kind"),
        flatten_otlp(unmatched_df, attributes=False).selectExpr(
            "table_name", rejection_kind
        ),
        rejected_df.filter(~is_unmatched).selectExpr("table_name", rejection_kind),
        *(
            table.read().select(F.lit(name), F.lit("landed"))
            for name, table in tables.items()
        ),
    ]
    status = F.when(F.col("table_name").isin(*tables), "accepted").otherwise(
        "not_found"
    )
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name", status.alias("status"))
        .agg(
            F.expr("count_if(kind = 'request') AS requests"),
            F.expr("count_if(kind = 'malformed') AS malformed_requests"),
            F.expr("count_if(kind IN ('landed', 'rejected')) AS datapoints"),
            F.expr("count_if(kind = 'landed') AS landed_rows"),
        )
    )


def ingest_snapshots(
    snapshots: DataFrame,
    table: MetricsTable,
    *,
    tags: Mapping[str, str] = FLEET_TAGS,
    once: str | None = None,
) -> None:
    """Append the finite readings of wide-format device snapshots to `table` as scraped metrics."""
    metrics = samples_to_metrics(snapshot_label_sets(snapshots), tags)
    table.append(metrics.selectExpr(*METRIC_COLUMNS), once)


def _otlp_rejection_details() -> Column:
    datapoint = f"to_json(struct({', '.join(METRIC_COLUMNS)}))"
    content = f"if(point_no IS NULL, malformed_payload, {datapoint})"
    return rejection_struct(
        **_VALIDATION_FIELDS, **_REQUEST_FIELDS, position="point_no", content=content
    )


def _stage_routed_requests(
    requests: DataFrame,
    tables: Mapping[str, MetricsTable],
    quarantine: Quarantine,
    once: str | None,
) -> str:
    cases = (
        F.when(F.col("table_name") == name, _destination_key(table))
        for name, table in tables.items()
    )
    destination = F.coalesce(*cases, F.lit(None).cast("string"))
    metrics = flatten_otlp(
        requests, refusal=F.when(destination.isNull(), TABLE_NOT_FOUND)
    )
    return _validate_and_stage(
        metrics, _otlp_rejection_details(), destination, quarantine, once
    )


def _validate_and_stage(
    metrics: DataFrame,
    rejection_details: Column,
    destination: Column,
    quarantine: Quarantine,
    once: str | None,
) -> str:
    """Validate and stage `metrics`. `destination` is the `_destination_key` of a valid row's table."""
    is_rejected = F.isnotnull("reject_reason")
    validated_df = with_reject_reason(metrics).select(
        *METRIC_COLUMNS,
        F.when(is_rejected, rejection_details).alias(REJECTION_COLUMN),
        F.when(is_rejected, _destination_key(quarantine))
        .otherwise(destination)
        .alias("destination"),
    )
    dated_df = validated_df.withColumn(
        "date", F.nvl2(REJECTION_COLUMN, f"{REJECTION_COLUMN}.arrival_date", "date")
    )
    partition_cols = ["destination", "date"]
    sorted_df = dated_df.sortWithinPartitions(*partition_cols, *APPEND_SORT_COLUMNS)
    return stage_files(sorted_df, quarantine.location, partition_cols, once)


def _commit_staged(
    staging_dir: str, tables: Collection[MetricsTable], quarantine: Quarantine
) -> None:
    for table in tables:
        table.publish(
            f"{staging_dir}/destination={_destination_key(table)}", validated=True
        )
    rejected_dir = f"{staging_dir}/destination={_destination_key(quarantine)}"
    publish_files(quarantine.spark, rejected_dir, quarantine.location)
    remaining = Folder(quarantine.spark, staging_dir)
    if remaining.exists() and any(remaining.data_files()):
        raise ValueError(
            f"{staging_dir} holds rows of an earlier run for a table that was not given"
        )


def _destination_key(destination: MetricsTable | Quarantine) -> str:
    """Return a path-safe key for `destination` that is stable across restarts."""
    return sha256(destination.location.encode()).hexdigest()[:16]
