"""Ingestion monitoring: ingest rates, reporting gaps, scrape target health and delivery lag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.attributes import get_attribute
from fleetgauge.functions.clock import (
    MINUTE,
    SECOND,
    seconds_between,
    time_bucket_start,
    to_utc,
)
from fleetgauge.operators.joins import lookup_join
from fleetgauge.operators.measures import aggregate_measures, row_count
from fleetgauge.operators.percentiles import exact_percentiles
from fleetgauge.operators.ranking import top_k
from fleetgauge.operators.selection import (
    filter_by_date_range,
    filter_recent,
    drop_null_times,
)
from fleetgauge.operators.sequences import SPAN_MEASURES
from fleetgauge.operators.series import gauge_samples, aggregate_by_time_bucket
from fleetgauge.sources.otlp import extract_datapoints
from fleetgauge.sources.scrapes import has_sample
from fleetgauge.vocabulary import GPU_METRIC_PREFIX, INSTANCE_KEY


def ingest_rate(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = 15 * MINUTE
) -> DataFrame:
    """Count rows and distinct metric names per minute, newest first.

    Rows whose partition date is before both yesterday and the lookback window are excluded.
    """
    now = to_utc(now)
    start_date = min(now - timedelta(days=1), now - lookback).date()
    recent_metrics = filter_recent(
        filter_by_date_range(metrics, start_date), lookback, now
    )
    counts = aggregate_measures(
        recent_metrics,
        [time_bucket_start("time", MINUTE).alias("minute"), "name"],
        {"rows": row_count()},
    )
    return aggregate_ingest_rate(counts, "minute").orderBy(F.desc("minute"))


def aggregate_ingest_rate(counts: DataFrame, period_col: str) -> DataFrame:
    """Roll up per-metric `rows` counts into `rows_ingested` and `distinct_metrics` per period."""
    return counts.groupBy(period_col).agg(
        F.sum("rows").alias("rows_ingested"), F.count("name").alias("distinct_metrics")
    )


def recent_samples(
    metrics: DataFrame, now: datetime | None = None, k: int = 20
) -> DataFrame:
    """Return the latest `k` rows from today's partition, with their labels."""
    labels = ["host", "cloud", "region", "gpu_idx"]
    today = to_utc(now).date()
    candidates = filter_by_date_range(metrics, today, today)
    # Labels only break ties, so push down a timestamp cutoff to prune most rows at the scan.
    latest_times = top_k(
        drop_null_times(candidates).select("time"), [F.desc("time")], k
    )
    num_times, cutoff = latest_times.agg(
        F.count("*"), F.unix_micros(F.min("time"))
    ).first()
    if num_times == k > 0:
        candidates = candidates.filter(f"time >= timestamp_micros({cutoff})")
    tiebreakers = [
        "name",
        "host",
        "gpu_idx",
        "record_id",
        "service_name",
        "value",
        "cloud",
        "region",
    ]
    latest_samples = top_k(
        gauge_samples(candidates, labels, "service_name"),
        [F.desc("time"), *map(F.asc_nulls_last, tiebreakers)],
        k,
    )
    return latest_samples.select("time", "service_name", "name", "value", *labels)


def reporting_gaps(
    metrics: DataFrame, now: datetime | None = None, max_gap: timedelta = 30 * SECOND
) -> DataFrame:
    """Find per-GPU reporting gaps longer than `max_gap`. Ongoing gaps have a null `gap_end`."""
    # A longer gap cannot fit within one `max_gap` bucket, so min and max time per bucket suffice.
    spans = aggregate_by_time_bucket(
        metrics, ["gpu_uuid"], SPAN_MEASURES, max_gap, "slot"
    )
    gap_end = F.lead("start_time").over(Window.partitionBy("gpu_uuid").orderBy("slot"))
    gaps = spans.filter("gpu_uuid IS NOT NULL").select(
        "gpu_uuid", F.col("end_time").alias("gap_start"), gap_end.alias("gap_end")
    )
    gap_seconds = seconds_between(
        "gap_start", F.coalesce("gap_end", F.lit(to_utc(now)))
    )
    return gaps.withColumn("seconds", gap_seconds).filter(
        gap_seconds > max_gap.total_seconds()
    )


def target_health(
    scrapes: DataFrame,
    targets: DataFrame,
    now: datetime | None = None,
    stale_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Classify each configured or scraped target as 'up', 'down' or 'never_polled'.

    A poll succeeds if it returns a GPU sample. A target is up if its latest poll succeeded and is
    not stale. `listed` indicates whether the target appears in `targets`.
    """
    polls = scrapes.groupBy("job", "instance", "scrape_time").agg(
        F.bool_or(has_sample("body", GPU_METRIC_PREFIX)).alias("good")
    )
    configured_targets = targets.selectExpr("job", "instance", "true AS listed")
    poll_stats = (
        polls.unionByName(configured_targets, allowMissingColumns=True)
        .groupBy("job", "instance")
        .agg(
            F.expr("count(listed) > 0 AS listed"),
            F.expr("count(scrape_time) AS polls"),
            F.expr("count_if(good) AS good_polls"),
            F.expr("max(scrape_time) FILTER (WHERE good) AS last_good_time"),
            F.expr("max(scrape_time) AS last_time"),
        )
    )
    is_fresh = F.col("last_good_time") >= to_utc(now) - stale_after
    status = (
        F.when(F.expr("polls = 0"), "never_polled")
        .when(F.expr("last_good_time = last_time") & is_fresh, "up")
        .otherwise("down")
    )
    return poll_stats.withColumn("status", status).drop("last_time")


def delivery_lag(
    requests: DataFrame, collectors: DataFrame, late_after: timedelta = 2 * MINUTE
) -> DataFrame:
    """Report request retries and datapoint delivery lag per collector."""
    lag_seconds = seconds_between("time", "received_at")
    points = drop_null_times(extract_datapoints(requests, attributes=False))
    lag_counts = aggregate_measures(
        points, ["collector_id", lag_seconds.alias("value")], {"n": row_count()}
    )
    lag_stats = exact_percentiles(
        lag_counts,
        ["collector_id"],
        {"lag_p50_s": 0.5, "lag_p99_s": 0.99},
        F.sum("n").alias("points"),
        F.sum(F.when(F.col("value") > late_after.total_seconds(), F.col("n"))).alias(
            "late_points"
        ),
        F.max("value").alias("lag_max_s"),
        weight="n",
    )
    report = _count_requests_and_retries(requests).join(
        lag_stats, "collector_id", "left"
    )
    collector_names = collectors.select("collector_id", "collector_name")
    return lookup_join(report, collector_names, ["collector_id"]).selectExpr(
        "collector_id",
        "collector_name",
        "requests",
        "retries",
        "coalesce(points, 0) AS points",
        "coalesce(late_points, 0) AS late_points",
        "lag_p50_s",
        "lag_p99_s",
        "lag_max_s",
    )


def fast_clocks(requests: DataFrame) -> DataFrame:
    """Find senders whose event times are later than their arrival times, with the maximum skew.

    Lookback windows have no upper bound, so future-dated points are treated as the latest until
    wall-clock time passes them.
    """
    skew_seconds = seconds_between("received_at", "time")
    instance = get_attribute("resource.attributes", INSTANCE_KEY).alias("instance")
    sender_stats = (
        drop_null_times(extract_datapoints(requests))
        .groupBy("service_name", instance)
        .agg(
            F.count("*").alias("points"),
            F.count_if(skew_seconds > 0).alias("future_points"),
            F.max(skew_seconds).alias("max_ahead_s"),
        )
    )
    return sender_stats.filter("future_points > 0")


def _count_requests_and_retries(requests: DataFrame) -> DataFrame:
    """Count requests and retries per collector.

    A retry duplicates the payload of an earlier request from any collector. Payloads are hashed
    first so that only their digests are shuffled.
    """
    deliveries = requests.groupBy(
        F.sha2("payload", 256).alias("digest"), "collector_id"
    ).agg(F.count("*").alias("requests"), F.min("request_id").alias("first_id"))
    is_first_sender = "first_id = min(first_id) OVER (PARTITION BY digest)"
    retries = F.expr(f"if(digest IS NULL, 0, requests - int({is_first_sender}))")
    return (
        deliveries.withColumn("retries", retries)
        .groupBy("collector_id")
        .agg(F.sum("requests").alias("requests"), F.sum("retries").alias("retries"))
    )
