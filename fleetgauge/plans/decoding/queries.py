"""Queries that decode the raw feeds without validating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics import catalog, datapoints
from fleetgauge.functions.payloads import finite_or_null, is_finite
from fleetgauge.sources import otlp, scrapes, snapshots
from fleetgauge.sources.dataset import Dataset
from fleetgauge.vocabulary import GPU_METRIC_PREFIX

_POINT_KEY_COLUMNS = ("request_id", "point_no")


def parse_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and parsed fields of every sample line in every scrape."""
    samples_df = scrapes.parse_exposition(Dataset(spark, data_dir).read("scrapes"))
    status = (
        F.when(F.isnull("name"), "malformed")
        .when(is_finite("value"), "ok")
        .otherwise("non_finite")
    )
    label_pairs_sql = "transform(sort_array(map_entries(labels)), label -> label.key || '=' || label.value)"
    return samples_df.select(
        "scrape_id",
        "line_no",
        status.alias("status"),
        "name",
        finite_or_null("value").alias("value"),
        "time",
        "help",
        "type",
        F.array_size(F.map_keys("labels")).alias("label_count"),
        F.expr(f"array_join({label_pairs_sql}, '|') AS labels"),
    )


def apply_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GPU samples per target and label after applying each target's configured labels."""
    dataset = Dataset(spark, data_dir)
    label_sets_df = scrapes.parse_label_sets(dataset.read("scrapes"))
    gpu_samples = F.filter(
        "samples", lambda sample: sample["name"].startswith(GPU_METRIC_PREFIX)
    )
    sample_counts_df = label_sets_df.withColumn("samples", F.size(gpu_samples)).filter(
        "samples > 0"
    )
    return (
        scrapes.with_target_labels(sample_counts_df, dataset.read("scrape_targets"))
        .selectExpr("*", "inline(map_entries(labels)) AS (label_key, label_value)")
        .groupBy("job", "instance", "label_key", "label_value")
        .agg(F.sum("samples").alias("samples"))
    )


def unpivot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide device snapshots into one labelled sample per gauge."""
    return snapshots.unpivot_snapshots(Dataset(spark, data_dir).read("gpu_snapshots"))


def flatten_otlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per OTLP datapoint with its resource, scope and metric fields."""
    return datapoints.extract_point_metadata(
        _points(spark, data_dir), _POINT_KEY_COLUMNS
    )


def otlp_number_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values, flags and temporality of gauge and sum datapoints."""
    return datapoints.extract_number_points(
        _points(spark, data_dir, attributes=False), _POINT_KEY_COLUMNS
    )


def otlp_histogram_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets of histogram datapoints with their bounds and cumulative counts."""
    return datapoints.explode_histogram_buckets(
        _points(spark, data_dir, attributes=False), _POINT_KEY_COLUMNS
    )


def otlp_exp_histogram_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets of exponential histogram datapoints with their computed bounds."""
    return datapoints.explode_exp_histogram_buckets(
        _points(spark, data_dir, attributes=False), _POINT_KEY_COLUMNS
    )


def otlp_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precomputed quantiles of summary datapoints."""
    return datapoints.explode_summary_quantiles(
        _points(spark, data_dir, attributes=False), _POINT_KEY_COLUMNS
    )


def otlp_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exemplars that link datapoints to traces."""
    return datapoints.explode_exemplars(_points(spark, data_dir), _POINT_KEY_COLUMNS)


def otlp_typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute path in the OTLP requests with its decoded type."""
    return catalog.attribute_inventory(_points(spark, data_dir))


def _points(spark: SparkSession, data_dir: str, attributes: bool = True) -> DataFrame:
    return otlp.extract_datapoints(
        Dataset(spark, data_dir).read("otlp_requests"), attributes=attributes
    )
