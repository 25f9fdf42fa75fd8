"""Validation rules for rows written to the metrics table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.payloads import (
    is_histogram_consistent,
    is_finite,
    payload_kind,
)
from fleetgauge.schema import METRIC_COLUMNS, PAYLOAD_KINDS


def reject_reason() -> Column:
    """Return the first rule a row violates, or null. Null values, IDs and attributes are valid."""
    payload_count = F.expr(
        " + ".join(f"int({kind} IS NOT NULL)" for kind in PAYLOAD_KINDS)
    )
    violations = {
        "missing_name": F.expr("name IS NULL OR name = ''"),
        "missing_time": F.expr("time IS NULL"),
        "date_mismatch": F.expr("date IS DISTINCT FROM to_date(time)"),
        "kind_mismatch": (payload_count != 1)
        | ~payload_kind().eqNullSafe(F.col("metric_type")),
        "bucket_mismatch": F.expr("histogram IS NOT NULL") & ~is_histogram_consistent(),
        "non_finite": ~is_finite(F.coalesce("gauge.value", "sum.value")),
    }
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in violations.items())
    )


def with_reject_reason(metrics: DataFrame) -> DataFrame:
    """Add `reject_reason`, null for valid rows. Preserve any reason already set by a reader."""
    existing_reason = ["reject_reason"] if "reject_reason" in metrics.columns else []
    return metrics.withColumn(
        "reject_reason", F.coalesce(*existing_reason, reject_reason())
    )


def validate_metrics(metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows with their `reject_reason`."""
    validated_df = with_reject_reason(metrics)
    valid_df = validated_df.filter("reject_reason IS NULL").selectExpr(*METRIC_COLUMNS)
    return valid_df, validated_df.filter("reject_reason IS NOT NULL")
