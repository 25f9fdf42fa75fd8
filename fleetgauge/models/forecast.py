"""Day-ahead power forecasts per region, for capacity planning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import HOUR, time_bucket_start, to_utc
from fleetgauge.functions.payloads import is_finite

# Ridge penalty on the daily amplitude, equivalent to this many hours of constant power draw, so
# that the forecast for a region with little history shrinks towards its mean.
_DAMPING_HOURS = 4


def hourly_power_draw(snapshots: DataFrame) -> DataFrame:
    """Kilowatts per cloud, region and hour, as the sum of each GPU's mean power."""
    group_keys = [
        F.col("cloud_provider").alias("cloud"),
        F.col("cloud_region").alias("region"),
        time_bucket_start("snapshot_time", HOUR).alias("hour"),
    ]
    return (
        snapshots.filter(is_finite("power_w"))
        .groupBy(*group_keys, "hostname", "gpu_index", "gpu_uuid")
        .agg(F.avg("power_w").alias("watts"))
        .groupBy("cloud", "region", "hour")
        .agg(F.expr("sum(watts) / 1000 AS kw"))
    )


def region_power_forecast(
    snapshots: DataFrame, start: datetime, hours: int = 24
) -> DataFrame:
    """Return forecast and actual power per region for `hours` from the hour-aligned `start`.

    Regions peak at different times of day, so each gets its own level and 24-hour sinusoid, fitted
    by least squares to the hours before `start`.
    """
    start = to_utc(start)
    fourier_terms = {
        "s": F.expr("sin(hour(hour) * pi() / 12)"),
        "c": F.expr("cos(hour(hour) * pi() / 12)"),
    }
    hourly_power = hourly_power_draw(
        snapshots.filter(F.col("snapshot_time") < start + hours * HOUR)
    )
    hourly_power = hourly_power.withColumns(
        fourier_terms | {"known": F.col("hour") < start}
    )
    moment_aggs = {
        "n": "count(*)",
        "level": "avg(kw)",
        "mean_s": "avg(s)",
        "mean_c": "avg(c)",
        "var_s": "var_pop(s)",
        "var_c": "var_pop(c)",
        "sc": "covar_pop(s, c)",
        "sy": "covar_pop(s, kw)",
        "cy": "covar_pop(c, kw)",
    }
    # Collect the actuals (at most `hours` per region) in the same aggregation to avoid a second scan.
    actuals_sql = "collect_list(struct(hour, kw)) FILTER (WHERE NOT known)"
    region_stats = hourly_power.groupBy("cloud", "region").agg(
        F.expr(f"map_from_entries({actuals_sql}) AS actual"),
        *(
            F.expr(f"{sql} FILTER (WHERE known) AS {name}")
            for name, sql in moment_aggs.items()
        ),
    )
    fitted_df = region_stats.filter("n > 0").selectExpr(
        "*",
        f"var_s + {_DAMPING_HOURS} / (2 * n) AS ss",
        f"var_c + {_DAMPING_HOURS} / (2 * n) AS cc",
        "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS per_s",
        "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS per_c",
    )
    horizon = F.sequence(F.lit(start), F.lit(start + (hours - 1) * HOUR), F.lit(HOUR))
    return (
        fitted_df.withColumn("hour", F.explode(horizon))
        .withColumns(fourier_terms)
        .selectExpr(
            "cloud",
            "region",
            "hour",
            "actual[hour] AS actual_kw",
            "greatest(level + per_s * (s - mean_s) + per_c * (c - mean_c), 0) AS forecast_kw",
        )
    )
