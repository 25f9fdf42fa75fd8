"""Linear regression baselines per GPU model: power and temperature as functions of utilization.

Least squares needs only sums, so the snapshots are scanned once and each fit is an aggregation.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import to_utc
from fleetgauge.functions.payloads import is_finite
from fleetgauge.operators.joins import lookup_join
from fleetgauge.session import materialize


def power_model(snapshots: DataFrame, test_from: datetime) -> DataFrame:
    """Return each GPU model's idle watts, watts per percent of utilization, and test RMSE.

    The regression is fitted to snapshots before `test_from`; the rest form the test set.
    """
    valid_df = snapshots.dropna(subset="model_name").filter(
        is_finite("util") & is_finite("power_w")
    )
    split_df = valid_df.withColumn("trains", F.col("snapshot_time") < to_utc(test_from))
    train_aggs = {
        "train_rows": "count(*)",
        "util_low": "min(util)",
        "util_high": "max(util)",
        "intercept": "regr_intercept(power_w, util)",
        "slope": "regr_slope(power_w, util)",
    }
    test_aggs = {
        "test_rows": "count(*)",
        "mean_x": "avg(util)",
        "mean_y": "avg(power_w)",
        "var_x": "var_pop(util)",
        "var_y": "var_pop(power_w)",
        "covariance": "covar_pop(util, power_w)",
    }
    moments = split_df.groupBy("model_name").agg(
        *(
            F.expr(f"{sql} FILTER (WHERE trains) AS {name}")
            for name, sql in train_aggs.items()
        ),
        *(
            F.expr(f"{sql} FILTER (WHERE NOT trains) AS {name}")
            for name, sql in test_aggs.items()
        ),
    )
    # The mean squared error is the variance of the residuals plus the square of their mean.
    variance = "greatest(var_y - 2 * slope * covariance + slope * slope * var_x, 0)"
    bias = "mean_y - intercept - slope * mean_x"
    return moments.selectExpr(
        "model_name",
        "train_rows",
        "test_rows",
        "if(util_low < util_high, intercept, NULL) AS idle_watts",
        "if(util_low < util_high, slope, NULL) AS watts_per_pct",
        f"if(util_low < util_high, sqrt({variance} + pow({bias}, 2)), NULL) AS test_rmse_w",
    )


def cooling_outliers(snapshots: DataFrame, margin_c: float = 3.0) -> DataFrame:
    """Return GPUs more than `margin_c` hotter than their model's baseline at the same utilization.

    Poorly cooled GPUs raise the baseline and mask milder outliers, so the regression is refitted
    without the flagged GPUs until no new ones are found. `round_no` is the iteration that flagged a
    GPU, and `excess_c` is its residual against the final fit.
    """
    valid_df = snapshots.dropna(subset=["model_name", "gpu_uuid"])
    gpu_stats = materialize(
        valid_df.filter(is_finite("util") & is_finite("temp_c"))
        .groupBy("model_name", "gpu_uuid")
        .agg(
            F.expr("count(*) AS snapshots"),
            F.expr("avg(util) AS mean_x"),
            F.expr("avg(temp_c) AS mean_y"),
            F.expr("avg(util * util) AS mean_xx"),
            F.expr("avg(util * temp_c) AS mean_xy"),
            F.expr("min(util) AS util_low"),
            F.expr("max(util) AS util_high"),
            F.expr("int(NULL) AS round_no"),
        )
    )
    for iteration in count(1):
        baselines = _fit_temperature_baselines(gpu_stats.filter("round_no IS NULL"))
        residual = F.expr("mean_y - intercept - slope * mean_x")
        flagged_iteration = F.coalesce(
            "round_no", F.when(residual > margin_c, iteration)
        )
        scored_df = lookup_join(gpu_stats, baselines, ["model_name"]).withColumns(
            {"excess_c": residual, "round_no": flagged_iteration}
        )
        gpu_stats = materialize(scored_df.drop("intercept", "slope"))
        if gpu_stats.filter(F.col("round_no") == iteration).isEmpty():
            break
    outliers = gpu_stats.filter("round_no IS NOT NULL")
    return outliers.select(
        "model_name", "gpu_uuid", "round_no", "snapshots", "excess_c"
    )


def _fit_temperature_baselines(gpu_stats: DataFrame) -> DataFrame:
    mean_columns = ("mean_x", "mean_y", "mean_xx", "mean_xy")
    pooled_stats = gpu_stats.groupBy("model_name").agg(
        F.expr("min(util_low) < max(util_high) AS varies"),
        *(
            F.expr(f"sum({name} * snapshots) / sum(snapshots) AS {name}")
            for name in mean_columns
        ),
    )
    slope = "try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x)"
    return pooled_stats.selectExpr(
        "model_name",
        f"if(varies, coalesce({slope}, 0), 0) AS slope",
        "mean_y - slope * mean_x AS intercept",
    )
