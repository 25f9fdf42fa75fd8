"""Early-warning risk models for GPU overheating and hardware faults."""

import warnings
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.analytics.faults import is_xid_event
from fleetgauge.functions.clock import MINUTE, time_bucket_index, to_utc
from fleetgauge.operators.sequences import with_rolling_max, with_previous
from fleetgauge.operators.series import gpu_readings
from fleetgauge.session import materialize
from fleetgauge.vocabulary import HOT_THRESHOLD_C

OVERHEAT_FEATURES = ("temp_c", "load_pct", "warming_c", "below_peak_c")
FAULT_FEATURES = ("heat_c", "load_pct", "earlier_event_rate")

# Imputed when a GPU has not reported its utilization.
_DEFAULT_LOAD_PCT = 50.0
# Thermal stress is assumed to occur only above this temperature.
_HEAT_STRESS_THRESHOLD_C = 70.0
# Regularization keeps the fit solvable when a feature is constant or the classes separate perfectly.
_REG_PARAM = 1e-3
_MAX_ITERATIONS = 100


def fit_risk_model(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    untrained: Column | None = None,
) -> Column:
    """Fit a logistic regression and return its probability as a column expression over `features`.

    No model is fitted unless the examples contain both classes. The risk then falls back to
    `untrained` if given, or else to the Laplace-smoothed positive rate.
    """
    total_count, positive_count = examples.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        return (
            F.lit((positive_count + 1) / (total_count + 2))
            if untrained is None
            else untrained
        )
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr(f"double({label_col}) AS label"),
    )
    # IRLS (Newton's method) needs about a dozen passes over the data; gradient methods need a hundred.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=1e-3
    ).fit(train_df)
    if model.summary.numIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"The risk model still moved after {_MAX_ITERATIONS} steps.", RuntimeWarning
        )
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(features, model.coefficients)
    )
    return _sigmoid(sum(terms, F.lit(model.intercept)))


def build_overheat_examples(
    metrics: DataFrame, horizon: timedelta = MINUTE, hot_c: float = HOT_THRESHOLD_C
) -> DataFrame:
    """Return readings up to `hot_c`, with lookback features and an overheat label for `horizon`."""
    readings = gpu_readings(metrics, "temp_c", "util_pct").filter("temp_c IS NOT NULL")
    lookback_columns = {
        "last": F.struct("time", "temp_c"),
        "peak_c": F.col("temp_c"),
        "peak_pct": F.col("util_pct"),
    }
    lookback_df = with_rolling_max(readings, ["gpu_uuid"], -horizon, lookback_columns)
    lookahead_df = with_rolling_max(
        lookback_df, ["gpu_uuid"], horizon, {"coming_c": F.col("temp_c")}
    )
    return lookahead_df.filter(
        (F.col("temp_c") <= hot_c) & F.col("coming_c").isNotNull()
    ).select(
        "gpu_uuid",
        "time",
        "temp_c",
        F.coalesce("util_pct", "peak_pct", F.lit(_DEFAULT_LOAD_PCT)).alias("load_pct"),
        F.expr("coalesce(temp_c - last.temp_c, 0) AS warming_c"),
        F.expr("coalesce(peak_c - temp_c, 0) AS below_peak_c"),
        (F.col("coming_c") > hot_c).alias("overheats"),
    )


def overheat_risk(
    metrics: DataFrame,
    score_from: datetime,
    horizon: timedelta = MINUTE,
    hot_c: float = HOT_THRESHOLD_C,
) -> DataFrame:
    """Score each reading from `score_from` onwards for risk of exceeding `hot_c` within `horizon`.

    To prevent leakage, the model is trained only on examples whose entire horizon precedes
    `score_from`. `overheats` is the observed label, so the result can also be used for evaluation.
    """
    score_from = to_utc(score_from)
    examples = materialize(build_overheat_examples(metrics, horizon, hot_c))
    train_df = examples.filter(F.col("time") < score_from - horizon)
    # If the fleet has never overheated, compare the extrapolated next reading with the threshold.
    fallback_risk = _sigmoid(F.expr("temp_c + warming_c") - hot_c)
    risk = fit_risk_model(
        train_df, OVERHEAT_FEATURES, "overheats", untrained=fallback_risk
    )
    scoring_df = examples.filter(F.col("time") >= score_from)
    return scoring_df.select(
        "gpu_uuid", "time", "temp_c", "overheats", risk.alias("risk")
    )


def build_fault_examples(
    metrics: DataFrame, period: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return one row per GPU and clock-aligned `period` with data, labelled by next-period faults.

    `faults_next` is null if the GPU did not report in the immediately following period, because a
    code first seen after a longer gap could have occurred at any point in it. Features use no data
    after `last_seen`.
    """
    readings = gpu_readings(metrics, "xid", "temp_c", "util_pct").filter(
        "xid IS NOT NULL"
    )
    period_stats = (
        with_previous(readings, ["gpu_uuid"], ["xid"])
        .groupBy("gpu_uuid", time_bucket_index("time", period).alias("period"))
        .agg(
            F.max("time").alias("last_seen"),
            F.greatest(F.max("temp_c") - _HEAT_STRESS_THRESHOLD_C, F.lit(0.0)).alias(
                "heat_c"
            ),
            F.coalesce(F.avg("util_pct"), F.lit(_DEFAULT_LOAD_PCT)).alias("load_pct"),
            F.count_if(is_xid_event()).alias("events"),
        )
    )
    # Each GPU has at most one row per period here, so its reading volume cannot skew the window.
    gpu_window = Window.partitionBy("gpu_uuid").orderBy("last_seen")
    cumulative_events = F.sum("events").over(gpu_window)
    next_period = F.lead("period").over(gpu_window)
    has_next_fault = F.lead("events").over(gpu_window) > 0
    return period_stats.select(
        "gpu_uuid",
        "last_seen",
        "heat_c",
        "load_pct",
        cumulative_events.alias("earlier_events"),
        (cumulative_events / (F.count("*").over(gpu_window) + 1)).alias(
            "earlier_event_rate"
        ),
        F.when(next_period == F.col("period") + 1, has_next_fault).alias("faults_next"),
        next_period.isNull().alias("is_latest"),
    )


def xid_failure_risk(metrics: DataFrame, period: timedelta = 5 * MINUTE) -> DataFrame:
    """Return each GPU's risk of a new XID error in the `period` after its latest, highest first."""
    examples = materialize(build_fault_examples(metrics, period))
    risk = fit_risk_model(
        examples.filter("faults_next IS NOT NULL"), FAULT_FEATURES, "faults_next"
    )
    latest_df = examples.filter("is_latest").select(
        "gpu_uuid",
        "last_seen",
        "heat_c",
        "load_pct",
        "earlier_events",
        risk.alias("risk"),
    )
    return latest_df.orderBy(F.desc("risk"), "gpu_uuid")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
