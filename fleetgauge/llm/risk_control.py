"""Cutoffs with a bounded false rejection rate ("Learn then Test", Angelopoulos et al., 2021).

A signal is a non-negative score where higher means worse. Cutoffs lie on a geometric grid.
Labelled rows are split into two disjoint sets: one is used to propose a cutoff per signal, and the
other, the holdout, to calibrate how far those cutoffs must be relaxed in each stratum.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import with_computed_columns
from fleetgauge.session import materialize

_STEPS_PER_DOUBLING = 8
_LAST_STEP = 10 * _STEPS_PER_DOUBLING
# A proposed cutoff must reject more than this many bad rows for each good row it rejects.
_FALSE_REJECTION_COST = 5


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact binomial probability P(X <= failures), for 0 < rate < 1."""
    if failures >= trials:
        return 1.0
    # Terms outside this radius of the largest term are negligible in double precision.
    peak = min(failures, int(trials * rate))
    radius = 100 + int(20 * math.sqrt(trials))
    counts = np.arange(max(0, peak - radius), min(failures, peak + radius) + 1)
    k_min = counts.item(0)
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_comb += np.append(0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:])))
    log_pmf = log_comb + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
    return min(1.0, float(np.exp(log_pmf).sum()))


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the failure rate at confidence 1 - `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        too_low = binomial_cdf(failures, trials, mid) > alpha
        low, high = (mid, high) if too_low else (low, mid)
    return high


def signal_to_step(signal: Column) -> Column:
    """Round a signal up to the next grid step. Zero and null map to the lowest step."""
    step = F.ceil(F.log2(signal) * _STEPS_PER_DOUBLING)
    return F.least(F.greatest(step, F.lit(-_LAST_STEP)), F.lit(_LAST_STEP)).cast("int")


def step_to_cutoff(step: Column) -> Column:
    """Convert a grid step to its cutoff value. The last step maps to infinity."""
    return F.when(step >= _LAST_STEP, math.inf).otherwise(
        F.pow(2.0, step / _STEPS_PER_DOUBLING)
    )


def max_excess_steps(
    signals: Mapping[str, Column], proposal: Mapping[str, int]
) -> Column:
    """Return the most steps by which any signal exceeds its proposed cutoff, or 0 if none does."""
    excess_steps = [
        signal_to_step(signals[name]) - step for name, step in proposal.items()
    ]
    return F.array_max(F.array(F.lit(0), *excess_steps))


def propose_cutoffs(
    labelled_df: DataFrame, signals: Mapping[str, Column]
) -> dict[str, int]:
    """Return a cutoff step for each signal that helps reject rows whose `label` is false.

    Signals are selected greedily, each evaluated on the rows that pass the earlier cutoffs. When
    several steps have the same gain, the median step is chosen.
    """
    proposal: dict[str, int] = {}
    while candidates := [name for name in signals if name not in proposal]:
        steps = F.posexplode(
            F.array(*(signal_to_step(signals[name]) for name in candidates))
        )
        passed = labelled_df.filter(max_excess_steps(signals, proposal) == 0)
        net_gain = F.sum(F.when(F.col("label"), -_FALSE_REJECTION_COST).otherwise(1))
        histogram = passed.select("label", steps.alias("signal", "step")).groupBy(
            "signal", "step"
        )
        gains = np.zeros((len(candidates), 2 * _LAST_STEP + 1), np.int64)
        for signal_idx, step, gain in histogram.agg(net_gain).collect():
            gains[signal_idx, : step + _LAST_STEP] += gain
        if gains.max() <= _FALSE_REJECTION_COST:
            break
        signal_idx = gains.max(axis=1).argmax()
        best_steps = np.flatnonzero(gains[signal_idx] == gains.max())
        proposal[candidates[signal_idx]] = (
            best_steps.item(len(best_steps) // 2) - _LAST_STEP
        )
    return proposal


def calibrate_slack(holdout: DataFrame, max_rate: float, alpha: float) -> DataFrame:
    """Find the minimum safe `slack` per `stratum`, given good holdout rows and their `excess`.

    With probability at least 1 - `alpha`, rejecting rows whose excess is above the slack drops at
    most `max_rate` of the good rows in all strata simultaneously. `alpha` is split equally across
    strata (Bonferroni correction). Within a stratum, slacks are tested from loosest to strictest
    until a test fails (fixed-sequence testing), which needs no further correction. The slack is
    null if even the loosest fails.
    """
    counts = holdout.groupBy("stratum", "excess").count()
    histogram = F.collect_list(F.struct("excess", "count")).alias("histogram")
    strata = materialize(counts.groupBy("stratum").agg(histogram))
    test = _FixedSequenceTest(max_rate, alpha / max(1, strata.count()))
    schema = "n_holdout long, slack int, n_rejected long, rate_bound double"
    return with_computed_columns(strata, F.col("histogram"), test.run, schema).drop(
        "histogram"
    )


class _FixedSequenceTest:
    def __init__(self, max_rate: float, alpha: float) -> None:
        self._max_rate, self._risk = max_rate, alpha

    def run(self, histograms: pa.Array) -> list[tuple]:
        return list(zip(*map(self._of_stratum, histograms.to_pylist())))

    def _of_stratum(self, histogram: list[dict]) -> tuple:
        counts = {entry["excess"]: entry["count"] for entry in histogram}
        trials = sum(counts.values())
        n_rejected = 0
        last_passed = None
        for slack in range(max(counts), -1, -1):
            if binomial_cdf(n_rejected, trials, self._max_rate) > self._risk:
                break
            last_passed = slack, n_rejected
            n_rejected += counts.get(slack, 0)
        if last_passed is None:
            return trials, None, None, None
        return (
            trials,
            *last_passed,
            binomial_upper_bound(last_passed[1], trials, self._risk),
        )
