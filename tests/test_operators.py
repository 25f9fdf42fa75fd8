"""Test the distributed operators against brute force on data with a hot key and a null key."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import sequences
from fleetgauge.operators.feeds import with_copy_count
from fleetgauge.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from fleetgauge.operators.measures import row_count
from fleetgauge.operators.percentiles import MAX_BUFFERED_VALUES, exact_percentiles
from fleetgauge.operators.ranking import with_row_number
from tests.builders import at
from tests.comparing import assert_rows_equal

KEYS = ["hot"] * 4 + ["cold", None]
SESSION_GAP = timedelta(minutes=10)


@pytest.fixture(scope="module")
def histories() -> dict[str | None, list[tuple]]:
    """Return a day of (time, value) pairs per key on a five-minute grid, with varying gaps."""
    rng = random.Random(3)
    return {
        key: [
            (at(300 * step - 30), rng.choice([1, 1, 1, 2, None]))
            for step in sorted(rng.sample(range(-288, 0), size))
        ]
        for key, size in {"hot": 250, "cold": 40, None: 12, "single": 1}.items()
    }


@pytest.fixture(scope="module")
def timeline(spark, histories):
    rows = [
        (key, *reading) for key, history in histories.items() for reading in history
    ]
    return spark.createDataFrame(rows, "key string, time timestamp, value int").cache()


def test_previous_row_is_found_across_any_gap(timeline, histories):
    expected = [
        (key, time, history[index - 1][0] if index else None)
        for key, history in histories.items()
        for index, (time, _) in enumerate(history)
    ]
    result = sequences.with_previous(timeline, ["key"], ["time"])
    assert_rows_equal(
        result.selectExpr("key", "time", "previous.time AS before"), expected
    )


def test_pushed_down_filter_matches_post_filter(timeline):
    is_increase = F.expr("value > previous.value")
    pushed_down = sequences.with_previous(
        timeline, ["key"], ["value"], keep=is_increase
    )
    post_filtered = sequences.with_previous(timeline, ["key"], ["value"]).filter(
        is_increase
    )
    assert (
        Counter(pushed_down.collect()) == Counter(post_filtered.collect()) != Counter()
    )


def test_interval_max_gap_is_inclusive(timeline, histories):
    expected = [
        (key, end, start)
        for key, history in histories.items()
        for (start, _), (end, _) in zip(history, history[1:])
        if end - start <= SESSION_GAP
    ]
    result = sequences.consecutive_intervals(timeline, ["key"], [], SESSION_GAP)
    assert_rows_equal(
        result.selectExpr("key", "time", "previous.time AS before"), expected
    )


@pytest.mark.parametrize("max_gap", [None, SESSION_GAP])
def test_runs_are_merged_across_time_buckets(timeline, histories, max_gap):
    expected = []
    for key, history in histories.items():
        runs = [[history[0]]]
        for time, value in history[1:]:
            last_time, last_value = runs[-1][-1]
            if value != last_value or (max_gap and time - last_time > max_gap):
                runs.append([])
            runs[-1].append((time, value))
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run, next_start in zip(runs, next_starts):
            expected.append(
                (key, run[0][1], run[0][0], run[-1][0], next_start, len(run))
            )
    result = sequences.aggregate_runs(
        timeline, ["key"], ["value"], {"rows": row_count()}, max_gap
    )
    columns = ("key", "value", "start_time", "end_time", "next_start", "rows")
    assert_rows_equal(result.select(*columns), expected)


@pytest.mark.parametrize("reach", [2 * SESSION_GAP, -2 * SESSION_GAP])
def test_rolling_max_includes_window_boundary_and_excludes_current_row(
    timeline, histories, reach
):
    def get_window_max(history, time):
        values = [
            value
            for other_time, value in history
            if 0 < (other_time - time) / reach <= 1 and value
        ]
        return max(values, default=None)

    expected = [
        (key, time, get_window_max(history, time))
        for key, history in histories.items()
        for time, _ in history
    ]
    result = sequences.with_rolling_max(
        timeline, ["key"], reach, {"best": F.col("value")}
    )
    assert_rows_equal(result.select("key", "time", "best"), expected)


@pytest.mark.parametrize("max_buffered_values", [MAX_BUFFERED_VALUES, 20_000, 0])
def test_percentiles_are_exact_for_any_buffer_limit(
    spark, monkeypatch, max_buffered_values
):
    monkeypatch.setattr(
        "fleetgauge.operators.percentiles.MAX_BUFFERED_VALUES", max_buffered_values
    )
    rng = random.Random(5)

    def sample_value() -> float | None:
        return rng.choice([rng.gauss(0, 1e6), 50 + rng.random() / 1e3, 0.0, None])

    rows = [
        (rng.choice(KEYS), sample_value(), rng.randint(1, 4)) for _ in range(100_000)
    ]
    rows += [("single", -1e300, 1), ("blank", None, 2)]
    fractions = {"low": 0.0, "p40": 0.4, "p70": 0.7, "p99": 0.99, "high": 1.0}
    expected = []
    for key in {row[0] for row in rows}:
        values = [
            value
            for k, value, n in rows
            if k == key and value is not None
            for _ in range(n)
        ]
        quantiles = (
            np.quantile(values, list(fractions.values())).tolist()
            if values
            else [None] * 5
        )
        expected.append((key, *quantiles, sum(n for k, _, n in rows if k == key)))
    result = exact_percentiles(
        spark.createDataFrame(rows, "key string, value double, n long"),
        ["key"],
        fractions,
        F.sum("n").alias("samples"),
        weight="n",
    )
    assert_rows_equal(result, expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(7)
    ranks = (rng.choice([None, 5, rng.randrange(10**9)]) for _ in range(90_000))
    rows = [(rng.choice(KEYS), rank) for rank in ranks]
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), -1 if row[1] is None else row[1])
    )
    expected = [
        (*row, row_number)
        for _, group in groupby(sorted_rows, key=lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]
    df = spark.createDataFrame(rows, "key string, rank int")
    assert_rows_equal(with_row_number(df, ["key"], ["rank"]), expected)


def test_duplicates_are_counted_across_partitions(spark):
    ids = ["hot"] * 500 + ["pair", *map(str, range(200)), "pair"] + ["hot"] * 500
    counts = Counter(ids)
    df = spark.createDataFrame([(record_id,) for record_id in ids], "record_id string")
    assert_rows_equal(
        with_copy_count(df), [(record_id, counts[record_id]) for record_id in ids]
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(MAX_BROADCAST_BYTES, "Broadcast"), (0, "SortMerge")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, capsys, max_bytes, join
):
    df = spark.createDataFrame([(key,) for key in KEYS * 20], "key string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("unused", 2)], "key string, value int"
    )
    joined = lookup_join(df, lookup_df, ["key"], max_bytes)
    assert_rows_equal(joined, [(key, 1 if key == "hot" else None) for key in KEYS * 20])
    joined.explain()
    assert join in capsys.readouterr().out
