"""Windowed aggregations over a stream of metrics rows.

A `WindowedView` defines how to aggregate rows into mergeable measures and how to compute each
window's final result. There are two ways to run one.

`LiveTable` keeps every window correct no matter how late its rows arrive. Partial aggregates for
each *pane* (one slide interval) are stored in a table rather than in executor memory, and a batch
rewrites only the affected panes and the windows that contain them. Neither memory use nor
per-batch cost grows with history.

`start_closed_windows` emits each window once, after the watermark passes its end, and drops rows
that arrive later. Use it for append-only consumers that cannot handle updates.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import (
    MINUTE,
    duration_text,
    time_bucket_index,
    time_bucket_start,
)
from fleetgauge.functions.columns import is_in_numbers
from fleetgauge.operators.measures import Measures, aggregate_measures, merge_aggregates
from fleetgauge.operators.selection import collect_occupied_slots, drop_null_times
from fleetgauge.sources.folders import append_files
from fleetgauge.sources.versioned_table import VersionedTable
from fleetgauge.streaming.running import batch_token, start_foreach_batch


@dataclass(frozen=True)
class WindowedView:
    """The definition of an aggregation over clock-aligned time windows.

    Attributes:
        samples: Selects the input metrics rows, including `time` and all columns used below.
        keys: The grouping columns, in addition to the window.
        measures: Builds the mergeable aggregates to compute per window and `keys`.
        finish: Transforms rows of `window_start`, `keys` and measures into the final result. If a
            window spans several panes, the input may have one row per pane for the same `keys`.
        length: The window duration. Must be a multiple of `slide`.
        slide: The interval between window starts.
        time_column: The result column that holds the start of the window.
    """

    samples: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    measures: Callable[[], Measures]
    finish: Callable[[DataFrame], DataFrame]
    length: timedelta = MINUTE
    slide: timedelta = MINUTE
    time_column: str = "window_start"

    def __post_init__(self) -> None:
        if self.length % self.slide:
            raise ValueError("A window must last a whole number of slides.")


class LiveTable:
    """The incrementally maintained result of a `WindowedView`, stored with its state in `folder`.

    `period` is the granularity at which the tables are rewritten, and defaults to one slide. A
    longer period makes batches more expensive but keeps the manifest smaller. It must not change
    once the folder is in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        view: WindowedView,
        period: timedelta | None = None,
    ) -> None:
        self._view = view
        self._checkpoint = f"{folder}/checkpoint"
        self._panes = VersionedTable(spark, f"{folder}/panes")
        self._result = VersionedTable(spark, f"{folder}/result")
        self._period = period or view.slide
        if self._period % view.slide:
            raise ValueError("A period must last a whole number of slides.")

    def start(
        self, stream: DataFrame, every: timedelta | None = MINUTE
    ) -> StreamingQuery:
        """Start updating the table from `stream`. `every=None` stops when caught up."""
        samples_df = self._view.samples(drop_null_times(stream))
        return start_foreach_batch(samples_df, self._update, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self._result.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._result.has_batch(batch_id):
            return
        view = self._view
        pane = time_bucket_start("time", view.slide).alias("pane")
        updates_df = aggregate_measures(
            batch_df, [pane, *view.keys], view.measures()
        ).persist()
        try:
            affected_periods = collect_occupied_slots(updates_df, self._period, "pane")
            if not self._panes.has_batch(batch_id):
                self._merge_panes(updates_df, affected_periods, batch_id)
            self._finish_windows(affected_periods, batch_id)
        finally:
            updates_df.unpersist()

    def _merge_panes(
        self, updates_df: DataFrame, affected_periods: set[int], batch_id: int
    ) -> None:
        if self._panes.exists():
            combined_df = updates_df.unionByName(self._panes.read(affected_periods))
            updates_df = merge_aggregates(
                combined_df, ["pane", *self._view.keys], self._view.measures()
            )
        self._panes.replace_periods(
            updates_df,
            time_bucket_index("pane", self._period),
            affected_periods,
            batch_id,
        )

    def _finish_windows(self, affected_periods: set[int], batch_id: int) -> None:
        view = self._view
        if view.length == view.slide:
            periods = affected_periods
            windows_df = self._panes.read(periods).withColumnRenamed(
                "pane", "window_start"
            )
        else:
            offsets = range(math.ceil((view.length - view.slide) / self._period) + 1)
            periods = {
                period - offset for period in affected_periods for offset in offsets
            }
            panes_df = self._panes.read(
                {period + offset for period in periods for offset in offsets}
            )
            earliest_start = F.col("pane") - (view.length - view.slide)
            window_starts = F.sequence(earliest_start, "pane", F.lit(view.slide))
            exploded_df = panes_df.withColumn("window_start", F.explode(window_starts))
            bucketed_df = exploded_df.withColumn(
                "period", time_bucket_index("window_start", self._period)
            )
            windows_df = bucketed_df.filter(is_in_numbers("period", periods)).drop(
                "period"
            )
        period = time_bucket_index(f"timestamp({view.time_column})", self._period)
        self._result.replace_periods(view.finish(windows_df), period, periods, batch_id)


def start_closed_windows(
    stream: DataFrame,
    view: WindowedView,
    location: str,
    checkpoint: str,
    *,
    max_delay: timedelta = 2 * MINUTE,
    every: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Append each window's result to Parquet once the `max_delay` watermark passes its end."""
    length, slide, delay = map(duration_text, (view.length, view.slide, max_delay))
    samples_df = view.samples(drop_null_times(stream)).withWatermark("time", delay)
    windows_df = aggregate_measures(
        samples_df, [F.window("time", length, slide), *view.keys], view.measures()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_df = view.finish(
            batch_df.selectExpr("window.start AS window_start", "*").drop("window")
        )
        append_files(result_df, location, once=batch_token(batch_df, batch_id))

    return start_foreach_batch(windows_df, write_batch, checkpoint, every)
