"""Streaming sessionization of host reporting activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import HOUR, MINUTE, time_bucket_index
from fleetgauge.functions.columns import is_in_numbers
from fleetgauge.operators.measures import merge_aggregates, row_count
from fleetgauge.operators.selection import collect_occupied_slots
from fleetgauge.operators.sequences import SPAN_MEASURES, assign_session_ids
from fleetgauge.operators.series import aggregate_by_time_bucket
from fleetgauge.sources.versioned_table import VersionedTable
from fleetgauge.streaming.running import start_foreach_batch


class HostSessions:
    """A table of host reporting sessions, split on inactivity gaps longer than `max_gap`.

    Sessions are stored by the hour in which they end. New rows can only extend or merge sessions
    that end no earlier than `max_gap` before them, so older hours are not read, and only hours with
    a changed session are rewritten. Rows may still arrive arbitrarily late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = MINUTE
    ) -> None:
        self._max_gap = max_gap
        self._period = max(HOUR, max_gap)
        self._checkpoint = f"{folder}/checkpoint"
        self._sessions = VersionedTable(spark, f"{folder}/result")

    def start(
        self, stream: DataFrame, every: timedelta | None = MINUTE
    ) -> StreamingQuery:
        """Start updating the table from `stream`. `every=None` stops when caught up."""
        projected_df = stream.selectExpr("time", "struct(gauge.attributes) AS gauge")
        return start_foreach_batch(projected_df, self._update, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Read all sessions (host, start_time, end_time, row_count), including open ones."""
        return self._sessions.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.has_batch(batch_id):
            return
        measures = {**SPAN_MEASURES, "row_count": row_count()}
        buckets_df = aggregate_by_time_bucket(
            batch_df, ["host"], measures, self._max_gap, "slot"
        )
        spans_df = buckets_df.filter("host IS NOT NULL").drop("slot").persist()
        try:
            affected_periods = collect_occupied_slots(
                spans_df, self._period, "end_time"
            )
            # Look back two periods: a span can start in the period before it ends, and can merge
            # with a session that ended in the period before that.
            candidate_periods = {
                p
                for p in self._sessions.periods()
                if affected_periods and p >= min(affected_periods) - 2
            }
            combined_df = spans_df.withColumn("is_new", F.lit(True))
            if candidate_periods:
                combined_df = combined_df.unionByName(
                    self._sessions.read(candidate_periods), allowMissingColumns=True
                )
            sessionized_df = assign_session_ids(combined_df, ["host"], self._max_gap)
            if candidate_periods:
                has_new_rows = F.max("is_new").over(
                    Window.partitionBy("host", "session")
                )
                changed_df = sessionized_df.withColumn("grown", has_new_rows).filter(
                    "grown"
                )
                affected_periods = collect_occupied_slots(
                    changed_df, self._period, "end_time"
                )
            period = time_bucket_index("end_time", self._period)
            sessions_df = merge_aggregates(
                sessionized_df, ["host", "session"], measures
            ).withColumn("period", period)
            output_df = sessions_df.filter(
                is_in_numbers("period", affected_periods)
            ).drop("session", "period")
            self._sessions.replace_periods(
                output_df, period, affected_periods, batch_id
            )
        finally:
            spans_df.unpersist()
