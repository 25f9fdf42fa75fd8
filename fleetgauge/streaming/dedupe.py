"""Stream deduplication. Duplicates are records with the same `record_id`, `time` and `name`."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    duration_text,
    time_bucket_index,
)
from fleetgauge.operators.feeds import (
    build_duplicate_filter,
    split_duplicate_candidates,
)
from fleetgauge.operators.ranking import top_per_group
from fleetgauge.operators.selection import (
    filter_by_slots,
    collect_occupied_slots,
    drop_null_times,
)
from fleetgauge.sources.folders import Folder, append_files, read_files
from fleetgauge.streaming.running import batch_token, start_foreach_batch

_DEDUPE_KEYS = ["record_id", "time", "name"]
_OPEN_DAYS = 8


def dedupe_within(stream: DataFrame, max_delay: timedelta) -> DataFrame:
    """Deduplicate within a streaming pipeline, keeping state for a watermark of `max_delay`.

    Rows that arrive later than that are dropped; `DedupedTable` has no such limit.
    """
    watermarked_df = drop_null_times(stream).withWatermark(
        "time", duration_text(max_delay)
    )
    deduped_df = watermarked_df.filter(
        "record_id IS NOT NULL"
    ).dropDuplicatesWithinWatermark(_DEDUPE_KEYS)
    return deduped_df.unionByName(watermarked_df.filter("record_id IS NULL"))


class DedupedTable:
    """A streaming sink that stores each record once, no matter how late a duplicate arrives.

    Batches are deduplicated against the table itself, so no streaming state accumulates. Duplicates
    share an event time and the table is partitioned by event day, so each batch is compared only
    with the key columns of the hours it covers. Rows without a `record_id` are always kept.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark, self._schema = spark, schema
        self._rows = f"{folder}/rows"
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, stream: DataFrame, every: timedelta | None = MINUTE
    ) -> StreamingQuery:
        """Start writing `stream` to the table. `every=None` stops when caught up."""
        return start_foreach_batch(
            drop_null_times(stream), self._append_new, self._checkpoint, every
        )

    def read(self) -> DataFrame:
        """Read the deduplicated rows."""
        return read_files(self._spark, self._rows, self._schema)

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._stored_alongside(batch_df)
        ids_df = batch_df.select("record_id")
        duplicate_filter = build_duplicate_filter(
            ids_df
            if existing_df is None
            else ids_df.union(existing_df.select("record_id"))
        )
        unique_df, candidates_df = split_duplicate_candidates(
            batch_df, duplicate_filter
        )
        # A struct key makes the join null-safe on `name` and lets the deduplication and anti join
        # share a shuffle. Leading with the plain `record_id` keeps sorting cheap.
        key_struct = F.struct(*_DEDUPE_KEYS).alias("identity")
        keys = ["record_id", "identity"]
        new_df = top_per_group(
            candidates_df.select("*", key_struct), keys, [F.desc("date")], 1
        )
        if existing_df is not None:
            _, existing_candidates_df = split_duplicate_candidates(
                existing_df, duplicate_filter
            )
            new_df = new_df.join(
                existing_candidates_df.select("record_id", key_struct), keys, "anti"
            )
        deduped_df = new_df.select(batch_df.columns).unionByName(unique_df)
        output_df = deduped_df.withColumn("day", time_bucket_index("time", DAY))
        # One open writer per day partition lets tasks skip the sort. The setting only affects this
        # stream, which has its own session.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_DAYS
        )
        append_files(output_df, self._rows, ["day"], batch_token(batch_df, batch_id))

    def _stored_alongside(self, batch_df: DataFrame) -> DataFrame | None:
        """Read existing rows for the hours in `batch_df`, without listing other day partitions."""
        folder = Folder(self._spark, self._rows)
        hours = collect_occupied_slots(batch_df, HOUR) if folder.exists() else set()
        partitions = {f"day={hour // 24}" for hour in hours}
        paths = [
            f"{self._rows}/{partition}"
            for partition in partitions
            if folder.exists(partition)
        ]
        if not paths:
            return None
        return filter_by_slots(
            self._spark.read.schema(self._schema).parquet(*paths), hours, HOUR
        )
