"""Union, deduplicate, reconcile and sample metrics feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import SECOND, time_bucket_start
from fleetgauge.functions.payloads import point_value
from fleetgauge.operators.ranking import latest_per, with_row_number
from fleetgauge.operators.screening import (
    CANDIDATE_COLUMN,
    build_bloom_filter,
    with_bloom_match,
)
from fleetgauge.operators.selection import drop_null_times
from fleetgauge.schema import require_metrics_schema, require_schema
from fleetgauge.session import materialize, small_tasks


def merge_feeds(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union all feeds, keeping duplicates. Raise an error if their schemas differ."""
    expected_schema = require_metrics_schema(first)
    for feed in others:
        require_schema(feed, expected_schema)
    return reduce(DataFrame.unionByName, others, first)


def dedupe_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate by `record_id`, keeping one complete row per ID and all rows with a null ID."""
    unique_df, candidates_df = split_duplicate_candidates(
        metrics, build_duplicate_filter(metrics)
    )
    return deduplicate_records(candidates_df).unionByName(unique_df)


def build_duplicate_filter(rows: DataFrame) -> DataFrame:
    """Build a Bloom filter of duplicated record IDs. Only the ID hashes are shuffled."""
    return build_bloom_filter(
        rows.filter("record_id IS NOT NULL"), ["record_id"], repeated=True
    )


def split_duplicate_candidates(
    rows: DataFrame, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a null or definitely unique ID and the duplicate candidates.

    `bloom_filter` is the output of `build_duplicate_filter`.
    """
    flagged_df = with_bloom_match(rows, ["record_id"], bloom_filter)
    is_candidate = F.col(CANDIDATE_COLUMN) & F.isnotnull("record_id")
    return flagged_df.filter(~is_candidate).drop(CANDIDATE_COLUMN), flagged_df.filter(
        is_candidate
    ).drop(CANDIDATE_COLUMN)


def flag_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Add `CANDIDATE_COLUMN`, true for every duplicated `record_id` and for any false positives."""
    with small_tasks(rows.sparkSession):
        bloom_filter = materialize(build_duplicate_filter(rows))
    return with_bloom_match(rows, ["record_id"], bloom_filter)


def count_distinct_records() -> Column:
    """Return an exact distinct count of record IDs for rows from `flag_duplicate_candidates`.

    IDs known to be unique are counted map-side, so only duplicate candidates are shuffled.
    """
    unique_count = F.count(F.when(~F.col(CANDIDATE_COLUMN), F.col("record_id")))
    return unique_count + F.count_distinct(
        F.when(F.col(CANDIDATE_COLUMN), F.col("record_id"))
    )


def deduplicate_records(metrics: DataFrame) -> DataFrame:
    """Return the latest row per non-null `record_id`; ties go to the greatest name, value, date."""
    non_null_id_df = metrics.filter("record_id IS NOT NULL")
    return latest_per(
        non_null_id_df, ["record_id"], ties=["name", point_value(), "date"]
    )


def with_copy_count(rows: DataFrame) -> DataFrame:
    """Add `copies`, the number of rows with the same `record_id`, which must not be null.

    Only duplicate candidates are shuffled. They are joined to their counts on ID and source
    partition, so even a heavily duplicated record does not skew the join.
    """
    flagged_df = flag_duplicate_candidates(
        materialize(rows.withColumn("_origin", F.spark_partition_id()))
    )
    unique_df = flagged_df.filter(~F.col(CANDIDATE_COLUMN))
    candidates_df = flagged_df.filter(CANDIDATE_COLUMN)
    join_keys = ["record_id", "_origin"]
    copy_count = F.sum("count").over(Window.partitionBy("record_id")).alias("copies")
    counts_df = materialize(
        candidates_df.groupBy(join_keys)
        .count()
        .select(*join_keys, copy_count)
        .filter("copies > 1")
    )
    joined_df = candidates_df.join(counts_df, join_keys, "left").unionByName(
        unique_df, allowMissingColumns=True
    )
    return joined_df.selectExpr(*rows.columns, "coalesce(copies, 1) AS copies")


def reconcile_feeds(main: DataFrame, replica: DataFrame) -> DataFrame:
    """Count the records per metric name that match, differ or appear in only one feed.

    Records are keyed by `record_id` and name, and compared on their maximum finite value per feed.
    """

    def select_values(feed: DataFrame, is_main: bool) -> DataFrame:
        columns = [point_value().alias("value"), F.lit(is_main).alias("is_main")]
        return feed.filter("record_id IS NOT NULL").select(
            "record_id", "name", *columns
        )

    combined_df = select_values(main, True).unionByName(select_values(replica, False))
    records_df = combined_df.groupBy("record_id", "name").agg(
        F.expr("bool_or(is_main) AS in_main"),
        F.expr("bool_or(NOT is_main) AS in_replica"),
        F.expr("max(value) FILTER (WHERE is_main) AS main_value"),
        F.expr("max(value) FILTER (WHERE NOT is_main) AS replica_value"),
    )
    status = F.expr("""
        CASE
            WHEN NOT in_replica THEN 'main_only'
            WHEN NOT in_main THEN 'replica_only'
            WHEN main_value <=> replica_value THEN 'same'
            ELSE 'differs'
        END AS status
    """)
    difference = F.expr(
        "if(main_value != replica_value, abs(main_value - replica_value), NULL)"
    )
    return records_df.groupBy("name", status).agg(
        F.count("*").alias("records"), F.max(difference).alias("max_difference")
    )


def debug_sample(metrics: DataFrame, initial: int = 5, every: int = 200) -> DataFrame:
    """Sample deterministically: the first `initial` rows of each second, then one in `every`."""
    columns = ["time", "record_id", "name", "service_name", "value"]
    bucketed_df = drop_null_times(metrics).withColumns(
        {"second_start": time_bucket_start("time", SECOND), "value": point_value()}
    )
    numbered_df = with_row_number(
        bucketed_df.select("second_start", *columns), ["second_start"], columns
    )
    offset = F.col("position") - initial
    sampled_df = numbered_df.filter((offset <= 0) | (offset % every == 0))
    return sampled_df.select("second_start", "position", *columns)
