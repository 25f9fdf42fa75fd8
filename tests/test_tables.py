"""Test table creation and maintenance, including idempotent reruns and partial failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetgauge import MetricsTable
from fleetgauge.jobs import derived, report, upkeep
from fleetgauge.operators import feeds
from fleetgauge.operators.tagging import with_typed_attributes
from fleetgauge.plans.instants import NOW
from fleetgauge.schema import METRIC_COLUMNS, TEXT_METRICS_SCHEMA, SchemaMismatch
from fleetgauge.session import scratch_folder
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.versioned_table import VersionedTable
from tests.builders import make_df, make_gauge
from tests.comparing import assert_rows_equal, collect_rows, count_row_occurrences


@pytest.fixture
def main(spark, awkward_fleet):
    return Dataset(spark, awkward_fleet).metrics()


@pytest.fixture
def replica(spark, awkward_fleet):
    return Dataset(spark, awkward_fleet).read("replica_metrics")


@pytest.fixture
def table(spark, tmp_path):
    return MetricsTable.create(spark, f"{tmp_path}/table", TEXT_METRICS_SCHEMA)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark, "x")
    second_dir = scratch_folder(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_reprovisioning_preserves_existing_rows(spark, tmp_path):
    df = with_typed_attributes(make_df(spark, [make_gauge("temp_c", 0, 1)]))
    MetricsTable.provision(spark, "ops_test", "prod", f"{tmp_path}/it's here").append(
        df
    )
    table = MetricsTable.provision(spark, "ops_test", "prod")
    table.append(df.withColumn("date", F.lit(None).cast("date")), once="late")
    assert table.name == "ops_test.prod_otel_metrics"
    assert (
        tuple(table.read().columns) == METRIC_COLUMNS
        and spark.table(table.name).count() == 2
    )
    assert ("otel.schemaVersion", "v2") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )
    labels_df = spark.sql(
        f"SELECT DISTINCT gauge.attributes:uuid::string FROM {table.name}"
    )
    assert_rows_equal(labels_df, [("a",)])
    with pytest.raises(ValueError):
        MetricsTable.provision(spark, "ops; DROP", "prod")


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("unit"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumn(
            "gauge", F.col("gauge").withField("value", F.lit("1"))
        ),
        with_typed_attributes,
    ],
)
def test_rejects_mismatched_schema(table, main, tmp_path, spoil):
    for operation in (
        lambda: table.append(spoil(main)),
        lambda: feeds.merge_feeds(main, spoil(main)),
        lambda: upkeep.validate_and_load(spoil(main), table, f"{tmp_path}/rejects"),
    ):
        with pytest.raises(SchemaMismatch):
            operation()
    assert table.read().count() == 0


def test_create_rejects_location_with_different_attribute_encoding(spark, table):
    table.append(make_df(spark, [make_gauge("temp_c", 0, 1)]))
    assert (
        MetricsTable.create(spark, table.location, TEXT_METRICS_SCHEMA).read().count()
        == 1
    )
    with pytest.raises(SchemaMismatch):
        MetricsTable.create(spark, table.location)


def test_retrying_partial_append_writes_rows_exactly_once(spark, table, monkeypatch):
    df = make_df(spark, [make_gauge("temp_c", -86400 * day, day) for day in range(4)])
    original_hand_over = Folder.hand_over

    def fail_on_one_partition(folder, name, target):
        if name.startswith("date=2024-01-29"):
            raise OSError("stopped")
        original_hand_over(folder, name, target)

    monkeypatch.setattr(Folder, "hand_over", fail_on_one_partition)
    with pytest.raises(OSError):
        table.append(df, once="batch")
    assert table.read().count() < 4
    monkeypatch.undo()
    table.append(df, once="batch")
    table.append(df, once="batch")
    assert count_row_occurrences(table.read()) == count_row_occurrences(df)


def test_replace_periods_overwrites_or_clears_only_given_periods(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(4).withColumn("edition", F.lit(0)), F.col("id"))
    for version in range(1, 6):
        df = spark.range(1, 2).withColumn("edition", F.lit(version))
        table.replace_periods(df, F.col("id"), {1, 2}, batch_id=version)
    assert_rows_equal(table.read(), [(0, 0), (1, 5), (3, 0)])
    assert_rows_equal(table.read({2, 3, 9}), [(3, 0)])
    assert table.has_batch(5) and not table.has_batch(6)
    assert len(table.superseded_folders()) == 4


def test_replace_periods_rewrites_only_affected_manifest_page(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(-5000, 10_000, 5000), F.col("id"))
    table.replace_periods(spark.range(1, 2), F.col("id"), {0, 1})
    assert len(list(tmp_path.glob("pages/*.json"))) == 3 + 1
    assert_rows_equal(table.read(), [(-5000,), (1,), (5000,)])


def test_failed_upsert_leaves_state_unchanged(spark, tmp_path, main, replica):
    state_table = VersionedTable(spark, str(tmp_path))
    derived.upsert_latest_readings(state_table, main)
    counts_before = count_row_occurrences(state_table.read())
    failing_df = replica.withColumn("record_id", F.raise_error("lost").cast("string"))
    with pytest.raises(PySparkException):
        derived.upsert_latest_readings(state_table, failing_df)
    assert count_row_occurrences(state_table.read()) == counts_before


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path, main, replica):
    state_tables = VersionedTable(spark, f"{tmp_path}/a"), VersionedTable(
        spark, f"{tmp_path}/b"
    )
    for state_table, feed_dfs in zip(
        state_tables, [(main, replica), (replica, main, replica)]
    ):
        for feed_df in feed_dfs:
            derived.upsert_latest_readings(state_table, feed_df)
    assert count_row_occurrences(state_tables[0].read()) == count_row_occurrences(
        state_tables[1].read()
    )


def test_incremental_rollup_refresh_matches_full_rebuild(
    spark, tmp_path, main, replica
):
    refreshed_table, rebuilt_table = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    late_df = replica.filter("hour(time) != 23").unionByName(
        make_df(spark, [make_gauge("xid", 9000, 1)])
    )
    derived.build_hourly_rollup(refreshed_table, main)
    derived.refresh_hourly_rollup(refreshed_table, main, late_df)
    derived.refresh_hourly_rollup(refreshed_table, main, late_df)
    derived.build_hourly_rollup(rebuilt_table, main.unionByName(late_df))
    assert_rows_equal(refreshed_table.read(), collect_rows(rebuilt_table.read()))


def test_union_of_valid_and_rejected_rows_equals_input(spark, tmp_path, table, main):
    upkeep.validate_and_load(main, table, f"{tmp_path}/rejects")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert rejected_df.select("reject_reason").distinct().count() == 6
    assert count_row_occurrences(
        table.read().unionByName(rejected_df.drop("reject_reason"))
    ) == count_row_occurrences(main)


def test_deduplication_is_idempotent(table, main):
    table.append(feeds.dedupe_metrics(main))
    assert count_row_occurrences(
        feeds.dedupe_metrics(table.read())
    ) == count_row_occurrences(table.read())
    assert count_row_occurrences(table.read()) < count_row_occurrences(main)


def test_backfill_inserts_only_missing_rows(spark, tmp_path, table):
    rows = [make_gauge("temp_c", second, 50) for second in range(4)]
    late_df = make_df(spark, [*rows, *rows, rows[0] | {"record_id": None}])
    unmatched_table = VersionedTable(spark, f"{tmp_path}/unmatched")
    table.append(
        make_df(spark, [make_gauge("temp_c", 0, 99) | {"date": None}, rows[1]])
    )
    assert upkeep.merge_late_feed(table, late_df, unmatched_table).count() == 2
    assert upkeep.merge_late_feed(table, late_df, unmatched_table).count() == 0
    assert_rows_equal(
        table.read().select("gauge.value"), [(99.0,), (50.0,), (50.0,), (50.0,)]
    )
    assert unmatched_table.read().count() == 1


def test_clustered_files_have_non_overlapping_time_ranges(spark, table, fleet):
    metrics_df = Dataset(spark, fleet).metrics()
    upkeep.cluster_metrics(metrics_df, table, ranges=6)
    assert count_row_occurrences(table.read()) == count_row_occurrences(metrics_df)
    files = Path(table.location).glob("date=2024-01-30/*.parquet")
    times_per_file = sorted(
        pq.read_table(file)["time"].drop_null().to_pylist() for file in files
    )
    all_times = [time for file_times in times_per_file for time in file_times]
    assert len(times_per_file) > 1 and all_times == sorted(all_times)


def test_publishing_overwrites_previous_report(spark, tmp_path):
    for gpus in ("abc", "a"):
        metrics_df = make_df(spark, [make_gauge("temp_c", 0, 50, gpu) for gpu in gpus])
        summary_df = report.publish_fleet_report(metrics_df, str(tmp_path), NOW)
    row_counts = {row.query_name: row.row_count for row in summary_df.collect()}
    assert (row_counts["hottest_gpus"], row_counts["power_draw"]) == (1, 0)
    empty_df = report.get_report_table(spark, str(tmp_path), "power_draw").read()
    assert empty_df.columns == ["cloud", "minute", "kilowatts"]
    with pytest.raises(SchemaMismatch):
        report.publish_fleet_report(metrics_df.drop("unit"), str(tmp_path), NOW)
