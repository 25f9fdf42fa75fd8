"""Test that streaming matches batch results across micro-batches, late data, failures and replays."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge import MetricsTable
from fleetgauge.functions.clock import MINUTE, SECOND
from fleetgauge.jobs import ingest
from fleetgauge.schema import TEXT_METRICS_SCHEMA
from fleetgauge.sources.dataset import TABLE_SCHEMAS, Dataset
from fleetgauge.sources.folders import read_files, stream_files
from fleetgauge.sources.quarantine import Quarantine
from fleetgauge.sources.versioned_table import VersionedTable
from fleetgauge.streaming import views
from fleetgauge.streaming.dedupe import DedupedTable, dedupe_within
from fleetgauge.streaming.ingest import (
    start_otlp_ingest,
    start_otlp_routing,
    start_scrape_ingest,
)
from fleetgauge.streaming.sessions import HostSessions
from fleetgauge.streaming.windows import LiveTable, start_closed_windows
from tests.builders import at, make_df, make_gauge, make_scrape, write_parquet
from tests.comparing import assert_rows_equal, count_row_occurrences
from tests.failures import fail_once

LIVE_VIEWS = {
    "live_ingest_rate": views.ingest_rate,
    "live_power_draw": views.power_draw,
    "live_thermal_throttling": views.thermal_throttling,
    "live_utilization": views.utilization_percentiles,
    "live_underutilized": views.underutilized_gpus,
    "live_xid_errors": views.xid_errors,
    "live_xid_alerts": views.xid_alerts,
    "live_hottest_gpus": views.hottest_gpus,
    "live_memory_pressure": views.memory_pressure,
}


class StreamSourceDirectory:
    """An input directory for Parquet files, read as a stream with one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, schema=TEXT_METRICS_SCHEMA):
        self.folder = base_dir / "inbox"
        self.folder.mkdir(parents=True)
        self.stream = stream_files(
            spark, str(self.folder), schema, max_files_per_batch=1
        )

    def next_file(self) -> Path:
        return self.folder / f"{len(list(self.folder.iterdir()))}.parquet"

    def deliver(self, *rows: dict) -> None:
        write_parquet(self.next_file(), list(rows))

    def catch_up(self, table) -> None:
        table.start(self.stream, every=None).awaitTermination()


def run_with_failure_and_retry(run_query: Callable[[], None]) -> None:
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_query()
    run_query()


@pytest.mark.parametrize(
    "failing_write", [3, 4], ids=["after the panes", "after the result"]
)
def test_replayed_batch_is_not_double_counted(
    spark, tmp_path, monkeypatch, failing_write
):
    source = StreamSourceDirectory(spark, tmp_path)
    table = LiveTable(spark, str(tmp_path), views.power_draw())
    source.deliver(make_gauge("power_w", 0, 500))
    source.deliver(make_gauge("power_w", 10, 250))
    fail_once(monkeypatch, VersionedTable, "replace_periods", failing_write)
    run_with_failure_and_retry(lambda: source.catch_up(table))
    assert_rows_equal(table.read(), [(None, at(-30), 0.75, 2)])


def capture_written_rows(spark, base_dir: Path, action: Callable[[], None]):
    """Return the rows `action` writes to each versioned table in `base_dir`, keyed by table name."""
    existing_paths = set(base_dir.glob("*/data/*"))
    action()
    new_paths = set(base_dir.glob("*/data/*")) - existing_paths
    return {path.parts[-3]: spark.read.parquet(str(path)) for path in new_paths}


def test_new_row_rewrites_only_its_pane_and_overlapping_windows(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path)
    table = LiveTable(spark, str(tmp_path), views.hottest_gpus())
    source.deliver(*(make_gauge("temp_c", -60 * minute, 50) for minute in range(90)))
    source.catch_up(table)
    source.deliver(make_gauge("temp_c", -1795, 99))
    written_dfs = capture_written_rows(spark, tmp_path, lambda: source.catch_up(table))
    assert_rows_equal(written_dfs["panes"].select("pane"), [(at(-1830),)])
    expected_starts = [(at(-1830 - 60 * offset),) for offset in range(5)]
    assert_rows_equal(written_dfs["result"].select("window_start"), expected_starts)
    assert table.read().count() == 94


def test_late_row_rewrites_only_its_session_hour(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path)
    sessions = HostSessions(spark, str(tmp_path))
    source.deliver(*(make_gauge("xid", -3600 * hour, 0, host="h") for hour in range(9)))
    source.catch_up(sessions)
    source.deliver(make_gauge("xid", -18010, 0, host="h"))
    written_dfs = capture_written_rows(
        spark, tmp_path, lambda: source.catch_up(sessions)
    )
    assert_rows_equal(
        written_dfs["result"].select("start_time", "row_count"), [(at(-18010), 2)]
    )
    assert sessions.read().count() == 9


def test_scrape_ingest_applies_labels_of_targets_added_mid_stream(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path, TABLE_SCHEMAS["scrapes"])
    targets_dir = tmp_path / "targets"
    table = MetricsTable(spark, f"{tmp_path}/t")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    targets_dir.mkdir()
    targets_df = read_files(spark, str(targets_dir), TABLE_SCHEMAS["scrape_targets"])
    query = start_scrape_ingest(
        source.stream,
        targets_df,
        table,
        quarantine,
        f"{tmp_path}/checkpoint",
        every=SECOND / 10,
    )
    try:
        for name in ("first", "later"):
            target = {
                "job": "gpus",
                "instance": name,
                "labels": {"cloud_provider": name},
            }
            write_parquet(
                targets_dir / f"{name}.parquet",
                [target],
                TABLE_SCHEMAS["scrape_targets"],
            )
            write_parquet(
                source.next_file(),
                [make_scrape(1, "DCGM_X 1", instance=name)],
                TABLE_SCHEMAS["scrapes"],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    providers_df = table.read().selectExpr("gauge.attributes:cloud_provider::string")
    assert_rows_equal(providers_df, [("first",), ("later",)])


def test_routing_recovers_from_failure_between_table_writes(
    spark, small_fleet, tmp_path, monkeypatch
):
    table_names = ("ops.fleet.prod_otel_metrics", "ops.fleet.stage_otel_metrics")
    dataset = Dataset(spark, small_fleet)
    batch_sinks, stream_sinks = (
        (
            {
                name: MetricsTable.create(spark, f"{tmp_path}/{mode}/{name}")
                for name in table_names
            },
            Quarantine(spark, f"{tmp_path}/{mode}/q"),
        )
        for mode in ("batch", "streamed")
    )
    ingest.route_otlp(dataset.read("otlp_requests"), *batch_sinks)

    def run_query() -> None:
        requests_df = dataset.stream("otlp_requests")
        checkpoint = f"{tmp_path}/checkpoint"
        start_otlp_routing(
            requests_df, *stream_sinks, checkpoint, every=None
        ).awaitTermination()

    fail_once(monkeypatch, MetricsTable, "publish", 1)
    run_with_failure_and_retry(run_query)
    run_query()
    assert count_row_occurrences(
        ingest.read_routed_records(*stream_sinks)
    ) == count_row_occurrences(ingest.read_routed_records(*batch_sinks))


def test_late_sample_retracts_throttling_result(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path)
    table = LiveTable(spark, str(tmp_path), views.thermal_throttling())
    query = table.start(source.stream, every=SECOND / 10)
    try:
        source.deliver(make_gauge("temp_c", 0, 90), make_gauge("sm_clock_mhz", 0, 1410))
        query.processAllAvailable()
        assert table.read().count() == 1
        source.deliver(make_gauge("sm_clock_mhz", -10, 1980))
        query.processAllAvailable()
        assert table.read().count() == 0
    finally:
        query.stop()


def test_view_can_stream_from_initially_empty_table(spark, tmp_path):
    metrics_table = MetricsTable.create(
        spark, f"{tmp_path}/metrics", TEXT_METRICS_SCHEMA
    )
    live_table = LiveTable(spark, f"{tmp_path}/view", views.power_draw())
    query = live_table.start(metrics_table.stream(), every=SECOND / 10)
    try:
        metrics_table.append(
            make_df(spark, [make_gauge("power_w", 0, 500)]), once="first"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(live_table.read(), [(None, at(-30), 0.5, 1)])


def test_late_row_merges_sessions_across_midnight(spark, tmp_path, monkeypatch):
    source = StreamSourceDirectory(spark, tmp_path)
    sessions = HostSessions(spark, str(tmp_path))
    source.deliver(
        *(make_gauge("xid", second, 0, host="h") for second in (-90000, -690, -570))
    )
    source.deliver(make_gauge("xid", -630, 0, host="h"))
    fail_once(monkeypatch, VersionedTable, "replace_periods", 2)
    run_with_failure_and_retry(lambda: source.catch_up(sessions))
    assert_rows_equal(
        sessions.read(),
        [("h", at(-90000), at(-90000), 1), ("h", at(-690), at(-570), 3)],
    )


def test_closed_windows_emit_once_and_ignore_late_rows(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path)
    output_path = f"{tmp_path}/closed"

    def ingest_and_collect_counts(*rows: dict) -> list[int]:
        source.deliver(*rows)
        view = views.ingest_rate()
        checkpoint = f"{tmp_path}/checkpoint"
        start_closed_windows(
            source.stream, view, output_path, checkpoint, every=None
        ).awaitTermination()
        return [row.rows_ingested for row in spark.read.parquet(output_path).collect()]

    assert (
        ingest_and_collect_counts(
            *(make_gauge("xid", second, 0) for second in range(-30, 30, 10))
        )
        == []
    )
    assert ingest_and_collect_counts(
        make_gauge("xid", -25, 0), make_gauge("xid", 600, 0)
    ) == [7]
    assert ingest_and_collect_counts(make_gauge("xid", -15, 0)) == [7]


def test_drops_duplicates_regardless_of_lateness(spark, tmp_path, monkeypatch):
    source = StreamSourceDirectory(spark, tmp_path)
    table = DedupedTable(spark, str(tmp_path), TEXT_METRICS_SCHEMA)
    old_row = make_gauge("xid", -90000, 1)
    new_row = make_gauge("xid", 0, 2)
    null_name_row = old_row | {"name": None}
    null_id_row = new_row | {"record_id": None}
    source.deliver(
        old_row, old_row, null_name_row, new_row, null_id_row, new_row | {"time": None}
    )
    source.deliver(old_row | {"date": None}, null_name_row, null_id_row)
    fail_once(monkeypatch, DedupedTable, "_append_new", 2)
    run_with_failure_and_retry(lambda: source.catch_up(table))
    expected = [old_row, null_name_row, new_row, null_id_row, null_id_row]
    assert table.read().columns == TEXT_METRICS_SCHEMA.fieldNames()
    deduped_df = table.read().select("record_id", "name")
    assert_rows_equal(deduped_df, [(row["record_id"], row["name"]) for row in expected])


def test_drops_duplicates_within_watermark(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path)
    row = make_gauge("xid", 0, 1)
    for _ in range(2):
        source.deliver(row, row | {"record_id": None})
    writer = dedupe_within(source.stream, 2 * MINUTE).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    deduped_df = spark.read.parquet(f"{tmp_path}/out").select("record_id")
    assert_rows_equal(deduped_df, [(row["record_id"],), (None,), (None,)])


@pytest.mark.parametrize(
    "feed, land, start",
    [
        ("scrapes", ingest.ingest_scrapes, start_scrape_ingest),
        ("otlp_requests", ingest.ingest_otlp, start_otlp_ingest),
    ],
)
def test_streaming_ingest_matches_batch_ingest(
    spark, awkward_fleet, tmp_path, monkeypatch, feed, land, start
):
    dataset = Dataset(spark, awkward_fleet)
    source = StreamSourceDirectory(spark, tmp_path, TABLE_SCHEMAS[feed])
    target_args = [dataset.read("scrape_targets")] if feed == "scrapes" else []
    batch_sinks, stream_sinks = (
        (
            MetricsTable(spark, f"{tmp_path}/{mode}/t"),
            Quarantine(spark, f"{tmp_path}/{mode}/q"),
        )
        for mode in ("batch", "streamed")
    )
    land(dataset.read(feed), *target_args, *batch_sinks)

    def run_query() -> None:
        query = start(
            source.stream,
            *target_args,
            *stream_sinks,
            f"{tmp_path}/checkpoint",
            every=None,
        )
        query.awaitTermination()

    arrow_table = pq.read_table(dataset.path(feed))
    for chunk in (arrow_table[:25], arrow_table[25:]):
        pq.write_table(chunk, source.next_file())
    fail_once(monkeypatch, MetricsTable, "publish", 2)
    run_with_failure_and_retry(run_query)
    run_query()
    for stream_sink, batch_sink in zip(stream_sinks, batch_sinks):
        assert count_row_occurrences(stream_sink.read()) == count_row_occurrences(
            batch_sink.read()
        )
