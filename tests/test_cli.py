"""Test the CLI end to end, from raw feeds to a published report and a live view."""

import pytest

from fleetgauge import MetricsTable
from fleetgauge.cli import main
from fleetgauge.jobs.report import get_report_table
from fleetgauge.plans.instants import NOW
from fleetgauge.vocabulary import GPU_TEMP
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_pipeline_from_raw_feeds_to_dashboards(spark, small_fleet, tmp_path, capsys):
    table_name = "cli_test.prod_otel_metrics"
    quarantine_path = f"{tmp_path}/quarantine"
    scrapes_path = f"{small_fleet}/scrapes.parquet"
    targets_path = f"{small_fleet}/scrape_targets.parquet"
    requests_path = f"{small_fleet}/otlp_requests.parquet"
    main(["provision", "cli_test", "prod", "--location", f"{tmp_path}/warehouse"])
    main(
        [
            "ingest-scrapes",
            scrapes_path,
            targets_path,
            table_name,
            quarantine_path,
            "--tag",
            "team=a=b",
        ]
    )
    main(
        [
            "ingest-otlp",
            requests_path,
            table_name,
            quarantine_path,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    main(["cluster", table_name, f"{tmp_path}/copy"])
    options = ["--now", NOW.isoformat(), "--validated"]
    main(["report", f"{tmp_path}/copy", f"{tmp_path}/report", *options])
    percentiles_df = get_report_table(
        spark, f"{tmp_path}/report", "utilization_percentiles"
    ).read()
    assert_matches_sql(percentiles_df, "raw_feeds_to_utilization", small_fleet)

    main(["live", "power_draw", table_name, f"{tmp_path}/live"])
    capsys.readouterr()
    main(["show", f"{tmp_path}/live/result"])
    assert "2024-01-3" in capsys.readouterr().out


def test_export_and_backfill(spark, small_fleet, tmp_path, capsys):
    table_names = ("scrapes", "scrape_targets", "collectors", "replica_metrics")
    *input_paths, replica_path = (
        f"{small_fleet}/{name}.parquet" for name in table_names
    )
    export_path = f"{tmp_path}/wire"
    table_path = f"{tmp_path}/metrics"
    batch_options = ["--max-points", "2000", "--max-wait", "10"]
    main(
        [
            "export",
            *input_paths,
            "ops.prod_otel_metrics",
            export_path,
            "--keep",
            ".*GPU_TEMP",
            *batch_options,
        ]
    )
    assert spark.read.json(export_path).filter("second(slot_start) % 10 > 0").isEmpty()
    main(
        [
            "ingest-otlp",
            export_path,
            table_path,
            f"{tmp_path}/quarantine",
            "--format",
            "json",
        ]
    )
    names_df = spark.read.parquet(table_path).select("name").distinct()
    assert_rows_equal(names_df, [(GPU_TEMP,), (f"old_{GPU_TEMP}",)])

    main(["backfill", table_path, replica_path, f"{tmp_path}/unmatched"])
    record_count = (
        spark.read.parquet(replica_path).select("record_id").dropna().distinct().count()
    )
    assert f"Added {record_count} records" in capsys.readouterr().out


def test_route_replay_compact_and_expire(spark, small_fleet, tmp_path):
    requests_path = f"{small_fleet}/otlp_requests.parquet"
    quarantine_path = f"{tmp_path}/quarantine"
    table_path = f"{tmp_path}/metrics"
    archive_path = f"{tmp_path}/archive"
    route_options = ["--route", f"new_name={table_path}"]
    main(
        [
            "route-otlp",
            requests_path,
            quarantine_path,
            *route_options,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    main(
        [
            "replay",
            quarantine_path,
            *route_options,
            "--correct",
            "ops.fleet.prod_otel_metrics=new_name",
        ]
    )
    ingested_count = MetricsTable.at(spark, table_path).read().count()
    main(["compact", table_path, "2024-01-30", "2024-01-31"])
    main(["expire", table_path, archive_path, "2024-01-31"])
    live_df, archived_df = (
        MetricsTable.at(spark, path).read() for path in (table_path, archive_path)
    )
    assert (
        0 < live_df.count() == ingested_count - archived_df.count() < ingested_count
        and len(live_df.inputFiles()) == 1
    )


def test_named_queries_can_be_listed_and_run(spark, small_fleet, tmp_path, capsys):
    main(["list"])
    assert "hottest_gpus" in capsys.readouterr().out
    main(["query", "hottest_gpus", small_fleet, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "hottest_gpus", small_fleet
    )
    with pytest.raises(SystemExit):
        main(["query", "top_exemplars", small_fleet, "--now", NOW.isoformat()])
