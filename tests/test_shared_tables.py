"""Test tables with multiple writers: concurrent appends, compaction, expiry and replay."""

import threading
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge import MetricsTable
from fleetgauge.jobs import ingest, upkeep
from fleetgauge.jobs.concurrency import run_concurrently
from fleetgauge.operators.tagging import with_typed_attributes
from fleetgauge.schema import OTLP_REQUESTS_SCHEMA, TEXT_METRICS_SCHEMA
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.quarantine import Quarantine
from tests.builders import (
    make_df,
    make_gauge,
    to_unix_nanos,
    make_payload,
    make_request,
)
from tests.comparing import assert_rows_equal, count_row_occurrences
from tests.failures import fail_once

FIRST, LAST = date(2024, 1, 30), date(2024, 1, 31)


@pytest.fixture
def main(spark, awkward_fleet):
    return Dataset(spark, awkward_fleet).metrics()


@pytest.fixture
def table(spark, tmp_path):
    return MetricsTable.create(spark, f"{tmp_path}/table", TEXT_METRICS_SCHEMA)


def make_payload_with_valid_and_unnamed_metrics() -> str:
    points = {"dataPoints": [{"timeUnixNano": to_unix_nanos(0), "asDouble": 2}]}
    return make_payload({"name": "m", "gauge": points}, {"gauge": points})


@pytest.mark.parametrize("in_catalog", [False, True])
def test_concurrent_writers_do_not_lose_rows(spark, tmp_path, monkeypatch, in_catalog):
    table = (
        MetricsTable.provision(spark, "shared_test", "prod", str(tmp_path))
        if in_catalog
        else MetricsTable.create(spark, f"{tmp_path}/table")
    )
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    payload = make_payload_with_valid_and_unnamed_metrics()
    writer_type = type(spark.range(1).write)
    df = with_typed_attributes(make_df(spark, [make_gauge("xid", 0, 0)]))
    jobs = [partial(table.append, df)] * 2 + [
        partial(
            ingest.ingest_otlp,
            make_df(spark, requests, OTLP_REQUESTS_SCHEMA),
            table,
            quarantine,
        )
        for requests in ([make_request(1, payload)], [make_request(2, payload)] * 300)
    ]
    barrier = threading.Barrier(len(jobs), timeout=300)
    original_write = writer_type.parquet
    paths = set()

    def write_with_barrier(writer, path):
        paths.add(path)
        barrier.wait()
        original_write(writer, path)
        barrier.wait()

    monkeypatch.setattr(writer_type, "parquet", write_with_barrier)
    run_concurrently(spark, jobs)
    assert (len(paths), table.read().count(), quarantine.read().count()) == (
        4,
        303,
        301,
    )


def test_compaction_sorts_target_partitions_and_preserves_concurrent_appends(
    spark, table, main
):
    late_df = make_df(spark, [make_gauge("xid", 0, 1)])
    for _ in range(2):
        table.append(main)
    files_before = set(table.read().inputFiles())
    upkeep.prepare_compaction(table, FIRST, LAST)
    commit = upkeep.prepare_compaction(table, FIRST, LAST)
    assert set(table.read().inputFiles()) == files_before
    table.append(late_df)
    commit()
    expected = count_row_occurrences(main.union(main).union(late_df))
    assert (
        count_row_occurrences(MetricsTable.at(spark, table.location).read()) == expected
    )

    upkeep.compact_metrics(table, FIRST, LAST)
    files_after = set(table.read().inputFiles())
    assert (
        files_after & files_before
        == {file for file in files_before if "date=2024-01-3" not in file}
        != set()
    )
    assert len(files_after - files_before) == 2
    for file in files_after - files_before:
        times = (
            pq.ParquetFile(file.removeprefix("file:"))
            .read(["time"])[0]
            .drop_null()
            .to_pylist()
        )
        assert times == sorted(times)
    upkeep.compact_metrics(table, FIRST, LAST)
    assert (
        set(table.read().inputFiles()) == files_after
        and count_row_occurrences(table.read()) == expected
    )
    assert all(Path(file).exists() for file in table.files().superseded_files())


def test_only_first_of_two_conflicting_compactions_commits(spark, table):
    table.append(make_df(spark, [make_gauge("xid", 0, 1)]))
    commit_first, commit_second = (
        upkeep.prepare_compaction(table, FIRST, LAST) for _ in range(2)
    )
    commit_first()
    with pytest.raises(FileExistsError):
        commit_second()
    assert table.read().count() == 1


@pytest.mark.parametrize("stop_after", [1, 3], ids=["staging", "taking effect"])
def test_expiry_archives_each_expired_row_exactly_once(
    spark, tmp_path, table, monkeypatch, stop_after
):
    old = make_gauge("xid", -87031, 1)
    new = make_gauge("xid", -87030, 2)
    expired = [old, old, old | {"date": None}, old | {"time": None}]
    retained = [new, new | {"date": old["date"]}, old | {"date": LAST}]
    retained += [old | {"date": None, "time": None}]
    archive = MetricsTable.create(spark, f"{tmp_path}/archive", TEXT_METRICS_SCHEMA)
    table.append(make_df(spark, expired + retained))
    recent_files = {
        file for file in table.read().inputFiles() if "date=2024-01-3" in file
    }
    fail_once(monkeypatch, Folder, "publish_text", stop_after)
    with pytest.raises(OSError):
        upkeep.expire_metrics(table, archive, FIRST)
    table.append(make_df(spark, [old]))
    for _ in range(2):
        upkeep.expire_metrics(table, archive, FIRST)
    assert count_row_occurrences(table.read()) == count_row_occurrences(
        make_df(spark, retained)
    )
    assert count_row_occurrences(archive.read()) == count_row_occurrences(
        make_df(spark, [*expired, old])
    )
    assert recent_files < set(table.read().inputFiles())


@pytest.mark.parametrize("stop_after", [1, 3], ids=["staging", "taking effect"])
def test_quarantined_requests_replay_exactly_once_into_new_table(
    spark, tmp_path, monkeypatch, stop_after
):
    payload = make_payload_with_valid_and_unnamed_metrics()
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    requests = [
        make_request(1, payload, table_name=name)
        for name in ("new", "new", "nwe", "New", None)
    ]
    requests += [make_request(2, "{", table_name="new")]
    ingest.route_otlp(make_df(spark, requests, OTLP_REQUESTS_SCHEMA), {}, quarantine)
    tables = {"new": MetricsTable.create(spark, f"{tmp_path}/new")}
    replay = partial(ingest.replay_quarantine, quarantine, tables, {"nwe": "new"})
    fail_once(monkeypatch, Folder, "publish_text", stop_after)
    with pytest.raises(OSError):
        replay()
    replay()
    replay()
    assert_rows_equal(
        ingest.read_routed_records(tables, quarantine)
        .groupBy("table_name", "outcome")
        .count(),
        [
            ("new", "landed", 3),
            ("new", "missing_name", 3),
            ("new", "malformed", 1),
            ("New", "not_found", 1),
            (None, "not_found", 1),
        ],
    )
