"""Test task sizes and shuffle volume using synthetic data and scaled-down limits."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge import MetricsTable, session
from fleetgauge.analytics import sketches
from fleetgauge.functions.attributes import get_attribute, has_keys_fast_path
from fleetgauge.jobs import derived, export, upkeep
from fleetgauge.operators import feeds, screening, tagging
from fleetgauge.plans.listing import named_queries
from fleetgauge.schema import TEXT_METRICS_SCHEMA
from fleetgauge.sources import dated_files, folders
from fleetgauge.sources.versioned_table import VersionedTable
from fleetgauge.streaming import dedupe
from tests.builders import (
    at,
    make_df,
    make_gauge,
    make_point,
    make_request,
    make_scrape,
    write_dataset,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, count_row_occurrences

ROWS = 600
SHARE = 100
SPLIT = "spark.sql.files.maxPartitionBytes"

TABLE_WRITERS = [
    "dedupe_metrics",
    "provision_metrics_table",
    "validate_metrics",
    "expire_metrics",
    "ingest_snapshots",
    "merge_late_feed",
    "merge_feeds",
    "ingest_scrapes",
    "ingest_scrapes_stream",
    "raw_feeds_to_utilization",
]


@pytest.fixture
def crowded(tmp_path, monkeypatch) -> str:
    """Write a dataset six times the per-task row limit and use a sibling scratch directory."""
    rows = [make_gauge("util_pct", -(n % 20), n, f"gpu{n // 20}") for n in range(ROWS)]
    tables = {"otel_metrics": rows[:-5] + rows[:5], "replica_metrics": rows[-10:]}
    snapshots = [
        {"snapshot_time": at(0), "gpu_uuid": f"gpu{n}"} for n in range(ROWS // 2)
    ]
    tables["gpu_snapshots"] = [
        snapshot | {"temp_c": 50, "power_w": 90} for snapshot in snapshots
    ]
    body = "\n".join(f'DCGM_FI_DEV_GPU_UTIL{{uuid="gpu{n}"}} {n}' for n in range(10))
    tables["scrapes"] = [make_scrape(n, body, -n) for n in range(ROWS // 10)]
    dataset_dir = write_dataset(tmp_path / "data", **tables)
    metrics_path = tmp_path / "data/otel_metrics.parquet"
    pq.write_table(pq.read_table(metrics_path), metrics_path, row_group_size=SHARE)
    data_bytes = (
        metrics_path.stat().st_size - pq.read_metadata(metrics_path).serialized_size
    )
    monkeypatch.setitem(session.SMALL_TASK_BYTES, SPLIT, data_bytes * SHARE // ROWS)
    monkeypatch.setattr(upkeep, "ROWS_PER_TASK", SHARE)
    monkeypatch.setattr(folders, "ROWS_PER_TASK", SHARE)
    monkeypatch.setattr(session, "_shared_folder", lambda _: f"{tmp_path}/scratch")
    return dataset_dir


def spy_on_first_argument(monkeypatch, target, name: str) -> list:
    """Patch a function with a spy and return a list that records each call's first argument."""
    captured_args = []
    original = getattr(target, name)

    def spy(df, *args, **kwargs):
        captured_args.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return captured_args


@pytest.mark.parametrize("name", TABLE_WRITERS)
def test_write_tasks_stay_within_twice_the_row_limit(spark, tmp_path, crowded, name):
    assert_matches_sql(named_queries()[name](spark, crowded), name, crowded)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("**/date=*/*.parquet")
    ]
    assert (
        sum(row_counts) >= ROWS - 5
        and max(row_counts) <= 2 * SHARE
        and len(row_counts) > 3
    )


def get_output_file_row_counts(
    spark, tmp_path, query_name: str, scrapes: list[dict]
) -> list[int]:
    """Run a query on `scrapes`, verify its result and return the row count of each output file."""
    dataset_dir = write_dataset(tmp_path / "uneven", scrapes=scrapes)
    assert_matches_sql(
        named_queries()[query_name](spark, dataset_dir), query_name, dataset_dir
    )
    return [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("**/date=*/*.parquet")
    ]


def test_skewed_scrapes_are_balanced_across_tasks(spark, tmp_path, crowded):
    body = "\n".join(f'DCGM_FI_DEV_GPU_UTIL{{uuid="gpu{n}"}} {n}' for n in range(10))
    failed_scrapes = [make_scrape(100 + n, "", -3600 - n) for n in range(400)] + [
        make_scrape(999, None, -9000)
    ]
    scrapes = failed_scrapes + [make_scrape(n, body, n) for n in range(80)]
    row_counts = get_output_file_row_counts(
        spark, tmp_path, "ingest_scrapes_stream", scrapes
    )
    assert sum(row_counts) == 800 and max(row_counts) <= 2 * SHARE


def test_long_labels_reduce_rows_per_task(spark, tmp_path, crowded):
    body = f'DCGM_FI_DEV_GPU_UTIL{{launch_args="{"x" * 4500}"}} 1'
    scrapes = [make_scrape(n, body, n) for n in range(90)]
    row_counts = get_output_file_row_counts(
        spark, tmp_path, "raw_feeds_to_utilization", scrapes
    )
    assert sum(row_counts) == 90 and max(row_counts) <= 2 * SHARE // 10


def test_small_tasks_restores_session_config_after_overlapping_contexts(spark):
    isolated_spark = spark.newSession()
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    isolated_spark.conf.set(advisory_key, "1m")
    first_context = session.small_tasks(isolated_spark)
    first_context.__enter__()
    with pytest.raises(OSError), session.small_tasks(isolated_spark):
        first_context.__exit__(None, None, None)
        assert (
            isolated_spark.conf.get(SPLIT),
            isolated_spark.conf.get(advisory_key),
        ) == (str(4 * 2**20), str(2**20))
        raise OSError("stopped")
    assert (
        isolated_spark.conf.get(SPLIT, None),
        isolated_spark.conf.get(advisory_key),
    ) == (None, "1m")


def test_broadcast_block_size_is_small(spark):
    effective_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    assert effective_conf.getSizeAsKb("spark.broadcast.blockSize", "4m") < 512


def test_deduplication_shuffles_only_duplicate_records(spark, monkeypatch):
    rows = [make_gauge("xid", second, 0) for second in range(50)]
    rows += [rows[0] | {"record_id": None}] * 2
    shuffled_dfs = spy_on_first_argument(monkeypatch, feeds, "latest_per")
    deduped_df = feeds.dedupe_metrics(make_df(spark, rows + rows[:2]))
    assert count_row_occurrences(deduped_df) == count_row_occurrences(
        make_df(spark, rows)
    )
    assert [df.count() for df in shuffled_dfs] == [4]


def test_deduplication_handles_hash_collisions(spark, monkeypatch):
    rows = [
        make_gauge("xid", 0, 0) | {"record_id": record_id}
        for record_id in ("a", "a", "b", None, None)
    ]
    monkeypatch.setattr(screening.F, "xxhash64", lambda *_: F.lit(-(2**40) - 1))
    deduped_df = feeds.dedupe_metrics(make_df(spark, rows))
    assert_rows_equal(
        deduped_df.select("record_id"), [("a",), ("b",), (None,), (None,)]
    )


def test_streaming_deduplication_shuffles_only_duplicate_records(
    spark, tmp_path, monkeypatch
):
    rows = [make_gauge("xid", second, 0) for second in range(50)]
    shuffled_dfs = spy_on_first_argument(monkeypatch, dedupe, "top_per_group")
    table = dedupe.DedupedTable(spark, f"{tmp_path}/table", TEXT_METRICS_SCHEMA)
    for batch_id, batch in enumerate([rows[:30] + rows[:1], rows[27:]]):
        write_parquet(tmp_path / f"inbox/{batch_id}.parquet", batch)
        stream_df = folders.stream_files(
            spark, f"{tmp_path}/inbox", TEXT_METRICS_SCHEMA
        )
        table.start(stream_df, every=None).awaitTermination()
    assert count_row_occurrences(table.read()) == count_row_occurrences(
        make_df(spark, rows)
    )
    assert [df.count() for df in shuffled_dfs] == [2, 3]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_compaction_sorts_by_sender_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    row = make_gauge("xid", 0, 0)
    table = MetricsTable.create(spark, str(tmp_path), TEXT_METRICS_SCHEMA)
    table.append(make_df(spark, [row, row]))
    written_dfs = spy_on_first_argument(monkeypatch, dated_files, "stage_files")
    upkeep.compact_metrics(table, row["date"], row["date"], rows_per_file=1)
    written_dfs[0].explain()
    assert re.search(r"(?s)rangepartitioning.*Sort \[_sender", capsys.readouterr().out)
    assert upkeep.ROWS_PER_FILE <= session.ROWS_PER_TASK


def test_distinct_record_count_is_exact_per_group(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (1, "b"), (1, None), (3, None), (3, None)]
    flagged_df = feeds.flag_duplicate_candidates(
        spark.createDataFrame(rows, "part int, record_id string")
    )
    assert_rows_equal(
        flagged_df.groupBy("part").agg(feeds.count_distinct_records()),
        [(1, 2), (2, 1), (3, 0)],
    )
    assert flagged_df.filter(screening.CANDIDATE_COLUMN).count() == 3


def test_clustering_scales_range_partitions_with_row_count(spark, tmp_path, crowded):
    query_name = "cluster_metrics"
    assert_matches_sql(named_queries()[query_name](spark, crowded), query_name, crowded)
    assert len(list(tmp_path.glob("**/date=*/*.parquet"))) == ROWS // SHARE


def test_rollup_refresh_shuffles_only_series_with_late_rows(
    spark, tmp_path, monkeypatch
):
    metrics_df = make_df(
        spark,
        [make_gauge("xid", second, 1, gpu) for gpu in "abc" for second in (0, 90)],
    )
    rollup_table = VersionedTable(spark, str(tmp_path))
    derived.build_hourly_rollup(rollup_table, metrics_df)
    shuffled_dfs = spy_on_first_argument(monkeypatch, derived, "_readings")
    derived.refresh_hourly_rollup(
        rollup_table, metrics_df, make_df(spark, [make_gauge("xid", 0, 5, "a")])
    )
    rollup_df = rollup_table.read().select("gpu_uuid", "readings", "avg_value")
    assert_rows_equal(rollup_df, [("a", 2, 3.0), ("b", 2, 1.0), ("c", 2, 1.0)])
    assert [df.count() for df in shuffled_dfs] == [3]


def test_unique_rows_are_counted_without_shuffle(spark, capsys):
    counted_df = feeds.with_copy_count(
        spark.createDataFrame(zip("aabc"), "record_id string")
    )
    counted_df.explain()
    last_union_branch = (
        capsys.readouterr().out.partition("Union")[2].rpartition("\n   +- ")[2]
    )
    assert (
        "FileScan" in last_union_branch and "hashpartitioning" not in last_union_branch
    )
    assert_rows_equal(counted_df, [("a", 2), ("a", 2), ("b", 1), ("c", 1)])


def test_series_labels_are_not_parsed_per_row(spark, monkeypatch):
    rows = [
        make_gauge(name, second, 0)
        for name in ("xid", "temp_c", None)
        for second in range(20)
    ]
    parse_count = spark.sparkContext.accumulator(0)
    original_canonical_json = sketches.canonical_json
    counting_udf = F.udf(lambda text: parse_count.add(1) or text)
    monkeypatch.setattr(
        sketches,
        "canonical_json",
        lambda text: original_canonical_json(counting_udf(text)),
    )
    hourly_df = sketches.approx_active_series(make_df(spark, rows).coalesce(1))
    assert_rows_equal(hourly_df.select("row_count", "series", "gpus"), [(60, 3, 1)])
    assert 0 < parse_count.value < len(rows)


def test_fast_path_skips_parsing_only_for_flat_compact_json_with_all_keys(spark):
    # Synthetic label JSON, some deliberately malformed -> (takes fast path, resolved cloud provider).
    cloud_labels = '"cloud_provider":"own","cloud_region":"r"'
    cases = {
        f"{{{cloud_labels}}}": (True, "own"),
        f'{{"gpu":3,"model":"a \\"b\\" {{c}}",{cloud_labels}}}': (True, "own"),
        f"{{ {cloud_labels} }}": (False, "own"),
        f'{{{cloud_labels},"cloud_provider":null}}': (False, "tag"),
        f'{{"inner":{{"a":"b",{cloud_labels}}}}}': (False, "tag"),
        f'{{{cloud_labels},"a":"\t"}}': (False, "tag"),
        f'{{{cloud_labels},"a":01}}': (False, "tag"),
        f"{{{cloud_labels}}}x": (False, "tag"),
        f"{{{cloud_labels}": (False, "tag"),
        None: (False, "tag"),
    }
    resource = {"attributes": '{"cloud.provider":"tag"}'}
    rows = [
        make_point("gauge", text, 0, {"attributes": text}, resource=resource)
        for text in cases
    ]
    result_df = tagging.resolve_cloud_context(make_df(spark, rows)).select(
        "name",
        has_keys_fast_path(F.col("name"), ["cloud_provider", "cloud_region"]),
        get_attribute("gauge.attributes", "cloud_provider"),
    )
    assert_rows_equal(
        result_df, [(text, *expected) for text, expected in cases.items()]
    )


def test_cloud_context_query_does_not_reparse_json_in_filters(spark, crowded, capsys):
    named_queries()["resolve_cloud_context"](spark, crowded).explain()
    filters = re.findall(r"- Filter .*", capsys.readouterr().out)
    assert filters and not any("parseJson" in line for line in filters)


def test_exported_requests_are_stored_compressed(spark, tmp_path):
    payload = '{"resourceMetrics":[' + ",".join(["{}"] * 10_000) + "]}"
    requests_df = make_df(
        spark, [make_request(1, payload)], export.EXPORTED_REQUESTS_SCHEMA
    )
    export.write_requests(requests_df, f"{tmp_path}/wire")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("wire/part-*"))
        < len(payload) / 10
    )
    assert count_row_occurrences(
        export.read_exported_requests(spark, f"{tmp_path}/wire")
    ) == count_row_occurrences(requests_df)


def test_latest_readings_are_sorted_in_small_tasks(
    spark, tmp_path, monkeypatch, capsys
):
    state_table = VersionedTable(spark, str(tmp_path))
    split_sizes = []
    monkeypatch.setattr(
        state_table, "replace", lambda _: split_sizes.append(spark.conf.get(SPLIT))
    )
    written_dfs = spy_on_first_argument(monkeypatch, state_table, "replace")
    derived.upsert_latest_readings(
        state_table, make_df(spark, [make_gauge("xid", 0, 1), make_gauge("xid", 1, 2)])
    )
    written_dfs[0].explain()
    shuffle_first_pattern = r"(?s)1, Partial.*hashpartitioning\(gpu_uuid#\d+, minute"
    assert re.search(shuffle_first_pattern, capsys.readouterr().out)
    assert split_sizes == [str(session.SMALL_TASK_BYTES[SPLIT])]
