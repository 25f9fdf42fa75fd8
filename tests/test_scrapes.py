"""Test parsing, ingestion and export of scrapes. The malformed lines are synthetic."""

import json

import pytest

from fleetgauge import MetricsTable
from fleetgauge.jobs import export, ingest
from fleetgauge.schema import COLLECTORS_SCHEMA, SCRAPE_TARGETS_SCHEMA, SCRAPES_SCHEMA
from fleetgauge.sources import scrapes
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.otlp import read_requests
from fleetgauge.sources.quarantine import Quarantine
from tests.builders import at, make_df, to_unix_nanos, make_scrape
from tests.comparing import assert_rows_equal, collect_rows, count_row_occurrences

SCRAPE_BODY = rf"""# HELP DCGM_TEMP Die temperature
# TYPE DCGM_TEMP gauge
DCGM_TEMP{{gpu="0",uuid="a"}} 86.5
DCGM_TEMP{{uuid="b",modelName="x, \"y\" {{z}}"}} 7.1e1 {to_unix_nanos(-40) // 10**6}
DCGM_TEMP{{uuid="c"}} NaN
DCGM_TEMP{{gpu="3" 50
not_DCGM_metric 1
# TYPE DCGM_WAIT histogram
DCGM_WAIT_sum +Inf
DCGM_BYTES 9
# TYPE DCGM_BYTES counter
"""


def parse_scrape_body(spark, body: str) -> list:
    samples = scrapes.parse_exposition(
        make_df(spark, [make_scrape(1, body)], SCRAPES_SCHEMA)
    )
    return sorted(samples.collect(), key=lambda sample: sample.line_no)


def test_each_line_is_ingested_quarantined_or_dropped(spark, tmp_path):
    table = MetricsTable(spark, f"{tmp_path}/t")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    scrapes_df = make_df(
        spark, [make_scrape(1, SCRAPE_BODY), make_scrape(2, None)], SCRAPES_SCHEMA
    )
    ingest.ingest_scrapes(
        scrapes_df, make_df(spark, [], SCRAPE_TARGETS_SCHEMA), table, quarantine
    )
    ingested = table.read().selectExpr(
        "time",
        "description",
        "gauge.value",
        "to_json(gauge.attributes)",
        "sum.is_monotonic",
    )
    assert_rows_equal(
        ingested,
        [
            (at(0), "Die temperature", 86.5, '{"gpu":"0","uuid":"a"}', None),
            (
                at(-40),
                "Die temperature",
                71.0,
                r'{"modelName":"x, \"y\" {z}","uuid":"b"}',
                None,
            ),
            (at(0), None, None, None, True),
        ],
    )
    assert_rows_equal(
        quarantine.read().select("position", "reject_reason", "content"),
        [
            (5, "non_finite", 'DCGM_TEMP{uuid="c"} NaN'),
            (6, "malformed", 'DCGM_TEMP{gpu="3" 50'),
            (9, "unsupported_type", "DCGM_WAIT_sum +Inf"),
        ],
    )


def test_keep_pattern_and_tags_are_configurable(spark, tmp_path):
    table = MetricsTable(spark, f"{tmp_path}/t")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    scrapes_df = make_df(spark, [make_scrape(1, SCRAPE_BODY)], SCRAPES_SCHEMA)
    targets_df = make_df(spark, [], SCRAPE_TARGETS_SCHEMA)
    ingest.ingest_scrapes(
        scrapes_df,
        targets_df,
        table,
        quarantine,
        keep="not_.*|DCGM",
        tags={"it's": "x"},
    )
    resource = '{"it\'s":"x","service.instance.id":"h1:9400","service.name":"gpus"}'
    ingested = table.read().selectExpr(
        "name", "service_name", "to_json(resource.attributes)"
    )
    assert_rows_equal(ingested, [("not_DCGM_metric", "gpus", resource)])


def test_label_values_are_unescaped_in_one_pass(spark):
    (sample,) = parse_scrape_body(spark, r'm{a="C:\\new\n\t",b="\\\"",c="}{,=ü",} 1')
    assert sample.labels == {"a": "C:\\new\n\\t", "b": '\\"', "c": "}{,=ü"}


def test_malformed_lines_parse_to_null_fields(spark):
    lines = [
        "m",
        "m 1 2 3",
        "m 1 12345678901234",
        "m{}1",
        "m {} 1",
        "m} 1",
        "m}{ 1",
        "m{}{} 1",
    ]
    lines += [
        'm{a="1",a="2"} 1',
        'm{a = "1"} 1',
        'm{a="\\"} 1',
        "9m 1",
        "m 0x1",
        "m nan",
        "m 1\r",
    ]
    samples = parse_scrape_body(spark, "\n".join(lines))
    assert [(s.line, s.name, s.labels, s.time, s.type) for s in samples] == [
        (line, None, None, None, None) for line in lines
    ]


def test_long_lines_and_high_cardinality_labels_are_not_truncated(spark):
    long_value = 'x\\"' * 200_000
    many_labels = ",".join(f'k{index}="v"' for index in range(5000))
    lines = [f'm{{a="{long_value}"}} 1', f"m{{{many_labels}}} 2"]
    samples = parse_scrape_body(
        spark, "\n".join(lines + [f'm{{i="{i}"}} {i}' for i in range(20_000)])
    )
    assert samples[0].labels == {"a": 'x"' * 200_000} and len(samples[1].labels) == 5000
    assert [(s.labels["i"], s.value) for s in samples[2:]] == [
        (str(i), i) for i in range(20_000)
    ]


def test_conflicting_labels_are_prefixed_until_unique(spark):
    scrapes_df = make_df(
        spark, [make_scrape(1, 'm{exported_a="2",a="1"} 1')], SCRAPES_SCHEMA
    )
    target_labels = {"a": "t", "exported_a": "u", "b": None}
    target = {"job": "gpus", "instance": "h1:9400", "labels": target_labels}
    targets_df = make_df(spark, [target, target], SCRAPE_TARGETS_SCHEMA)
    (sample,) = scrapes.with_target_labels(
        scrapes.parse_exposition(scrapes_df), targets_df
    ).collect()
    assert sample.labels == {
        "a": "t",
        "exported_a": "u",
        "exported_exported_a": "1",
        "exported_exported_exported_a": "2",
    }


@pytest.mark.parametrize("dataset", ["small_fleet", "awkward_fleet"])
def test_otlp_round_trip_matches_direct_ingest(spark, tmp_path, request, dataset):
    data = Dataset(spark, request.getfixturevalue(dataset))
    scrapes_df = data.read("scrapes")
    targets_df = data.read("scrape_targets")
    direct = MetricsTable(spark, f"{tmp_path}/a")
    forwarded = MetricsTable(spark, f"{tmp_path}/b")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    ingest.ingest_scrapes(scrapes_df, targets_df, direct, quarantine)

    requests = export.build_otlp_batches(
        scrapes_df,
        targets_df,
        make_df(spark, [], COLLECTORS_SCHEMA),
        "t",
        max_points=70,
    )
    export.write_requests(requests, f"{tmp_path}/wire")
    received = read_requests(spark, f"{tmp_path}/wire", file_format="json")
    ingest.ingest_otlp(received, forwarded, quarantine)

    assert count_row_occurrences(forwarded.read()) == count_row_occurrences(
        direct.read()
    )
    for (payload,) in collect_rows(received.select("payload")):
        assert payload.count("timeUnixNano") <= 70
        assert json.loads(payload, parse_constant=pytest.fail)["resourceMetrics"]
