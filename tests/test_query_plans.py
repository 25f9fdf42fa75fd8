"""Test physical plan properties that results on small inputs cannot reveal."""

import re

import pytest

from fleetgauge import MetricsTable
from fleetgauge.analytics import applications, power, thermal
from fleetgauge.jobs.ingest import ingest_otlp
from fleetgauge.jobs.report import FLEET_QUERIES
from fleetgauge.operators import percentiles
from fleetgauge.operators.feeds import dedupe_metrics
from fleetgauge.operators.tagging import with_typed_attributes
from fleetgauge.plans.instants import NOW
from fleetgauge.sources import otlp, scrapes
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.quarantine import Quarantine
from tests.builders import make_df, make_gauge


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    # Percentiles materialize their pre-aggregated input, which would hide the scan from the plan.
    monkeypatch.setattr(percentiles, "_stored", lambda df: (df, 0))

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_fleet):
    return Dataset(spark, small_fleet)


@pytest.mark.parametrize("name", FLEET_QUERIES)
def test_fleet_queries_push_down_filters_and_prune_columns(plan_of, data, name):
    plan = plan_of(FLEET_QUERIES[name](data.metrics(), NOW))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(time", plan)
    assert not re.search(r"ReadSchema: .*(exemplars|histogram|resource)", plan)
    assert not re.search("Python|Join|Cartesian", plan)
    assert plan.count("from_json") <= 1


def test_partition_pruning_applies_until_mismatched_date_is_appended(
    spark, plan_of, data, tmp_path
):
    table = MetricsTable.create(spark, f"{tmp_path}/table")
    ingest_otlp(
        data.read("otlp_requests"), table, Quarantine(spark, f"{tmp_path}/quarantine")
    )
    ingested = MetricsTable.at(spark, table.location).read()
    for query in FLEET_QUERIES.values():
        assert re.search(
            r"PartitionFilters: .*date#\d+ >= 2024-01-3", plan_of(query(ingested, NOW))
        )
    plan = plan_of(power.power_draw(ingested, NOW))
    assert re.search(r"ReadSchema: .*attributes:struct<0:string>", plan)

    table.append(
        with_typed_attributes(
            make_df(spark, [make_gauge("temp_c", 0, 999) | {"date": None}])
        )
    )
    assert thermal.hottest_gpus(table.read(), NOW).first().temp_c == 999


def test_metric_type_detection_prunes_other_payload_fields(plan_of, data):
    plan = plan_of(applications.histogram_quantiles(data.metrics()))
    assert re.search(r"ReadSchema: .*gauge:struct<flags:int>", plan)


def test_latest_row_queries_apply_partial_window_limit_before_shuffle(plan_of, data):
    for df in (
        thermal.hottest_gpus(data.metrics(), NOW),
        dedupe_metrics(data.metrics()),
    ):
        assert re.search(r"row_number\(\), 1, Partial", plan_of(df))


def test_raw_inputs_are_parsed_once_when_filtered(plan_of, data):
    scrape_plan = plan_of(
        scrapes.parse_exposition(data.read("scrapes")).filter("value > 0")
    )
    assert scrape_plan.count("split(body") == 1
    otlp_plan = plan_of(
        otlp.extract_datapoints(data.read("otlp_requests")).filter("gauge.value > 0")
    )
    assert otlp_plan.count("from_json(StructField(items") == 1
    assert "Python" not in scrape_plan + otlp_plan
