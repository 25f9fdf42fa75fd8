"""Test labels, resource tags and record keys with both text and typed attribute encodings."""

import json

import pytest

from fleetgauge.operators import tagging
from fleetgauge.operators.series import gauge_samples
from fleetgauge.plans.statements import duckdb_sql
from fleetgauge.plans.upkeep.queries import assign_record_keys
from fleetgauge.schema import require_metrics_schema
from tests.builders import make_df, make_gauge, make_point
from tests.comparing import (
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    count_row_occurrences,
)


@pytest.fixture(params=["text", "typed"])
def table(spark, request):
    """Return a factory that builds a metrics DataFrame in the parametrized attribute encoding."""
    convert = (
        tagging.with_typed_attributes if request.param == "typed" else lambda df: df
    )
    return lambda rows: convert(make_df(spark, rows))


def labelled(text: str | None, resource: str | None = None, **columns) -> dict:
    payload = {"value": 1.0, "attributes": text}
    return (
        make_point("gauge", "m", 0, payload, resource={"attributes": resource})
        | columns
    )


def collect_attribute_sets(df, column: str) -> list:
    return [
        text and json.loads(text)
        for (text,) in collect_rows(df.selectExpr(f"string({column})"))
    ]


def test_extracts_top_level_keys_as_string_labels(table):
    cases = {
        '{"Hostname": "h", "gpu": 3}': ("h", "3"),
        '{"hostname": "h", "gpu": true}': (None, "true"),
        '{"Hostname": "first", "Hostname": "last", "gpu": "1", "gpu": null}': (
            "last",
            None,
        ),
        '{"inner": {"Hostname": "h"}}': (None, None),
        '[{"Hostname": "h"}]': (None, None),
        '{"Hostname": "h", "gpu"': (None, None),
    }
    samples_df = gauge_samples(table(list(map(labelled, cases))), ["host", "gpu_idx"])
    assert_rows_equal(samples_df.select("host", "gpu_idx"), cases.values())


def test_tag_upsert_preserves_other_attributes_and_is_idempotent(table):
    rows = [labelled("{}", '{"service.name": "old", "n": 3, "Service.Name": [null]}')]
    metrics_df = table(
        rows + [labelled("{}", "[1]"), labelled("{}") | {"resource": None}]
    )
    tagged_df = tagging.upsert_resource(metrics_df, {"service.name": "new"})
    assert require_metrics_schema(tagged_df) == require_metrics_schema(metrics_df)
    assert collect_attribute_sets(tagged_df, "resource.attributes") == [
        {"service.name": "new", "n": 3, "Service.Name": [None]},
        {"service.name": "new"},
        {"service.name": "new"},
    ]
    retagged_df = tagging.upsert_resource(tagged_df, {"service.name": "new"})
    assert count_row_occurrences(retagged_df) == count_row_occurrences(tagged_df)
    assert_rows_equal(tagged_df.select("service_name"), [("new",)] * 3)
    zone_tagged_df = tagging.upsert_resource(metrics_df, {"zone": "z"})
    assert_rows_equal(
        zone_tagged_df.select("service_name"), [("old",), (None,), (None,)]
    )


def test_resource_tags_fill_only_missing_location_labels(table):
    tags = '{"cloud.provider": "sky", "cloud.region": "east"}'
    rows = [labelled('{"cloud_provider": "", "gpu": 3}', tags), labelled(None, tags)]
    metrics_df = table([*rows, labelled(None), labelled(None, tags, gauge=None)])
    resolved_df = tagging.resolve_cloud_context(metrics_df)
    assert collect_attribute_sets(resolved_df, "gauge.attributes") == [
        {"cloud_provider": "", "cloud_region": "east", "gpu": 3},
        {"cloud_provider": "sky", "cloud_region": "east"},
        None,
        None,
    ]
    assert count_row_occurrences(resolved_df.drop("gauge")) == count_row_occurrences(
        metrics_df.drop("gauge")
    )


def test_record_ids_depend_only_on_natural_key(table):
    same_key_rows = [
        labelled('{"a": 1, "b": {"x": 1, "y": 2}}'),
        labelled(
            '{"b":{"y":2,"x":1},"a":1}', "{}", record_id=None, service_name="other"
        ),
    ]
    distinct_key_rows = [
        labelled('{"a": "1", "b": {"x": 1, "y": 2}}'),
        labelled(None, '{"a": 1, "b": {"x": 1, "y": 2}}'),
        same_key_rows[0] | {"time_unix_nano": same_key_rows[0]["time_unix_nano"] + 1},
        same_key_rows[0] | {"instrumentation_scope": {"name": ""}},
        same_key_rows[0] | {"name": None},
        same_key_rows[0] | {"name": "null"},
    ]
    ids = [
        row.record_id
        for row in tagging.with_record_keys(
            table(same_key_rows + distinct_key_rows)
        ).collect()
    ]
    assert ids[0] == ids[1] and len(set(ids)) == len(ids) - 1


def test_record_ids_are_independent_of_attribute_encoding(spark):
    text_df = make_df(spark, [make_gauge("temp_c", 0, 1, host="süd", gpu_idx=3)])
    typed_df = tagging.with_typed_attributes(text_df)
    assert (
        len(
            {
                tagging.with_record_keys(df).first().record_id
                for df in (text_df, typed_df)
            }
        )
        == 1
    )


@pytest.mark.parametrize("dataset", ["small_fleet", "awkward_fleet"])
def test_record_ids_map_one_to_one_to_natural_keys(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    expected = connect_duckdb(dataset_dir).sql(f"""
        SELECT
            record_id, name, time_unix_nano,
            make_timestamp(time_unix_nano // 1000), make_timestamp(time_unix_nano // 1000)::DATE,
            count(*) OVER (
                PARTITION BY
                    name, metric_type, time_unix_nano, instrumentation_scope.name,
                    resource_key, point_key
            )
        FROM ({duckdb_sql("series_rows")})
        WHERE time_unix_nano > 0
    """)
    assert_rows_equal(
        assign_record_keys(spark, dataset_dir).drop("record_id"), expected.fetchall()
    )


def test_tag_upsert_preserves_numeric_types_in_text_encoding(spark):
    attributes_json = (
        '{"a":1.0,"b":[2.0,{"c":"d"}],"e":null,"f\\"":"1.0","g":1e400,"team":0.5}'
    )
    df = make_df(spark, [{"resource": {"attributes": attributes_json}}])
    tagged_json = tagging.upsert_resource(df, {"team": "x"}).first().resource.attributes
    assert tagged_json == attributes_json.replace("0.5", '"x"')
