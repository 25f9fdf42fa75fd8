"""Builders for test input rows. Times are offsets in seconds from `NOW`; all names are fictional."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.plans.instants import NOW
from fleetgauge.schema import TEXT_METRICS_SCHEMA
from fleetgauge.sources.dataset import TABLE_SCHEMAS
from fleetgauge.vocabulary import GAUGES, LABELS


def at(seconds: float) -> datetime:
    return NOW + timedelta(seconds=seconds)


def to_unix_nanos(seconds: float) -> int:
    return int(NOW.timestamp()) * 10**9 + round(seconds * 10**6) * 1000


def make_point(
    kind: str, name: str | None, seconds: float, payload: dict | None, **overrides
) -> dict:
    """Build a metrics row whose attributes are JSON strings."""
    return {
        "record_id": f"{name}@{seconds}",
        "time": at(seconds),
        "date": at(seconds).date(),
        "service_name": "gpu-fleet",
        "time_unix_nano": to_unix_nanos(seconds),
        "name": name,
        "metric_type": kind,
        kind: payload,
    } | overrides


def make_gauge(
    column: str, seconds: float, value: float | None, gpu_uuid="a", **labels
) -> dict:
    """Build a GPU gauge row, specifying the metric and labels by their output column names."""
    attributes = {
        LABELS[name]: label_value
        for name, label_value in {"gpu_uuid": gpu_uuid, **labels}.items()
    }
    payload = {"value": value, "attributes": json.dumps(attributes)}
    record_id = f"{column}/{gpu_uuid}@{seconds}"
    return make_point(
        "gauge", GAUGES.get(column, column), seconds, payload, record_id=record_id
    )


def make_scrape(
    scrape_id: int, body: str | None, seconds: float = 0, **overrides
) -> dict:
    row = {
        "scrape_id": scrape_id,
        "collector_id": 1,
        "job": "gpus",
        "instance": "h1:9400",
    }
    return row | {"scrape_time": at(seconds), "body": body} | overrides


def to_any_value(value) -> dict:
    """Convert a Python value to an OTLP/JSON `AnyValue`."""
    match value:
        case None:
            return {}
        case bool():
            return {"boolValue": value}
        case int():
            return {"intValue": str(value)}
        case float():
            return {"doubleValue": value}
        case list():
            return {"arrayValue": {"values": [to_any_value(item) for item in value]}}
        case dict():
            return {"kvlistValue": {"values": to_attribute_list(value)}}
    return {"stringValue": value}


def to_attribute_list(attributes: dict) -> list[dict]:
    return [
        {"key": key, "value": to_any_value(value)} for key, value in attributes.items()
    ]


def make_payload(*metrics: dict, resource: dict | None = None) -> str:
    """Build an OTLP/JSON request payload with one resource and one scope."""
    resource_metrics = {
        "resource": {"attributes": to_attribute_list(resource or {})},
        "scopeMetrics": [{"metrics": metrics}],
    }
    return json.dumps({"resourceMetrics": [resource_metrics]})


def make_request(request_id: int, payload_json: str | None, **overrides) -> dict:
    row = {"request_id": request_id, "collector_id": 1, "received_at": NOW}
    return row | {"payload": payload_json} | overrides


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = TEXT_METRICS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: list[dict], schema: StructType = TEXT_METRICS_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
