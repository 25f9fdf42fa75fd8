"""Export scrapes as OTLP/JSON requests, tagged and batched the way a collector sends them."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import SECOND, time_bucket_start
from fleetgauge.functions.columns import map_from_dict
from fleetgauge.operators.joins import lookup_join
from fleetgauge.operators.selection import filter_by_name_pattern
from fleetgauge.schema import INT, OTLP_REQUESTS_SCHEMA, TIMESTAMP, extend_schema
from fleetgauge.session import materialize, small_tasks
from fleetgauge.sources.folders import read_files
from fleetgauge.sources.scrapes import (
    KIND_BY_TYPE,
    explode_samples,
    parse_label_sets,
    scrape_resource,
    with_target_labels,
)
from fleetgauge.vocabulary import FLEET_TAGS, KEEP_PATTERN, LABELS, LOCATION_KEYS

# The input schema of `ingest_otlp`, plus each request's per-collector time bucket and batch number.
EXPORTED_REQUESTS_SCHEMA = extend_schema(
    OTLP_REQUESTS_SCHEMA, slot_start=TIMESTAMP, batch_no=INT
)

MAX_POINTS, MAX_WAIT = 500, 5 * SECOND

_TIME_BUCKET_KEYS = ("collector_id", "slot_start")
_BATCH_KEYS = (*_TIME_BUCKET_KEYS, "batch_no")


def build_otlp_batches(
    scrapes: DataFrame,
    targets: DataFrame,
    collectors: DataFrame,
    table_name: str,
    *,
    keep: str = KEEP_PATTERN,
    tags: Mapping[str, str] = FLEET_TAGS,
    max_points: int = MAX_POINTS,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Convert scrapes to `EXPORTED_REQUESTS_SCHEMA` rows addressed to `table_name`.

    Each collector's points are split into time buckets of `max_wait`, then into batches of at most
    `max_points`. No aggregation group exceeds one request, regardless of a collector's volume.
    """
    label_sets = with_target_labels(parse_label_sets(scrapes), targets)
    samples = explode_samples(_with_attribute_json(label_sets, collectors, tags))
    filtered_df = filter_by_name_pattern(samples, keep).filter(
        F.col("type").isin(*KIND_BY_TYPE)
    )
    bucketed_df = filtered_df.withColumn(
        "slot_start", time_bucket_start("scrape_time", max_wait)
    )
    # Materialize so that scrape bodies are parsed once and batch numbering reads only three columns.
    points = materialize(
        bucketed_df.drop("job", "instance", "scrape_time", "line", "labels")
    )
    return _build_payloads(_with_batch_no(points, max_points)).select(
        F.xxhash64(*_BATCH_KEYS).alias("request_id"),
        "collector_id",
        (F.col("slot_start") + max_wait).alias("received_at"),
        F.lit(table_name).alias("table_name"),
        "payload",
        "slot_start",
        "batch_no",
    )


def write_requests(requests: DataFrame, location: str) -> None:
    """Write requests to a new directory as gzipped JSON Lines."""
    with small_tasks(requests.sparkSession):
        requests.write.json(location, compression="gzip")


def read_exported_requests(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read a directory written by `write_requests`, or a subset of its files."""
    return read_files(spark, location, EXPORTED_REQUESTS_SCHEMA, "json")


def _with_attribute_json(
    label_sets: DataFrame, collectors: DataFrame, tags: Mapping[str, str]
) -> DataFrame:
    """Add each label set's datapoint and resource attributes, serialized as OTLP/JSON."""
    resource = scrape_resource(tags)
    for name, key in LOCATION_KEYS.items():
        resource[key] = F.coalesce(LABELS[name], resource.get(key, F.lit(None)))
    return lookup_join(label_sets, collectors, ["collector_id"]).select(
        *label_sets.columns,
        _attribute_json(F.col("labels")).alias("attributes"),
        _attribute_json(map_from_dict(resource)).alias("resource"),
    )


def _attribute_json(attributes: Column) -> Column:
    def to_key_value(entry: Column) -> Column:
        value = F.struct(entry["value"].alias("stringValue"))
        return F.struct(entry["key"].alias("key"), value.alias("value"))

    non_null = F.map_filter(attributes, lambda _, v: v.isNotNull())
    return F.to_json(F.transform(F.map_entries(non_null), to_key_value))


def _with_batch_no(points: DataFrame, max_points: int) -> DataFrame:
    """Add `batch_no` from each point's row number in its scrape plus the scrape's bucket offset."""
    running_total = F.sum("count").over(
        Window.partitionBy(*_TIME_BUCKET_KEYS).orderBy("scrape_id")
    )
    scrape_counts = points.groupBy(*_TIME_BUCKET_KEYS, "scrape_id").count()
    offsets = scrape_counts.select(
        "scrape_id", (running_total - F.col("count")).alias("points_before")
    )
    row_number = F.row_number().over(Window.partitionBy("scrape_id").orderBy("line_no"))
    # Every point has an offset. The left join only prevents Spark from broadcasting the points.
    numbered_df = points.withColumn("in_scrape", row_number).join(
        offsets, "scrape_id", "left"
    )
    batch_no = F.expr(f"int((points_before + in_scrape - 1) div {max_points}) + 1")
    return numbered_df.withColumn("batch_no", batch_no)


def _build_payloads(points: DataFrame) -> DataFrame:
    """Build one payload per batch, nested by resource, scope and metric, in a single shuffle."""
    point_sql = """concat(
        '{"timeUnixNano":"', coalesce(string(unix_micros(time)), 'null'), '000","asDouble":',
        btrim(to_json(array(value)), '[]'), ',"attributes":', coalesce(attributes, 'null'), '}'
    )"""
    metric_sql = """concat(
        btrim(to_json(struct(name, help AS description)), '}'),
        if(type = 'counter', ',"sum":{"aggregationTemporality":2,"isMonotonic":true,',
            ',"gauge":{'),
        '"dataPoints":[', members, ']}}'
    )"""
    resource_sql = """concat(
        '{"resource":{"attributes":', resource, '},"scopeMetrics":[{"metrics":[', members, ']}]}'
    )"""
    partitioned_df = points.withColumn(
        "place", F.struct("scrape_id", "line_no")
    ).repartition(*_BATCH_KEYS)
    metrics = _concat_in_scrape_order(
        partitioned_df, [*_BATCH_KEYS, "resource", "name", "help", "type"], point_sql
    )
    resources = _concat_in_scrape_order(metrics, [*_BATCH_KEYS, "resource"], metric_sql)
    requests = _concat_in_scrape_order(resources, [*_BATCH_KEYS], resource_sql)
    return requests.selectExpr(
        *_BATCH_KEYS, """'{"resourceMetrics":[' || members || ']}' AS payload"""
    )


def _concat_in_scrape_order(
    df: DataFrame, keys: list[str], member_sql: str
) -> DataFrame:
    """Concatenate `member_sql` per group into a comma-separated `members` column, in scrape order."""
    sorted_members = (
        f"sort_array(collect_list(struct(place, {member_sql} AS json))).json"
    )
    return df.groupBy(*keys).agg(
        F.expr(f"array_join({sorted_members}, ',') AS members"),
        F.min("place").alias("place"),
    )
