"""Parse raw Prometheus scrapes into samples and convert the samples to metrics rows.

A GPU repeats its labels on every gauge line, and labels make up most of the text. Lines are
therefore grouped into one row per scrape and *label set*, so label processing runs once per set.
No step requires a shuffle, so all of them also support streaming.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import exposition
from fleetgauge.functions.attributes import attributes_digest
from fleetgauge.operators.joins import lookup_join
from fleetgauge.operators.tagging import record_id
from fleetgauge.schema import SCRAPES_SCHEMA, VARIANT_METRICS_SCHEMA
from fleetgauge.sources.folders import (
    repartition_by_weight,
    read_files,
    ensure_parallelism,
    stream_files,
)
from fleetgauge.vocabulary import INSTANCE_KEY, SERVICE_NAME_KEY

# Maps each Prometheus type to its payload struct. Histograms and summaries span multiple lines
# in this format and are only supported through OTLP.
KIND_BY_TYPE = {"gauge": "gauge", "untyped": "gauge", "counter": "sum"}

_SAMPLE_FIELDS = ("name", "value", "time", "help", "type")
# Samples hold their labels in memory, so this many bytes of text count as one additional row.
_BYTES_PER_ROW = 500


def read_scrapes(
    spark: SparkSession,
    location: str,
    *,
    streaming: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Read raw scrapes, one row per poll of a target, from Parquet or JSON Lines."""
    return (stream_files if streaming else read_files)(
        spark, location, SCRAPES_SCHEMA, file_format
    )


def parse_exposition(scrapes: DataFrame) -> DataFrame:
    """Parse scrapes into one row per sample line. See `explode_samples` for the columns."""
    return explode_samples(parse_label_sets(scrapes))


def parse_label_sets(scrapes: DataFrame, *, portioned: bool = False) -> DataFrame:
    """Return one row per scrape and label set, replacing `body` with `labels` and `samples`.

    `labels` is null if the set is malformed. Use `portioned` for batches whose samples will be
    sorted: it counts lines and bytes first, then repartitions so that each task fits in memory.
    """
    scrape_columns = [column for column in scrapes.columns if column != "body"]
    sorted_lines_sql = f"""sort_array(transform(
        filter(
            transform(lines, (line, i) -> struct(i + 1 AS line_no, line AS line)),
            l -> l.line != '' AND NOT startswith(l.line, '#')
        ),
        l -> struct(
            {exposition.label_text_sql("l.line")} AS label_text,
            l.line_no AS line_no,
            l.line AS line,
            {exposition.sample_fields_sql("l.line")} AS fields
        )
    ))"""
    group_starts_sql = """filter(
        transform(sorted, (l, i) -> i),
        i -> sorted[i].label_text IS DISTINCT FROM get(sorted, i - 1).label_text
    )"""
    sample_sql = f"""struct(
        l.line_no AS line_no,
        l.line AS line,
        l.fields[0] AS name,
        double(l.fields[1]) AS value,
        CASE size(l.fields)
            WHEN 2 THEN scrape_time WHEN 3 THEN timestamp_millis(bigint(l.fields[2]))
        END AS time,
        {exposition.lookup_declaration_sql("helps", "l.fields[0]")} AS help,
        {exposition.sample_type_sql("types", "l.fields[0]")} AS type
    )"""
    group_indexes_sql = (
        "sequence(start, coalesce(get(starts, n + 1), size(sorted)) - 1)"
    )
    label_sets_sql = f"""transform(starts, (start, n) -> struct(
        {exposition.parse_labels_sql("sorted[start].label_text")} AS labels,
        transform(transform({group_indexes_sql}, i -> sorted[i]), l -> {sample_sql}) AS samples
    ))"""
    if portioned:
        line_count = F.expr(
            r"octet_length(body) - octet_length(replace(body, '\n')) + 1"
        )
        weight = line_count + F.expr(f"octet_length(body) div {_BYTES_PER_ROW}")
        repartitioned = repartition_by_weight(
            scrapes, "scrape_time", "scrape_id", weight
        )
    else:
        repartitioned = ensure_parallelism(scrapes, scrape_columns)
    return (
        repartitioned.selectExpr(
            *scrape_columns, f"{exposition.split_lines_sql('body')} AS lines"
        )
        .selectExpr(
            *scrape_columns,
            f"{sorted_lines_sql} AS sorted",
            f"{exposition.comments_sql('lines')} AS comments",
        )
        .selectExpr(
            "*",
            f"{group_starts_sql} AS starts",
            f"{exposition.declarations_sql('comments', 'HELP')} AS helps",
            f"{exposition.declarations_sql('comments', 'TYPE')} AS types",
        )
        .selectExpr(*scrape_columns, f"inline({label_sets_sql})")
    )


def explode_samples(label_sets: DataFrame) -> DataFrame:
    """Explode label sets into one row per sample line.

    Adds `line_no`, `line`, `name`, `value`, `time`, `help` and `type`. For malformed lines, only
    the first two are populated and `labels` is null, so a null `name` identifies them.
    """
    passthrough_columns = [
        column for column in label_sets.columns if column not in ("labels", "samples")
    ]
    return label_sets.selectExpr(
        *passthrough_columns, "labels", "inline(samples)"
    ).selectExpr(
        *passthrough_columns,
        "line_no",
        "line",
        "if(name IS NULL, NULL, labels) AS labels",
        *(f"if(labels IS NULL, NULL, {field}) AS {field}" for field in _SAMPLE_FIELDS),
    )


def has_sample(body: str, name_prefix: str) -> Column:
    """Check whether `body` has a well-formed sample with `name_prefix`, stopping at the first."""
    return F.expr(f"""exists({exposition.split_lines_sql(body)}, line ->
        startswith(line, '{name_prefix}')
        AND {exposition.sample_fields_sql("line")} IS NOT NULL
        AND {exposition.parse_labels_sql(exposition.label_text_sql("line"))} IS NOT NULL
    ) IS TRUE""")


def with_target_labels(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge target labels into the `labels` of label sets or samples, joining on job and instance.

    On a key conflict, the target label takes precedence and the scraped label is kept as
    `exported_<key>`.
    """
    target_labels = targets.dropDuplicates(["job", "instance"]).selectExpr(
        "job",
        "instance",
        "map_filter(labels, (key, text) -> text IS NOT NULL) AS added",
    )
    joined = lookup_join(rows, target_labels, ["job", "instance"])
    merged_labels = F.expr(exposition.merge_labels_sql("labels", "added"))
    return joined.withColumn("labels", merged_labels).selectExpr(*rows.columns)


def scrape_resource(tags: Mapping[str, str]) -> dict[str, Column]:
    """Build a scrape's resource attributes from its job and instance, plus overriding `tags`."""
    base_attributes = {SERVICE_NAME_KEY: F.col("job"), INSTANCE_KEY: F.col("instance")}
    return base_attributes | {key: F.lit(value) for key, value in tags.items()}


def samples_to_metrics(label_sets: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Convert each sample line to an unvalidated metrics row, with labels as point attributes.

    The scrape columns, `line_no` and `line` are retained alongside the metrics table columns.
    `reject_reason` is set for lines that are malformed or have an unsupported type.
    """
    passthrough_columns = [
        column for column in label_sets.columns if column not in ("labels", "samples")
    ]
    resource = scrape_resource(tags)
    tagged = label_sets.withColumns(
        {
            "attributes": F.to_variant_object("labels"),
            "tags": F.to_variant_object(
                F.struct(*(v.alias(key) for key, v in resource.items()))
            ),
            "service_name": resource[SERVICE_NAME_KEY],
        }
    ).withColumn("digest", attributes_digest("tags", "attributes"))

    when_clauses = " ".join(
        f"WHEN '{prometheus_type}' THEN '{metric_type}'"
        for prometheus_type, metric_type in KIND_BY_TYPE.items()
    )
    metric_type_sql = f"CASE type {when_clauses} END"
    point_fields_sql = "value, array(), attributes, 0"
    column_exprs = {
        "time": "time",
        "date": "time",
        "service_name": "service_name",
        "time_unix_nano": "try_multiply(unix_micros(time), 1000)",
        "name": "name",
        "description": "help",
        "metric_type": metric_type_sql,
        "gauge": f"if({metric_type_sql} = 'gauge', struct({point_fields_sql}), NULL)",
        "sum": f"if({metric_type_sql} = 'sum', struct({point_fields_sql}, 'CUMULATIVE', true), NULL)",
        "metadata": "parse_json('{}')",
        "resource": "struct(tags, 0)",
    }
    rows = explode_samples(tagged).selectExpr(
        *passthrough_columns,
        "line_no",
        "line",
        "digest",
        *(
            f"cast({column_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in VARIANT_METRICS_SCHEMA
        ),
        f"""CASE WHEN name IS NULL THEN 'malformed' WHEN {metric_type_sql} IS NULL THEN 'unsupported_type'
            END AS reject_reason""",
    )
    # Use a decimal because epoch nanoseconds overflow 64 bits for samples dated after 2262.
    nanos_sql = "cast(unix_micros(time) AS decimal(20)) * 1000"
    return rows.withColumn("record_id", record_id("digest", nanos_sql)).drop("digest")
