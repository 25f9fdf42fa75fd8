"""Command-line interface for ingesting telemetry, maintaining tables and running queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from fleetgauge.jobs import export, ingest, report, upkeep
from fleetgauge.operators.feeds import dedupe_metrics
from fleetgauge.operators.selection import mark_dates_trusted
from fleetgauge.operators.tagging import with_typed_attributes
from fleetgauge.plans.listing import named_queries
from fleetgauge.schema import (
    COLLECTORS_SCHEMA,
    SCRAPE_TARGETS_SCHEMA,
    VARIANT_METRICS_SCHEMA,
)
from fleetgauge.session import create_session
from fleetgauge.sources.folders import read_files
from fleetgauge.sources.metrics_table import MetricsTable
from fleetgauge.sources.otlp import read_requests
from fleetgauge.sources.quarantine import Quarantine
from fleetgauge.sources.scrapes import read_scrapes
from fleetgauge.sources.versioned_table import VersionedTable
from fleetgauge.streaming.ingest import (
    start_otlp_ingest,
    start_otlp_routing,
    start_scrape_ingest,
)
from fleetgauge.streaming.views import VIEWS
from fleetgauge.streaming.windows import LiveTable
from fleetgauge.vocabulary import FLEET_TAGS, KEEP_PATTERN

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
    else:
        args.run(create_session(), args)


def _provision(spark: SparkSession, args: Arguments) -> None:
    """Create a metrics table in the catalog."""
    print(
        MetricsTable.provision(spark, args.namespace, args.prefix, args.location).name
    )


def _ingest_scrapes(spark: SparkSession, args: Arguments) -> None:
    """Ingest scrapes into a metrics table."""
    streaming = args.checkpoint is not None
    scrapes = read_scrapes(
        spark, args.source, streaming=streaming, file_format=args.format
    )
    targets = read_files(spark, args.targets, SCRAPE_TARGETS_SCHEMA, args.format)
    job_args = (
        scrapes,
        targets,
        _resolve_target_table(spark, args.table),
        Quarantine(spark, args.quarantine),
    )
    options = _scrape_options(args)
    if streaming:
        stream = start_scrape_ingest(
            *job_args, args.checkpoint, every=args.every, **options
        )
        stream.awaitTermination()
    else:
        ingest.ingest_scrapes(*job_args, **options)


def _ingest_otlp(spark: SparkSession, args: Arguments) -> None:
    """Ingest OTLP/JSON requests into a metrics table."""
    streaming = args.checkpoint is not None
    requests = read_requests(
        spark, args.source, streaming=streaming, file_format=args.format
    )
    job_args = (
        requests,
        _resolve_target_table(spark, args.table),
        Quarantine(spark, args.quarantine),
    )
    options = {"keep": args.keep, "tags": dict(args.tag)}
    if streaming:
        start_otlp_ingest(
            *job_args, args.checkpoint, every=args.every, **options
        ).awaitTermination()
    else:
        ingest.ingest_otlp(*job_args, **options)


def _route_otlp(spark: SparkSession, args: Arguments) -> None:
    """Route each OTLP/JSON request to its target table and quarantine unroutable requests."""
    streaming = args.checkpoint is not None
    requests = read_requests(
        spark, args.source, streaming=streaming, file_format=args.format
    )
    job_args = (
        requests,
        _resolve_routes(spark, args),
        Quarantine(spark, args.quarantine),
    )
    if streaming:
        start_otlp_routing(
            *job_args, args.checkpoint, every=args.every
        ).awaitTermination()
    else:
        ingest.route_otlp(*job_args)


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay quarantined requests whose target table now exists."""
    quarantine = Quarantine(spark, args.quarantine)
    ingest.replay_quarantine(
        quarantine, _resolve_routes(spark, args), dict(args.correct)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact and cluster a date range of a metrics table while ingestion continues."""
    upkeep.compact_metrics(_open_table(spark, args.table), args.first, args.last)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Move data older than a cutoff date from a metrics table to an archive."""
    table = _open_table(spark, args.table)
    archive = MetricsTable.create(spark, args.archive, table.schema)
    upkeep.expire_metrics(table, archive, args.cutoff)


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of a metrics table clustered by time and service."""
    source = _open_table(spark, args.table)
    metrics = dedupe_metrics(source.read()) if args.dedupe else source.read()
    upkeep.cluster_metrics(
        metrics, MetricsTable.create(spark, args.output, source.schema)
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export scrapes as batched OTLP/JSON requests."""
    scrapes = read_scrapes(spark, args.source, file_format=args.format)
    targets = read_files(spark, args.targets, SCRAPE_TARGETS_SCHEMA, args.format)
    collectors = read_files(spark, args.collectors, COLLECTORS_SCHEMA, args.format)
    options = _scrape_options(args) | {
        "max_points": args.max_points,
        "max_wait": args.max_wait,
    }
    requests = export.build_otlp_batches(
        scrapes, targets, collectors, args.table_name, **options
    )
    export.write_requests(requests, args.output)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a metrics table with missing records from a late-arriving feed."""
    table = _open_table(spark, args.table)
    feed = _open_table(spark, args.feed).read()
    feed = (
        with_typed_attributes(feed) if table.schema == VARIANT_METRICS_SCHEMA else feed
    )
    inserted = upkeep.merge_late_feed(
        table, feed, VersionedTable(spark, args.unmatched)
    )
    print(f"Added {inserted.count()} records")


def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish the results of the nine fleet report queries."""
    metrics = _open_table(spark, args.table).read()
    metrics = mark_dates_trusted(metrics) if args.validated else metrics
    report.publish_fleet_report(metrics, args.output, args.now).show(truncate=False)


def _live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live view of a metrics table up to date."""
    table = LiveTable(spark, args.output, VIEWS[args.view]())
    table.start(_open_table(spark, args.table).stream(), args.every).awaitTermination()


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print a published report or the result of a live view."""
    VersionedTable(spark, args.folder).read().show(args.rows, truncate=False)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a dataset directory."""
    query = named_queries()[args.name]
    if args.now and "now" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} has no lookback, so --now does not apply to it")
    result = query(spark, args.data_dir, **({"now": args.now} if args.now else {}))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _scrape_options(args: Arguments) -> dict:
    return {"keep": args.keep or KEEP_PATTERN, "tags": FLEET_TAGS | dict(args.tag)}


def _resolve_routes(spark: SparkSession, args: Arguments) -> dict[str, MetricsTable]:
    return {name: _resolve_target_table(spark, table) for name, table in args.route}


def _open_table(spark: SparkSession, name_or_path: str) -> MetricsTable:
    return (
        MetricsTable.at(spark, name_or_path)
        if "/" in name_or_path
        else MetricsTable.named(spark, name_or_path)
    )


def _resolve_target_table(spark: SparkSession, name_or_path: str) -> MetricsTable:
    return (
        MetricsTable.create(spark, name_or_path)
        if "/" in name_or_path
        else MetricsTable.named(spark, name_or_path)
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_spec = {"type": _parse_key_value, "action": "append", "default": []}
    argument_specs = {
        **dict.fromkeys(["first", "last", "cutoff"], {"type": date.fromisoformat}),
        "--now": {
            "type": datetime.fromisoformat,
            "help": "the instant to answer for, in ISO form",
        },
        "--every": {
            "type": _parse_seconds,
            "metavar": "SECONDS",
            "help": "keep the stream running at this interval; by default it stops when caught up",
        },
        "--checkpoint": {
            "help": "run as a stream that remembers its progress in this folder"
        },
        "--format": {"choices": ["parquet", "json"], "default": "parquet"},
        "--keep": {
            "help": f"pattern for the metric names to keep; for scrapes {KEEP_PATTERN}"
        },
        "--tag": key_value_spec | {"metavar": "KEY=VALUE"},
        "--route": key_value_spec
        | {"metavar": "NAME=TABLE", "help": "a table and what senders call it"},
        "--correct": key_value_spec
        | {"metavar": "SENT=MEANT", "help": "a misspelt table name"},
        "--max-points": {
            "type": int,
            "default": export.MAX_POINTS,
            "help": "per request",
        },
        "--max-wait": {
            "type": _parse_seconds,
            "default": export.MAX_WAIT,
            "metavar": "SECONDS",
        },
        "--location": {"help": "where a new namespace keeps its tables"},
        "--validated": {
            "action": "store_true",
            "help": "skip by date in a table from elsewhere",
        },
        "--dedupe": {"action": "store_true", "help": "keep one row per record id"},
        "--output": {"help": "write the result to this new Parquet folder"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
        "table": {"help": "a folder (anything with a slash) or a catalog table"},
        "view": {"choices": list(VIEWS)},
        "name": {
            "choices": list(named_queries()),
            "metavar": "name",
            "help": "see `list`",
        },
    }

    def add_command(
        handler: Callable[[SparkSession, Arguments], None], usage: str
    ) -> None:
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs.get(argument, {}))

    ingest_args = "table quarantine --format --keep --tag --checkpoint --every"
    export_args = "--format --keep --tag --max-points --max-wait"
    add_command(_provision, "provision namespace prefix --location")
    add_command(_ingest_scrapes, f"ingest-scrapes source targets {ingest_args}")
    add_command(_ingest_otlp, f"ingest-otlp source {ingest_args}")
    add_command(
        _route_otlp,
        "route-otlp source quarantine --route --format --checkpoint --every",
    )
    add_command(_replay, "replay quarantine --route --correct")
    add_command(
        _export, f"export source targets collectors table_name output {export_args}"
    )
    add_command(_compact, "compact table first last")
    add_command(_expire, "expire table archive cutoff")
    add_command(_cluster, "cluster table output --dedupe")
    add_command(_backfill, "backfill table feed unmatched")
    add_command(_report, "report table output --now --validated")
    add_command(_live, "live view table output --every")
    add_command(_show, "show folder --rows")
    add_command(_query, "query name data_dir --now --output --rows")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
