"""Command-line interface: run a job, stream or SQL on a catalog, or a query on a dataset."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtrace.plans import (
    compaction,
    features,
    flights,
    governance,
    health,
    ingestion,
    models,
    silver,
    traffic,
    validation,
    workflow,
)
from airtrace.quality.events import Origin
from airtrace.session import build_session
from airtrace.sources.catalog import Catalog
from airtrace.sources.dates import Dates
from airtrace.sources.landing import FORMATS, Landing
from airtrace.sources.tables import TABLES, Table
from airtrace.streaming import layers, products, tracks, zones
from airtrace.streaming.jobs import run_until_caught_up, run_continuously
from airtrace.streaming.safeguards import Safeguards

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = "layers plans streaming quality products airspace tracks ml".split()

# Maps each command to its function and the names of the arguments resolved from the command line.
_JOBS = {
    "workflow": (workflow.run_workflow, "landing", "safeguards", "zones"),
    "refresh": (workflow.refresh_layers, "safeguards", "zones"),
    "ingest": (ingestion.ingest, "snapshots"),
    "audit": (ingestion.audit, "snapshots"),
    "import": (ingestion.import_table, "table", "rows"),
    "merge": (workflow.merge_delivery, "raw"),
    "load-strictly": (validation.load_strictly, "raw"),
    "current-flights": (flights.refresh_current_flights,),
    "current-flights-changes": (flights.current_flights_changes, "since", "until"),
    "enable-change-feed": (silver.enable_change_feed,),
    "silver-changes": (silver.silver_changes, "since", "until"),
    "features": (features.refresh_features, "dates"),
    "aircraft-sketches": (traffic.refresh_aircraft_sketches, "dates"),
    "backfill-silver": (silver.backfill_silver, "dates"),
    "backfill-congestion": (traffic.backfill_congestion, "dates"),
    "count-rules": (governance.log_rule_outcomes,),
    "publish-quality": (governance.publish_quality_results,),
    "check": (health.check_tables, "strict"),
    "compact-raw": (compaction.compact_raw,),
    "train": (models.train_models, "cutoff"),
    "score-features": (models.score_features, "dates"),
    "score-fleet": (models.score_fleet,),
    "score-phases": (models.score_phases, "dates"),
    "forecast": (models.forecast_congestion, "dates"),
}
_STREAMS = {
    "ingest": (layers.ingest_stream, "landing"),
    "bronze": (layers.bronze_stream, "origin", "hourly_counts", "safeguards"),
    "silver": (layers.silver_stream, "origin", "safeguards"),
    "dedup": (layers.dedup_stream,),
    "punctual": (layers.punctual_stream,),
    "last-seen": (products.last_seen_stream,),
    "current-flights": (products.current_flights_stream,),
    "congestion": (products.congestion_stream,),
    "zones": (zones.zone_stream,),
    "anomalies": (products.anomaly_stream,),
    "closed-features": (products.closed_features_stream,),
    "touched-features": (products.touched_features_stream,),
    "legs": (tracks.legs_stream,),
    "signal-loss": (tracks.signal_loss_stream,),
    "crossings": (tracks.crossings_stream,),
    "anomaly-context": (tracks.anomaly_context_stream,),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules, keyed by name."""
    modules = (
        importlib.import_module(f"airtrace.{name}.queries") for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airtrace").setLevel(logging.INFO)
    result = _run(SparkSession.getActiveSession() or build_session(), args)
    if not isinstance(result, DataFrame):
        log.info("Finished %s%s", args.name, "" if result is None else f": {result}")
    elif getattr(args, "output", None):
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.command == "query":
        return args.function(spark, args.data)
    catalog = Catalog(spark, args.catalog, dict(args.mount))
    if args.command == "sql":
        catalog.create_views()
        return spark.sql(args.text)
    kwargs = {name: _resolve_argument(name, catalog, args) for name in args.takes}
    if args.command == "job":
        return args.function(catalog, **kwargs)
    stream = args.function(**kwargs)
    if args.every is None:
        return run_until_caught_up(catalog, stream, batch_files=args.batch_files)
    return run_continuously(catalog, stream, args.every, args.batch_files)


def _resolve_argument(name: str, catalog: Catalog, args: argparse.Namespace) -> object:
    match name:
        case "landing":
            return Landing(args.landing, args.landing_format)
        case "snapshots":
            return Landing(args.landing, args.landing_format).read(catalog.spark)
        case "raw" | "rows":
            return catalog.spark.read.parquet(args.source)
        case "origin":
            return Origin(catalog.root)
        case "safeguards":
            return Safeguards(
                args.drop_repeats, args.max_future, args.lateness, args.refuse_loads
            )
    return getattr(args, name)


def _add_options_for(name: str, parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    match name:
        case "landing" | "snapshots":
            add("--landing", required=True, help="the folder of landed snapshots")
            add("--landing-format", choices=FORMATS, default="parquet")
        case "raw" | "rows":
            add(
                "--source", required=True, help="a Parquet file or folder with the rows"
            )
        case "table":
            add(
                "--table",
                required=True,
                type=_table,
                help="a name such as lookup.airports",
            )
        case "dates":
            add(
                "--dates",
                type=Dates.parse,
                metavar="FIRST..LAST",
                help="only these UTC dates",
            )
        case "cutoff":
            add(
                "--cutoff",
                required=True,
                type=_instant,
                help="the start of the held-out period",
            )
        case "strict":
            add(
                "--strict",
                action="store_true",
                help="end with an error if a check fails",
            )
        case "hourly_counts":
            add(
                "--hourly-counts",
                action="store_true",
                help="keep hourly totals per rule",
            )
        case "safeguards":
            add(
                "--drop-repeats",
                action="store_true",
                help="drop a delivery's identical vectors",
            )
            add(
                "--max-future",
                type=int,
                metavar="SECONDS",
                help="quarantine later positions",
            )
            add(
                "--lateness",
                type=int,
                metavar="SECONDS",
                help="drop rows that lag so much",
            )
            add(
                "--refuse-loads",
                action="store_true",
                help="refuse deliveries with a bad row",
            )
        case "zones":
            add(
                "--zones",
                action="store_true",
                help="keep the tables on airport zones too",
            )
        case "since":
            add(
                "--since",
                required=True,
                type=int,
                help="the last version already known",
            )
            add(
                "--output",
                help="a new folder for the changes; without it, they are shown",
            )
        case "until":
            add(
                "--until",
                type=int,
                help="the last version wanted; without it, the newest",
            )


def _build_parser() -> argparse.ArgumentParser:
    catalog, trigger, data, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    catalog.add_argument(
        "--catalog", required=True, help="the folder that holds the tables"
    )
    catalog.add_argument(
        "--mount",
        type=_mount,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="read a table, such as lookup.airports, from Parquet elsewhere",
    )
    trigger.add_argument(
        "--every", type=int, help="keep running, with so many seconds per batch"
    )
    trigger.add_argument(
        "--batch-files", type=int, help="files per batch, if their order is free"
    )
    data.add_argument(
        "--data", required=True, help="a catalog, or a folder of NAME.parquet tables"
    )
    output.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )

    parser = argparse.ArgumentParser(prog="airtrace", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="command")
    queries = {name: (query,) for name, query in discover_queries().items()}
    for command, help_text, functions, shared_options in (
        ("job", "run a job to its end", _JOBS, [catalog]),
        ("stream", "run one stream", _STREAMS, [catalog, trigger]),
        ("query", "run a query, leaving its input as it is", queries, [data, output]),
    ):
        subparsers = commands.add_parser(command, help=help_text).add_subparsers(
            required=True, dest="name", metavar="NAME"
        )
        for name, (function, *arg_names) in functions.items():
            doc = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name,
                parents=shared_options,
                help=doc.partition("\n")[0],
                description=doc,
            )
            subparser.set_defaults(function=function, takes=arg_names)
            for arg_name in arg_names:
                _add_options_for(arg_name, subparser)

    sql = commands.add_parser(
        "sql", parents=[catalog, output], help="run SQL on a catalog"
    )
    sql.add_argument(
        "text", help="Spark SQL, in which gold.last_seen is called gold_last_seen"
    )
    return parser


def _table(name: str) -> Table:
    if name not in TABLES:
        raise argparse.ArgumentTypeError(f"expected one of {', '.join(TABLES)}")
    return TABLES[name]


def _mount(text: str) -> tuple[Table, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError("expected TABLE=PATH")
    return _table(name), path


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
