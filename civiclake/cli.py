"""Build, update, validate and query a lakehouse of service requests."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.bronze import audits
from civiclake.bronze.ingest import PAGE_SIZE, ingest_feed
from civiclake.bronze.table import BronzeTable
from civiclake.catalog import discover_queries
from civiclake.checks import ValidationError, build_check_report, require_passed
from civiclake.dashboard.filters import FilterSet, FilterSets
from civiclake.dashboard.refresh import refresh_dashboard
from civiclake.gold import serving
from civiclake.gold.build import build_gold
from civiclake.gold.incremental import refresh_daily_trends
from civiclake.gold.validation import validate_gold
from civiclake.plans.refresh import LAYERS, FullRefresh
from civiclake.session import get_session
from civiclake.silver.build import (
    backfill_days,
    build_silver,
    build_silver_from_page_files,
)
from civiclake.silver.merge import merge_refetches
from civiclake.silver.validation import validate_silver
from civiclake.sources.database import Database
from civiclake.sources.feeds import Feed, TableFeed
from civiclake.sources.http_feed import FeedError, HttpFeed
from civiclake.sources.manifests import Manifest
from civiclake.sources.page_files import PageFolder

Command = Callable[[SparkSession, Namespace], DataFrame | Manifest]

MAX_DISPLAY_ROWS = 50

_AUDITS = {
    "profile": audits.page_profile,
    "overlaps": audits.page_overlaps,
    "drift": audits.field_drift,
}
_ARGUMENTS = {
    "feed": {"help": "address of the feed, or path of a Parquet export of it"},
    "raw": {"help": "Bronze folder, or path of a Parquet table of raw records"},
    "refetches": {"help": "path of a Parquet table of refetched records"},
    "pages_dir": {
        "help": "folder of bronze_page_*.json files, or of run_id=<id> folders of them"
    },
    "report": {"choices": list(_AUDITS)},
    "layer": {"choices": LAYERS[:3]},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the city's clock time; default: now",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "earliest creation",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE},
    "--resume": {"action": "store_true", "help": "continue an interrupted ingest"},
    "--dataset": {"help": "the feed's title, for the manifest"},
    "--dataset-id": {"help": "the feed's code, for the manifest"},
    "--through": {
        "choices": LAYERS,
        "default": LAYERS[-1],
        "help": "stop after this layer",
    },
    "--jdbc-url": {"help": "also load the Gold tables into this database"},
    "--district": {"type": int, "action": "append"},
    "--complaint-type": {"action": "append"},
    "--date-from": {"type": date.fromisoformat},
    "--date-to": {"type": date.fromisoformat},
    "--parameters": {
        "type": json.loads,
        "help": "JSON object of values for :name markers",
    },
    "--output": {
        "help": "write all rows as Parquet to this new folder, instead of showing some"
    },
}

_commands: dict[Command, tuple[str, ...]] = {}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    # A refresh resolves its own as-of time, reusing that of the interrupted run when resuming.
    if options.command is not refresh:
        options.as_of = options.as_of or datetime.now()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    try:
        result = options.command(spark or _start_spark(options), options)
    except (ValidationError, FeedError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2))
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _start_spark(options: Namespace) -> SparkSession:
    settings = dict(setting.split("=", 1) for setting in options.conf)
    return get_session(options.master, {"spark.log.level": "ERROR", **settings})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="civiclake", description=__doc__)
    parser.add_argument("--master", help="where Spark runs, such as local[8]")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as key=value"
    )
    parser.set_defaults(as_of=None, output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _commands.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _commands[command] = arguments
        return command

    return register


@_register_command(
    "feed",
    "output_dir",
    "--cutoff",
    "--as-of",
    "--page-size",
    "--through",
    "--jdbc-url",
)
def refresh(spark: SparkSession, options: Namespace) -> Manifest:
    """Rebuild every layer from the feed, or resume an interrupted refresh with the same options."""
    database = Database(spark, options.jdbc_url) if options.jdbc_url else None
    settings = options.output_dir, options.cutoff, options.as_of, options.page_size
    job = FullRefresh(spark, _create_feed(spark, options.feed), *settings, database)
    return {"layers_built": job.run(options.through)}


@_register_command(
    "feed",
    "bronze_dir",
    "--cutoff",
    "--page-size",
    "--resume",
    "--dataset",
    "--dataset-id",
)
def ingest(spark: SparkSession, options: Namespace) -> Manifest:
    """Ingest the feed's records into Bronze."""
    settings = options.bronze_dir, options.cutoff, options.page_size, options.resume
    dataset_metadata = options.dataset, options.dataset_id
    return ingest_feed(
        spark, _create_feed(spark, options.feed), *settings, *dataset_metadata
    )


@_register_command("report", "bronze_dir", "--output")
def audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Audit Bronze pages or whole-page files for record counts, duplicate keys or schema drift."""
    bronze = BronzeTable(spark, options.bronze_dir)
    if bronze.is_complete():
        return _AUDITS[options.report](bronze.as_page_files())
    return _AUDITS[options.report](PageFolder(spark, bronze.folder).read())


@_register_command("raw", "silver_dir", "--as-of")
def silver(spark: SparkSession, options: Namespace) -> Manifest:
    """Build the Silver table from raw records."""
    return build_silver(
        _read_raw_records(spark, options.raw), options.silver_dir, options.as_of
    )


@_register_command("pages_dir", "silver_dir", "--as-of")
def silver_from_pages(spark: SparkSession, options: Namespace) -> Manifest:
    """Build the Silver table from whole-page JSON files."""
    return build_silver_from_page_files(
        spark, options.pages_dir, options.silver_dir, options.as_of
    )


@_register_command("refetches", "silver_dir", "--as-of")
def merge(spark: SparkSession, options: Namespace) -> Manifest:
    """Merge refetched records into the Silver table."""
    refetches = spark.read.parquet(options.refetches)
    result = merge_refetches(refetches, options.silver_dir, options.as_of)
    return {"days_rewritten": len(result.days)}


@_register_command("raw", "silver_dir", "first_day", "last_day", "--as-of")
def backfill(spark: SparkSession, options: Namespace) -> Manifest:
    """Rebuild the Silver partitions for a range of creation dates."""
    raw = _read_raw_records(spark, options.raw)
    date_range = (options.first_day, options.last_day)
    return backfill_days(raw, options.silver_dir, *date_range, options.as_of)


@_register_command("silver_dir", "gold_dir", "--as-of")
def gold(spark: SparkSession, options: Namespace) -> Manifest:
    """Build all Gold tables from the Silver table."""
    return build_gold(spark, options.silver_dir, options.gold_dir, options.as_of)


@_register_command("silver_dir", "gold_dir")
def trends(spark: SparkSession, options: Namespace) -> Manifest:
    """Update the stored daily trends for the days that changed in Silver."""
    days = refresh_daily_trends(spark, options.silver_dir, options.gold_dir)
    return {"days_recomputed": len(days)}


@_register_command("gold_dir", "jdbc_url")
def load(spark: SparkSession, options: Namespace) -> Manifest:
    """Load the Gold tables into a SQL database."""
    return serving.load_database(options.gold_dir, Database(spark, options.jdbc_url))


@_register_command("layer", "folder")
def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate a stored layer against its manifest. Exits with status 1 if a check fails."""
    validators = {
        "bronze": lambda: BronzeTable(spark, options.folder).validate(),
        "silver": lambda: validate_silver(spark, options.folder),
        "gold": lambda: validate_gold(spark, options.folder),
    }
    checks = validators[options.layer]()
    require_passed(options.folder, checks)
    return build_check_report(spark, checks)


@_register_command(
    "gold_dir", "--district", "--complaint-type", "--date-from", "--date-to", "--output"
)
def dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute all dashboard panels for one filter set."""
    filter_set = FilterSet(
        options.district, options.complaint_type, options.date_from, options.date_to
    )
    panel_rows = refresh_dashboard(
        spark, options.gold_dir, FilterSets.of(spark, filter_set)
    )
    return panel_rows.orderBy("panel", "position")


@_register_command("gold_dir", "statement", "--parameters", "--output")
def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over the Gold tables."""
    return serving.query_gold(
        spark, options.gold_dir, options.statement, options.parameters
    )


@_register_command("name", "data_dir", "--output")
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query against a data directory."""
    return discover_queries()[options.name](spark, options.data_dir)


def _create_feed(spark: SparkSession, source: str) -> Feed:
    if source.startswith(("http://", "https://")):
        return HttpFeed(source)
    return TableFeed(spark.read.parquet(source), source)


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    bronze = BronzeTable(spark, path)
    return bronze.read() if bronze.is_complete() else spark.read.parquet(path)
