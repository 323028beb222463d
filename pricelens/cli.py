"""Run the jobs and named queries from the command line."""

import argparse
import datetime
import getpass
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.money import DEAL_THRESHOLD
from pricelens.jobs import loading, maintenance, reporting, syncing, upserts
from pricelens.operators import history
from pricelens.operators.ingest import DEFAULT_CONTEXT
from pricelens.operators.stock_requests import RequestOptions
from pricelens.plans.registry import get_named_queries
from pricelens.session import build_session
from pricelens.sources.archive import Archive
from pricelens.sources.database import Database
from pricelens.sources.scratch import scratch_scope
from pricelens.sources.store import Store
from pricelens.sources.table_folder import TableFolder
from pricelens.sources.tables import read_table, write_table
from pricelens.streaming import feed, listings, pages

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_STREAMING_QUERIES = {
    "current-deals": listings.CurrentDeals,
    "price-changes": listings.PriceChanges,
    "sale-share": listings.SaleShare,
    "restock-alerts": feed.RestockAlerts,
    "feed-outages": feed.FeedOutages,
    "deal-confirmations": feed.DealConfirmations,
}

# Options without a default are required.
_OPTIONS = {
    "--store": {"help": "folder of the store"},
    "--second": {"help": "folder of the store to merge in"},
    "--target": {"help": "new folder for the corrected copy of the store"},
    "--output": {"help": "new folder for the results"},
    "--location": {
        "help": "folder in which the job keeps its tables between executions"
    },
    "--data": {"help": "folder of tables, each as NAME.parquet"},
    "--pages": {"help": "Parquet table of stored listing pages"},
    "--cards": {"help": "Parquet table of card texts"},
    "--listings": {"help": "Parquet table of typed listings"},
    "--responses": {"help": "Parquet table of stock service responses"},
    "--items": {"help": "Parquet table of the retailer's item IDs per product"},
    "--shop-domain": {"help": "the shop that the stock service is asked about"},
    "--default-location": {
        "type": int,
        "help": "where to ask for an item never requested",
    },
    "--request-size": {
        "type": int,
        "default": RequestOptions.size,
        "help": "items per request",
    },
    "--user": {"default": None, "help": "who loads; by default the user logged in"},
    "--context": {
        "default": DEFAULT_CONTEXT,
        "help": "a label for the run, such as cron",
    },
    "--run-id": {
        "type": int,
        "default": None,
        "help": "resume this run and start no new one",
    },
    "--only-run": {
        "type": int,
        "default": None,
        "help": "append this run to existing tables",
    },
    "--clock": {
        "type": datetime.datetime.fromisoformat,
        "default": None,
        "help": "the time shown in the digest; by default now",
    },
    "--dev": {
        "action": "store_true",
        "default": False,
        "help": "mark subjects with (DEV)",
    },
    "--min-discount": {
        "type": float,
        "default": DEAL_THRESHOLD,
        "help": "percent a deal must exceed",
    },
    "--last-runs": {
        "type": int,
        "default": 2,
        "help": "runs to look for changes in; 0 for all",
    },
    "--lines-per-message": {
        "type": int,
        "default": None,
        "help": "split longer messages",
    },
    "--as-of": {
        "type": datetime.date.fromisoformat,
        "help": "the day on which the charts end",
    },
    "--product-ids": {
        "type": int,
        "nargs": "+",
        "default": None,
        "help": "by default all",
    },
    "--runs": {"type": int, "nargs": "+", "help": "IDs of the runs to undo"},
    "--archive": {"help": "folder of archived history rows; made if it is missing"},
    "--retention-days": {
        "type": int,
        "help": "days for which the store still tells all prices",
    },
    "--url": {"help": "JDBC address of the database, or a folder of Parquet tables"},
    "--settings": {
        "type": Path,
        "default": None,
        "help": "JSON file with the database's properties, names and other settings",
    },
    "--job": {"choices": _STREAMING_QUERIES},
    "--inbox": {
        "help": "folder with one subfolder of arriving Parquet files per input table"
    },
    "--interval": {
        "default": None,
        "help": "such as '1 minute'; without it, catch up and stop",
    },
    "--name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "see the list command",
    },
}
_RUN_OPTIONS = ("--user", "--context")
_MESSAGE_OPTIONS = (
    "--clock",
    "--dev",
    "--min-discount",
    "--last-runs",
    "--lines-per-message",
)
_REQUEST_OPTIONS = ("--shop-domain", "--default-location", "--request-size")
_STREAM_OPTIONS = ("--inbox", "--location", "--interval")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


@_register_command(
    "--pages", "--store", "--output", *_RUN_OPTIONS, "--run-id", *_MESSAGE_OPTIONS
)
def scrape_to_digest(spark: SparkSession, args: Arguments) -> None:
    """Load stored pages as one run, then write the digest and the watchlist alert."""
    pages_df = _read_input(spark, args.pages, "listing_pages")
    store = Store(spark, args.store)
    reporting.scrape_to_digest(
        pages_df, store, args.output, _run(args), *_get_message_settings(args)
    )


@_register_command("--store", "--output", *_MESSAGE_OPTIONS)
def digest(spark: SparkSession, args: Arguments) -> None:
    """Write the digest and the watchlist alert from the store's current state."""
    reporting.publish_messages(
        Store.open(spark, args.store), args.output, *_get_message_settings(args)
    )


@_register_command("--store", "--output")
def sale_trend(spark: SparkSession, args: Arguments) -> None:
    """Write the daily share of products on sale."""
    reporting.publish_sale_trend(Store.open(spark, args.store), args.output)


@_register_command(
    "--store", "--items", "--responses", "--output", "--min-discount", *_REQUEST_OPTIONS
)
def plan_requests(spark: SparkSession, args: Arguments) -> None:
    """Write stock service requests for all watchlist matches and deals."""
    reporting.plan_stock_requests(
        Store.open(spark, args.store),
        _read_input(spark, args.items, "product_items"),
        _read_input(spark, args.responses, "feed_responses"),
        args.output,
        RequestOptions(args.shop_domain, args.default_location, args.request_size),
        args.min_discount,
    )


@_register_command("--responses", "--output")
def stock_check(spark: SparkSession, args: Arguments) -> None:
    """Write the requested products that are in stock, and any failed responses."""
    reporting.check_stock(
        _read_input(spark, args.responses, "feed_responses"), args.output
    )


@_register_command("--store", "--output", "--as-of", "--product-ids")
def price_series(spark: SparkSession, args: Arguments) -> None:
    """Write the time series for the price charts."""
    history_df = Store.open(spark, args.store).read("price_history")
    write_table(
        history.price_series(history_df, args.as_of, args.product_ids),
        f"{args.output}/price_series",
    )


@_register_command("--pages", "--store", *_RUN_OPTIONS, "--run-id")
def load_pages(spark: SparkSession, args: Arguments) -> None:
    """Load stored pages as one run."""
    loading.load_pages(
        Store(spark, args.store),
        _read_input(spark, args.pages, "listing_pages"),
        _run(args),
    )


@_register_command("--listings", "--store", *_RUN_OPTIONS, "--run-id")
def load_listings(spark: SparkSession, args: Arguments) -> None:
    """Load typed listings as one run."""
    listings_df = _read_input(spark, args.listings, "listings")
    loading.load_listings(Store(spark, args.store), listings_df, _run(args))


@_register_command("--cards", "--store", *_RUN_OPTIONS)
def bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Build a new store from archived product cards."""
    loading.bootstrap_store(
        Store(spark, args.store), _read_input(spark, args.cards, "cards"), _run(args)
    )


@_register_command("--data", "--store")
def import_tables(spark: SparkSession, args: Arguments) -> None:
    """Build a new store from Parquet exports of its four tables."""
    loading.import_store(Store.open(spark, args.data), Store(spark, args.store))


@_register_command("--url", "--settings", "--store")
def import_database(spark: SparkSession, args: Arguments) -> None:
    """Build a new store from a relational database."""
    syncing.import_database(_create_database(spark, args), Store(spark, args.store))


@_register_command("--url", "--settings", "--store", "--listings", *_RUN_OPTIONS)
def adopt_database(spark: SparkSession, args: Arguments) -> None:
    """Build a new store from a database, load listings, and append that run to the database."""
    listings_df = _read_input(spark, args.listings, "listings")
    syncing.adopt_database(
        _create_database(spark, args), Store(spark, args.store), listings_df, _run(args)
    )


@_register_command("--store", "--url", "--settings", "--only-run")
def export_database(spark: SparkSession, args: Arguments) -> None:
    """Export the store, or one of its runs, to a relational database."""
    store = Store.open(spark, args.store)
    database = _create_database(spark, args)
    if args.only_run is None:
        syncing.export_store(store, database)
    else:
        syncing.export_run(store, database, args.only_run)


@_register_command("--store", "--output")
def audit(spark: SparkSession, args: Arguments) -> None:
    """Write the rows that fail the store's integrity checks, and show violation counts."""
    reporting.audit_store(Store.open(spark, args.store), args.output).show()


@_register_command("--store", "--target")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the store, dropping redundant history rows."""
    maintenance.compact_history(
        Store.open(spark, args.store), Store(spark, args.target)
    )


@_register_command("--store", "--target")
def merge_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Copy the store, deduplicating products by name."""
    maintenance.merge_duplicate_products(
        Store.open(spark, args.store), Store(spark, args.target)
    )


@_register_command("--store", "--target", "--listings", *_RUN_OPTIONS)
def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Copy the store, merging late-arriving listings into its history."""
    source = Store.open(spark, args.store)
    target = Store(spark, args.target)
    maintenance.merge_late_listings(
        source, target, _read_input(spark, args.listings, "listings"), _run(args)
    )


@_register_command("--store", "--second", "--target")
def merge_stores(spark: SparkSession, args: Arguments) -> None:
    """Merge the runs, products and prices of two stores into a new store."""
    first = Store.open(spark, args.store)
    second = Store.open(spark, args.second)
    maintenance.merge_stores(first, second, Store(spark, args.target))


@_register_command("--store", "--target", "--runs")
def retract(spark: SparkSession, args: Arguments) -> None:
    """Copy the store, rolling back the given runs."""
    source = Store.open(spark, args.store)
    target = Store(spark, args.target)
    maintenance.retract_runs(source, target, F.col("run_id").isin(args.runs))


@_register_command("--store", "--target", "--archive", "--retention-days")
def archive(spark: SparkSession, args: Arguments) -> None:
    """Copy the store without its expired history rows, and append those to an archive."""
    source = Store.open(spark, args.store)
    target = Store(spark, args.target)
    maintenance.archive_history(
        source, target, Archive(spark, args.archive), args.retention_days
    )


@_register_command("--store", "--listings", "--location")
def update_prices(spark: SparkSession, args: Arguments) -> None:
    """Upsert listings into the current prices table."""
    listings_df = _read_input(spark, args.listings, "listings")
    upserts.upsert_current_prices(
        Store.open(spark, args.store), listings_df, args.location
    )


@_register_command("--responses", "--location")
def update_stock(spark: SparkSession, args: Arguments) -> None:
    """Upsert responses into the stock levels table."""
    upserts.upsert_stock_levels(
        _read_input(spark, args.responses, "feed_responses"), args.location
    )


@_register_command("--job", *_STREAM_OPTIONS)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table up to date as listings or responses arrive."""
    _STREAMING_QUERIES[args.job](spark, args.location).start(
        args.inbox, args.interval
    ).awaitTermination()


@_register_command("--store", "--user", *_STREAM_OPTIONS)
def stream_pages(spark: SparkSession, args: Arguments) -> None:
    """Load pages into the store as they arrive."""
    job = pages.PageIngest(
        Store(spark, args.store), args.location, args.user or getpass.getuser()
    )
    job.start(args.inbox, args.interval).awaitTermination()


@_register_command("--store", *_STREAM_OPTIONS)
def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise alerts for the store's watchlist as listings arrive."""
    watchlist_df = Store.open(spark, args.store).read("watchlist")
    job = listings.WatchlistAlerts(spark, args.location, watchlist_df)
    job.start(args.inbox, args.interval).awaitTermination()


@_register_command("--name", "--data", "--output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, write its results and any report, and show the first few rows."""
    query_fn = get_named_queries()[args.name]
    if "output" in inspect.signature(query_fn).parameters:
        query_fn(spark, args.data, output=args.output).show()
    else:
        write_table(query_fn(spark, args.data), args.output).show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricelens").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, run_id=None)
        for option in options:
            subparser.add_argument(
                option, required="default" not in _OPTIONS[option], **_OPTIONS[option]
            )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return read_table(spark, path, table_name, validate=True)


def _run(args: Arguments) -> loading.Run:
    return loading.Run(args.user or getpass.getuser(), args.context, args.run_id)


def _get_message_settings(
    args: Arguments,
) -> tuple[datetime.datetime, reporting.MessageOptions]:
    options = reporting.MessageOptions(
        args.dev, args.min_discount, args.last_runs or None, args.lines_per_message
    )
    return args.clock or datetime.datetime.now(), options


def _create_database(spark: SparkSession, args: Arguments) -> syncing.External:
    if not args.url.startswith("jdbc:"):
        return TableFolder(spark, args.url)
    settings = json.loads(args.settings.read_text()) if args.settings else {}
    return Database(spark, args.url, **settings)
