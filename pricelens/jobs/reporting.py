"""Publish messages and report tables. Messages are written for delivery; nothing is sent.

Each job writes its tables under ``output_dir``, then reads back and returns the main one. Existing
tables are never overwritten, so use a separate directory for each execution.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import DEAL_THRESHOLD
from pricelens.jobs.loading import Run, load_pages
from pricelens.operators import audit, deals, feed, messages, stock_requests, trends
from pricelens.operators.history import latest_prices
from pricelens.operators.indicators import kpi_bands
from pricelens.schemas import STORE_TABLES
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.scratch import materialize
from pricelens.sources.store import Store
from pricelens.sources.tables import write_table


@dataclass(frozen=True)
class MessageOptions:
    """Message content options. ``dev`` marks subject lines as coming from development."""

    dev: bool = False
    min_discount: float = DEAL_THRESHOLD
    last_runs: int | None = 2
    # If None, messages are never split.
    lines_per_message: int | None = None


DEFAULT_OPTIONS = MessageOptions()


def scrape_to_digest(
    pages: DataFrame,
    store: Store,
    output_dir: str,
    run: Run,
    report_time: datetime.datetime,
    options: MessageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the main job: load pages as one run, then publish messages only if the load succeeds."""
    load_pages(store, pages, run)
    return publish_messages(store, output_dir, report_time, options)


def publish_messages(
    store: Store,
    output_dir: str,
    report_time: datetime.datetime,
    options: MessageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write ``digest_entries`` and the digest and alert derived from it, and return the entries."""
    entries = write_table(
        digest_entries(store, options), f"{output_dir}/digest_entries"
    )
    hits = entries.filter(F.col("section") == messages.WATCHLIST)
    # The alert's lines are a subset of the digest's, so one check covers both.
    messages.check_lengths(entries, options.lines_per_message)
    run_in_parallel(
        store.spark,
        lambda: _write_digest(entries, output_dir, report_time, options),
        lambda: _write_alert(hits, output_dir, options),
    )
    return entries


def digest_entries(
    store: Store, options: MessageOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the store's KPIs, watchlist hits, deals and price changes, one row per digest entry."""
    runs, products, history, watchlist = map(store.read, STORE_TABLES)
    latest = materialize(latest_prices(store.abridged_history()))
    return messages.digest_entries(
        deals.watchlist_hits(products, latest, watchlist),
        deals.current_deals(products, latest, options.min_discount),
        deals.flag_price_gouging(
            deals.price_changes(products, history, runs, options.last_runs)
        ),
        kpi_bands(history),
    )


def publish_digest(
    entries: DataFrame,
    output_dir: str,
    report_time: datetime.datetime,
    options: MessageOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the ``digest`` table. A digest is produced even if there are no entries."""
    messages.check_lengths(entries, options.lines_per_message)
    return _write_digest(entries, output_dir, report_time, options)


def publish_alert(
    hits: DataFrame, output_dir: str, options: MessageOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the ``watchlist_alert`` table only if ``hits`` contains a watchlist entry."""
    messages.check_lengths(hits, options.lines_per_message)
    return _write_alert(hits, output_dir, options)


def publish_sale_trend(store: Store, output_dir: str) -> DataFrame:
    """Write the ``daily_sale_share`` table for charting."""
    trend = trends.daily_sale_share(store.read("price_history"))
    return write_table(trend, f"{output_dir}/daily_sale_share").orderBy("sale_date")


def plan_stock_requests(
    store: Store,
    product_items: DataFrame,
    responses: DataFrame,
    output_dir: str,
    options: stock_requests.RequestOptions,
    min_discount: float = DEAL_THRESHOLD,
) -> DataFrame:
    """Write ``stock_requests`` covering all watchlist hits and deals, for a client to send.

    Previous ``responses`` determine which locations to query for each item. Hits and deals with no
    item ID are written to ``without_item_id``.
    """
    inputs = store.read("products"), store.abridged_history(), store.read("watchlist")
    bargains = materialize(stock_requests.bargain_products(*inputs, min_discount))
    write_table(
        stock_requests.find_unmapped_products(bargains, product_items),
        f"{output_dir}/without_item_id",
    )
    item_ids = materialize(stock_requests.get_item_ids(bargains, product_items))
    locations = stock_requests.get_item_locations(
        item_ids, responses, options.default_location
    )
    requests = stock_requests.batch_into_requests(locations, options)
    return write_table(requests, f"{output_dir}/stock_requests")


def check_stock(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the available requested items to ``in_stock``, and response errors to ``feed_errors``."""
    with feed.stock_and_errors(responses) as (in_stock, errors):
        written, _ = run_in_parallel(
            responses.sparkSession,
            lambda: write_table(in_stock, f"{output_dir}/in_stock"),
            lambda: write_table(errors, f"{output_dir}/feed_errors"),
        )
    return written


def audit_store(store: Store, output_dir: str) -> DataFrame:
    """Write rule violations to the ``offending_rows`` table, and return the count per rule."""
    violations = audit.offending_rows(*map(store.read, STORE_TABLES))
    return audit.count_violations(
        write_table(violations, f"{output_dir}/offending_rows")
    )


def _write_digest(
    entries: DataFrame,
    output_dir: str,
    report_time: datetime.datetime,
    options: MessageOptions,
) -> DataFrame:
    digest = messages.digest(
        entries, report_time, options.dev, options.lines_per_message
    )
    return write_table(digest, f"{output_dir}/digest")


def _write_alert(
    hits: DataFrame, output_dir: str, options: MessageOptions
) -> DataFrame:
    alert = messages.watchlist_alert(hits, options.dev, options.lines_per_message)
    return (
        alert if hits.isEmpty() else write_table(alert, f"{output_dir}/watchlist_alert")
    )
