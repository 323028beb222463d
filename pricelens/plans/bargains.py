"""Queries for deals, watchlist matches and their notification messages."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.jobs import reporting
from pricelens.operators import advice, deals, feed, messages, watching
from pricelens.operators.timeline import number_rows
from pricelens.plans.inputs import (
    read_products_and_prices,
    table,
    tables,
    create_scratch_store,
)
from pricelens.plans.loads import MANUAL_RUN
from pricelens.sources.scratch import new_scratch_path
from pricelens.sources.store import Store

# Named queries never read the system clock, so their results are deterministic.
DEFAULT_AS_OF_TIME = datetime.datetime(2024, 12, 22, 9)


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product now more than 25 percent off, best first."""
    return deals.top_deals(*read_products_and_prices(spark, data_dir))


def top_deals_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten current deals in each category."""
    return deals.top_deals_per_category(*read_products_and_prices(spark, data_dir))


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist products currently priced below a target price."""
    watchlist = table(spark, data_dir, "watchlist")
    return deals.watchlist_hits(*read_products_and_prices(spark, data_dir), watchlist)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and previous prices within the last two runs and flag misleading sales."""
    changes = deals.price_changes(
        *tables(spark, data_dir, "products", "price_history", "runs")
    )
    return deals.flag_price_gouging(changes)


def flag_price_gouging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price change, regardless of age, and flag misleading sales."""
    changes = deals.latest_changes(
        *tables(spark, data_dir, "products", "price_history")
    )
    return deals.flag_price_gouging(changes)


def last_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and repriced products from the latest run and flag misleading sales."""
    runs, products, history = tables(
        spark, data_dir, "runs", "products", "price_history"
    )
    latest_run_id = runs.agg(F.max("run_id")).first()[0]
    return deals.flag_price_gouging(deals.run_changes(products, history, latest_run_id))


def new_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only watchlist hits triggered by the latest run, to avoid duplicate alerts."""
    watchlist = table(spark, data_dir, "watchlist")
    return deals.new_watchlist_hits(last_run_changes(spark, data_dir), watchlist)


def recent_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose price dropped in the last week and flag all-time lows."""
    return deals.recent_price_drops(
        *tables(spark, data_dir, "products", "price_history")
    )


def watchlist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and for how long each watchlist target was met historically."""
    inputs = tables(spark, data_dir, "products", "price_history", "watchlist")
    return watching.watchlist_backtest(*inputs)


def best_time_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend buying or waiting for each watchlist product, based on sale cycle and stock."""
    inputs = tables(spark, data_dir, "products", "price_history", "watchlist")
    items = feed.parse_feed_items(table(spark, data_dir, "feed_responses"))
    return advice.best_time_to_buy(*inputs, items)


def watchlist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each watchlist hit as a line of escaped HTML."""
    lines = messages.watchlist_lines(watchlist_hits(spark, data_dir))
    return lines.select("product_id", "price_point", "line")


def deal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each current deal as a line of escaped HTML, numbered by rank."""
    current_deals = deals.current_deals(*read_products_and_prices(spark, data_dir))
    lines = messages.deal_lines(current_deals).select("product_id", "rank", "line")
    numbered = number_rows(lines, ["rank", "product_id"], "line_no")
    return numbered.select("product_id", "line_no", "line")


def change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each recent price change as a line of escaped HTML, warning of misleading sales."""
    lines = messages.change_lines(price_changes(spark, data_dir))
    return lines.select("product_id", "gouge_type", "line")


def digest(
    spark: SparkSession, data_dir: str, clock: datetime.datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Publish the digest message with both KPIs, watchlist hits, top deals and price changes."""
    entries = reporting.digest_entries(Store.open(spark, data_dir))
    return reporting.publish_digest(
        entries, new_scratch_path(spark, "outbox"), clock
    ).drop("part")


def digest_parts(
    spark: SparkSession,
    data_dir: str,
    clock: datetime.datetime = DEFAULT_AS_OF_TIME,
    lines: int = 400,
) -> DataFrame:
    """Publish the full digest, split into messages short enough for an email client to display."""
    entries = reporting.digest_entries(Store.open(spark, data_dir))
    options = reporting.MessageOptions(lines_per_message=lines)
    return reporting.publish_digest(
        entries, new_scratch_path(spark, "outbox"), clock, options
    )


def watchlist_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a short alert only if a watchlist product is below its target price."""
    hits = messages.alert_entries(watchlist_lines(spark, data_dir))
    return reporting.publish_alert(hits, new_scratch_path(spark, "outbox")).drop("part")


def scrape_to_digest(
    spark: SparkSession, data_dir: str, clock: datetime.datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Load pages into a scratch store, publish the digest and alert, and return their entries."""
    pages = table(spark, data_dir, "listing_pages", validate=True)
    store = create_scratch_store(spark, data_dir)
    outbox = new_scratch_path(spark, "outbox")
    entries = reporting.scrape_to_digest(pages, store, outbox, MANUAL_RUN, clock)
    return entries.select(
        "section", "name", "amount", "compared_to", "percent", "gouge_type"
    )
