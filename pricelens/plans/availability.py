"""Queries over stored stock service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.jobs import reporting, upserts
from pricelens.operators import feed, stock
from pricelens.operators.stock_requests import RequestOptions
from pricelens.plans.inputs import read_products_and_prices, table, tables
from pricelens.sources.scratch import new_scratch_path
from pricelens.sources.store import Store
from pricelens.streaming.replay import split_in_order


def plan_stock_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build stock service requests for every watchlist hit and top deal."""
    return reporting.plan_stock_requests(
        Store.open(spark, data_dir),
        *tables(spark, data_dir, "product_items", "feed_responses"),
        output or new_scratch_path(spark, "requests"),
        RequestOptions("shop.example", default_location=404),
    )


def parse_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid response into one typed row per item."""
    return feed.parse_product_feed(table(spark, data_dir, "feed_responses"))


def feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that failed or cannot be parsed."""
    return feed.feed_errors(table(spark, data_dir, "feed_responses"))


def in_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, title, offer and price of each requested item reported in stock."""
    in_stock = feed.in_stock_products(parse_product_feed(spark, data_dir))
    return in_stock.select("id", "title", "offer", "price")


def stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock job and return the requested items in stock, quarantining failed responses."""
    responses = table(spark, data_dir, "feed_responses")
    return reporting.check_stock(responses, new_scratch_path(spark, "stock"))


def upsert_stock_levels(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the responses in batches and return the latest stock per location and item."""
    responses = table(spark, data_dir, "feed_responses")
    table_path = new_scratch_path(spark, "stock")
    for batch in split_in_order(responses, F.col("request_id"), batches):
        upserts.upsert_stock_levels(batch, table_path)
    return (
        upserts.stock_level_table(spark, table_path)
        .read()
        .drop("request_id", "position")
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-stock periods for each item and location."""
    return stock.stockout_periods(_read_feed_items(spark, data_dir))


def get_deal_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup availability and the best-stocked location for each top deal."""
    return stock.deals_in_stock(
        *read_products_and_prices(spark, data_dir), _read_feed_items(spark, data_dir)
    )


def compare_feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's feed price with the stored list price as of its fetch time."""
    products, history = tables(spark, data_dir, "products", "price_history")
    return stock.feed_price_check(_read_feed_items(spark, data_dir), products, history)


def compute_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's sales rate from stock decreases, on sale and at list price."""
    product_items, history = tables(spark, data_dir, "product_items", "price_history")
    return stock.sell_through(_read_feed_items(spark, data_dir), product_items, history)


def compute_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response coverage of the requested items per location and day."""
    return feed.feed_coverage(table(spark, data_dir, "feed_responses"))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the feed's fields and JSON types, and when each first appeared."""
    return feed.feed_field_drift(table(spark, data_dir, "feed_responses"))


def _read_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed_items(table(spark, data_dir, "feed_responses"))
