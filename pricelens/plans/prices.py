"""Queries for current and historical product prices."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import history, per_litre
from pricelens.plans.inputs import read_products_and_prices, table, tables
from pricelens.sources.scratch import new_scratch_path
from pricelens.sources.store import Store
from pricelens.sources.tables import write_table

# Named queries never read the system clock, so their results are deterministic.
DEFAULT_CHART_DAY = datetime.date(2024, 12, 20)


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the effective price (what a buyer paid) to each price history row."""
    return history.with_effective_price(table(spark, data_dir, "price_history"))


def discount_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unrounded and whole-percent discount to each price history row."""
    return history.with_discount(table(spark, data_dir, "price_history"))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current prices and discount."""
    latest = history.latest_prices(Store.open(spark, data_dir).abridged_history())
    prices = latest.select("product_id", "price", "sale_price", "run_id", "observed_at")
    return history.with_discount(history.with_effective_price(prices))


def recent_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history rows from the two latest runs."""
    return history.recent_run_history(*tables(spark, data_dir, "price_history", "runs"))


def price_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = DEFAULT_CHART_DAY,
    product_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the labelled data points for each product's price chart."""
    return history.price_series(
        table(spark, data_dir, "price_history"), as_of, product_ids
    )


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price history as an SCD Type 2 table with a validity interval for each price."""
    intervals = history.price_intervals(table(spark, data_dir, "price_history"))
    return write_table(intervals, new_scratch_path(spark, "price_intervals"))


def daily_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily snapshot table of each product's end-of-day prices."""
    snapshot = history.daily_price_snapshot(table(spark, data_dir, "price_history"))
    return write_table(snapshot, new_scratch_path(spark, "daily_price_snapshot"))


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weekly open, high, low and close (OHLC) prices."""
    return history.weekly_price_bars(table(spark, data_dir, "price_history"))


def price_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current, minimum, maximum and average price."""
    return history.price_range_summary(table(spark, data_dir, "price_history"))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's current price per litre and compare it within its category."""
    return per_litre.unit_prices(*read_products_and_prices(spark, data_dir))
