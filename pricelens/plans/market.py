"""Queries for market-wide KPIs, trends and sale patterns."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.jobs import reporting
from pricelens.operators import indicators, sales, trends
from pricelens.plans.inputs import table, tables
from pricelens.sources.scratch import new_scratch_path
from pricelens.sources.store import Store


def percent_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of price history rows that are on sale."""
    return indicators.percent_discounted(table(spark, data_dir, "price_history"))


def average_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean discount across price history rows that are on sale."""
    return indicators.average_discount(table(spark, data_dir, "price_history"))


def kpi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both headline KPIs with their traffic-light status."""
    return indicators.kpi_bands(table(spark, data_dir, "price_history"))


def category_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up both headline KPIs by category and month, with subtotals."""
    return indicators.category_kpi_rollup(
        *tables(spark, data_dir, "products", "price_history")
    )


def discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount quantiles per category to distinguish typical discounts from rare ones."""
    return indicators.discount_quantiles(
        *tables(spark, data_dir, "products", "price_history")
    )


def daily_sale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of repriced products that were on sale."""
    return reporting.publish_sale_trend(
        Store.open(spark, data_dir), new_scratch_path(spark, "trend")
    )


def catalog_sale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of the full catalogue that was on sale."""
    return trends.catalog_sale_share(table(spark, data_dir, "price_history"))


def rolling_sale_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day counts of repriced and on-sale products for each day."""
    return trends.rolling_sale_reach(table(spark, data_dir, "price_history"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category, controlling for newly added products."""
    return trends.category_price_index(
        *tables(spark, data_dir, "products", "price_history")
    )


def weekday_price_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price decreases and increases by category and day of week."""
    return trends.weekday_price_pattern(
        *tables(spark, data_dir, "products", "price_history")
    )


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's continuous sale periods."""
    return sales.sale_episodes(table(spark, data_dir, "price_history"))


def sale_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve of sale duration in days for each category."""
    return sales.sale_duration_curve(
        *tables(spark, data_dir, "products", "price_history")
    )


def gouging_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize misleading sales by shop and month."""
    return sales.gouging_by_shop(*tables(spark, data_dir, "products", "price_history"))


def true_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's advertised discount with its discount from the prior 30-day low."""
    return sales.true_discounts(table(spark, data_dir, "price_history"))


def co_promoted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that nearly always go on sale together."""
    return sales.co_promoted_products(table(spark, data_dir, "price_history"))
