"""Queries over captured pages, product cards and listings."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import assortment, cards
from pricelens.plans.inputs import table, tables


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, link and raw price text of each product card on the stored pages."""
    return cards.extract_cards(table(spark, data_dir, "listing_pages"))


def normalize_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated cards with parsed prices and a category, or a validation error."""
    normalized = cards.normalize_cards(table(spark, data_dir, "cards").distinct())
    return normalized.select(
        "seq", "name", "category", "link", "price", "sale_price", "observed_at", "error"
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw price text and parsed list price."""
    parsed = cards.normalize_prices(table(spark, data_dir, "cards"))
    return parsed.select("seq", "price_text", "price", "error")


def resolve_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw offer text and parsed sale price."""
    parsed = cards.resolve_sale_price(table(spark, data_dir, "cards"))
    return parsed.select("seq", "offer_text", "sale_price", "error")


def tag_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's page URL and the category derived from it."""
    return cards.tag_category(table(spark, data_dir, "cards")).select(
        "seq", "url", "category"
    )


def capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize card errors per page visit to detect layout changes and truncated captures."""
    return cards.capture_quality(table(spark, data_dir, "cards"))


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product names added and removed per category between consecutive capture days."""
    return assortment.assortment_changes(table(spark, data_dir, "listings"))


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest shop for each product listed by multiple shops."""
    return assortment.cross_shop_prices(table(spark, data_dir, "listings"))


def delisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that still have a current price but that no shop has listed for a week."""
    return assortment.delisted_products(
        *tables(spark, data_dir, "products", "price_history", "listings")
    )
