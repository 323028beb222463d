"""Assortment analysis: added and delisted products, and price comparisons across shops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.money import effective_price
from pricelens.functions.text import normalize_category, normalize_name, extract_host
from pricelens.operators.history import max_observed_at, latest_prices
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import newest
from pricelens.schemas import LISTING_ORDER


def delisted_products(
    products: DataFrame, history: DataFrame, listings: DataFrame, days: int = 7
) -> DataFrame:
    """Return products not listed in the last ``days`` days. Their last price remains current."""
    last_listed = listings.groupBy("name").agg(
        F.max("observed_at").alias("last_listed_at")
    )
    days_unlisted = F.datediff(
        to_day(max_observed_at(listings)), to_day("last_listed_at")
    )
    return (
        salted_join(
            products.select("product_id", "name"), last_listed, ["name"], "left"
        )
        .filter(F.col("last_listed_at").isNull() | (days_unlisted >= days))
        .join(latest_prices(history.drop("price")), "product_id", "left")
        .select(
            "product_id",
            "name",
            "last_listed_at",
            F.col("observed_at").alias("last_logged_at"),
            F.col("sale_price").isNotNull().alias("still_on_sale"),
        )
    )


def assortment_changes(listings: DataFrame) -> DataFrame:
    """Count names listed, added and removed since the previous capture, per category and date."""
    # Partitions of both windows hold at most one row per calendar day.
    name_window = Window.partitionBy("category", "name").orderBy("capture_date")
    category_window = Window.partitionBy("category").orderBy("capture_date")
    captures = (
        listings.select(
            normalize_category().alias("category"),
            "name",
            to_day().alias("capture_date"),
        )
        .distinct()
        .withColumn("last_seen", F.lag("capture_date").over(name_window))
        .groupBy("category", "capture_date", "last_seen")
        .agg(F.count("*").alias("names"))
        .groupBy("category", "capture_date")
        .agg(
            F.sum("names").alias("listed"),
            F.max(F.struct("last_seen", "names")).alias("latest"),
        )
        .withColumn("previous_date", F.lag("capture_date").over(category_window))
    )
    # Only names with the latest last_seen date can have been in the previous capture.
    overlap = F.when(
        F.col("latest.last_seen") == F.col("previous_date"), F.col("latest.names")
    )
    retained_count = F.coalesce(overlap, F.lit(0))
    return captures.select(
        "category",
        "capture_date",
        "previous_date",
        "listed",
        (F.col("listed") - retained_count).alias("added"),
        (F.lag("listed", default=0).over(category_window) - retained_count).alias(
            "removed"
        ),
    )


def cross_shop_prices(listings: DataFrame) -> DataFrame:
    """Return the current price range and cheapest shop for names listed by multiple shops."""
    offers = listings.select(
        "name",
        extract_host().alias("shop"),
        *LISTING_ORDER,
        effective_price().alias("paid")
    ).filter(F.col("shop") != "")
    # Deduplicate by exact name first, leaving far fewer names to normalize.
    latest_offers = newest(offers, ["name", "shop"], LISTING_ORDER)
    normalized_offers = latest_offers.withColumn(
        "name_key", normalize_name("name")
    ).drop("name")
    return (
        newest(normalized_offers, ["name_key", "shop"], LISTING_ORDER)
        .filter(F.col("paid") > 0)
        .groupBy("name_key")
        .agg(
            F.count_if(F.col("name_key") != "").alias("shops"),
            F.min_by("shop", F.struct("paid", "shop")).alias("cheapest_shop"),
            F.min("paid").alias("lowest_price"),
            F.max("paid").alias("highest_price"),
        )
        .filter(F.col("shops") >= 2)
    )
