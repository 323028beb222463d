"""Entity resolution queries that match different names for the same product."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.jobs.modelling import publish_predictions
from pricelens.models import matching, offers
from pricelens.operators import names
from pricelens.plans.inputs import table, tables


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate catalogue names that may refer to the same product."""
    return names.similar_product_names(table(spark, data_dir, "products"))


def watchlist_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely product for each unmatched watchlist name."""
    return names.watchlist_name_suggestions(
        *tables(spark, data_dir, "watchlist", "products")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product name to a group of names connected by renames and link changes."""
    return names.product_identity_groups(
        *tables(spark, data_dir, "products", "listings")
    )


def match_products_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names that different shops use for the same product."""
    return matching.match_products_across_shops(
        *tables(spark, data_dir, "products", "listings")
    )


def match_shop_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match other shops' offers to catalogue products and report precision and recall."""
    shop_offers, products, labelled_pairs = tables(
        spark, data_dir, "shop_offers", "products", "name_pairs"
    )
    matcher = offers.OfferMatcher.learn(labelled_pairs)
    matches = matcher.match(shop_offers, products)
    return publish_predictions(
        matches, lambda _: matcher.quality(labelled_pairs), output
    )
