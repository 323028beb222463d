"""Product catalog operations, using the exact product name as the natural key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import normalize_category
from pricelens.operators.history import latest_prices
from pricelens.operators.skew import salted_join
from pricelens.schemas import LISTING_ORDER, PRICES

# New IDs are assigned in independent hash buckets, so no single task numbers all new names.
_ID_BUCKETS = 4096


class ProductIdCollision(RuntimeError):
    """Raised when a new product would get an ID that is already in use."""


def product_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", normalize_category().alias("category"))


def build_name_index(products: DataFrame) -> DataFrame:
    """Map each name to one product ID, using the highest ID when products share a name."""
    return products.groupBy("name").agg(F.max("product_id").alias("product_id"))


def match_products(listings: DataFrame, name_index: DataFrame) -> DataFrame:
    """Look up each listing's ``product_id`` and set ``is_new`` for names not in the index."""
    matched = salted_join(listings, name_index, ["name"], "left")
    return matched.withColumn("is_new", F.col("product_id").isNull())


def stored_prices(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return each name's product ID, with its latest history row as ``stored`` (null if none)."""
    latest = latest_prices(history).select(
        "product_id", F.struct("observed_at", *PRICES).alias("stored")
    )
    return build_name_index(products).join(latest, "product_id", "left")


def register_new_products(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Build one product per new name from its earliest listing and assign it an unused ID."""
    first_listing = F.min(F.struct(*LISTING_ORDER, "category", "link"))
    new_names = (
        salted_join(
            listings.drop(*PRICES), build_name_index(products), ["name"], "left_anti"
        )
        .distinct()
        .groupBy("name")
        .agg(first_listing.alias("first"), F.count("*").alias("sightings"))
    )
    return assign_product_ids(new_names, products).select(
        "name",
        "product_id",
        "first.category",
        "first.link",
        F.col("first.observed_at").alias("first_seen_at"),
        "sightings",
    )


def assign_product_ids(names: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Assign distinct names IDs above every ``product_id`` in ``used_ids``.

    Each ID is derived from the name's hash bucket and its rank in that bucket, so it does not
    depend on row order. This leaves gaps but, unlike using a hash as the ID, never collides.
    """
    max_id = F.coalesce(used_ids.agg(F.max("product_id")).scalar(), F.lit(0))
    rank = (
        F.row_number()
        .over(Window.partitionBy("_series").orderBy("name"))
        .cast("bigint")
    )
    return (
        names.withColumn("_series", F.pmod(F.xxhash64("name"), F.lit(_ID_BUCKETS)))
        .withColumn(
            "product_id", max_id + 1 + (rank - 1) * _ID_BUCKETS + F.col("_series")
        )
        .drop("_series")
    )


def check_ids_unused(new_products: DataFrame, used_ids: DataFrame) -> None:
    """Raise ``ProductIdCollision`` if a new ID is in ``used_ids`` or was assigned twice."""
    min_new_id = new_products.agg(F.min("product_id")).scalar()
    ids_to_check = used_ids.filter(F.col("product_id") >= min_new_id).select(
        "product_id", F.lit(False)
    )
    collision = (
        new_products.select("product_id", F.lit(True).alias("is_new"))
        .union(ids_to_check)
        .groupBy("product_id")
        .agg((F.bool_or("is_new") & (F.count("*") > 1)).alias("collides"))
        .filter("collides")
        .first()
    )
    if collision:
        raise ProductIdCollision(f"Product ID {collision.product_id} is not unique")
