"""Build stock service requests that check pickup availability for deals and watchlist hits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import DEAL_THRESHOLD, effective_price, is_deal
from pricelens.operators.history import latest_prices
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import number_rows
from pricelens.sources.scratch import materialize


@dataclass(frozen=True)
class RequestOptions:
    """Request settings: at most ``size`` items each, with ``default_location`` for new items."""

    shop_domain: str
    default_location: int
    size: int = 50

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("A request must have room for an item")


def bargain_products(
    products: DataFrame,
    history: DataFrame,
    watchlist: DataFrame,
    min_discount: float = DEAL_THRESHOLD,
) -> DataFrame:
    """Return each product that is a watchlist hit or deal once, with ``is_hit`` and ``is_deal``."""
    # A price below any target for a name is also below the highest, so only that one is needed.
    max_targets = watchlist.groupBy("name").agg(F.max("price_point").alias("target"))
    flags = {
        "is_hit": effective_price() < F.col("target"),
        "is_deal": is_deal(min_discount),
    }
    return (
        salted_join(
            products.select("product_id", "name", "link"), max_targets, ["name"], "left"
        )
        .join(latest_prices(history), "product_id")
        .withColumns(
            {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
        )
        .filter(F.col("is_hit") | F.col("is_deal"))
        .select("product_id", "name", "link", *flags)
    )


def get_item_ids(products: DataFrame, product_items: DataFrame) -> DataFrame:
    """Return the retailer's distinct ``item_id`` values for the given products."""
    product_ids = products.select("product_id")
    matched_items = salted_join(
        product_items.dropna(), product_ids, ["product_id"], "left_semi"
    )
    return matched_items.select("item_id").distinct()


def find_unmapped_products(products: DataFrame, product_items: DataFrame) -> DataFrame:
    """Return products that have no item ID and so cannot be requested from the stock service."""
    mapped_product_ids = product_items.dropna().select("product_id").distinct()
    return products.join(mapped_product_ids, "product_id", "left_anti")


def get_item_locations(
    items: DataFrame, responses: DataFrame, default_location: int
) -> DataFrame:
    """Pair each item with every ``location_id`` it was requested at, or the default if none.

    Response bodies are not read, and failed requests are included.
    """
    requested = responses.select(
        F.explode("requested_ids").alias("item_id"), "location_id"
    )
    known_items = salted_join(
        materialize(requested.distinct()), items, ["item_id"], "left_semi"
    )
    new_items = items.join(
        known_items.select("item_id").distinct(), "item_id", "left_anti"
    )
    return known_items.union(
        new_items.withColumn("location_id", F.lit(default_location).cast("bigint"))
    )


def batch_into_requests(
    item_locations: DataFrame, options: RequestOptions
) -> DataFrame:
    """Batch each location's items by ascending ID into numbered requests with a JSON ``payload``.

    Row numbering for a skewed location is spread across multiple tasks.
    """
    payload = F.struct(
        F.col("requested_ids").alias("ids"),
        F.lit("pickup").alias("fulfillment_type"),
        "location_id",
        F.lit(options.shop_domain).alias("shopify_shop_domain"),
    )
    return (
        number_rows(item_locations, ["item_id"], "place", within=["location_id"])
        .groupBy(
            "location_id", F.ceil(F.col("place") / options.size).alias("request_no")
        )
        .agg(F.sort_array(F.collect_list("item_id")).alias("requested_ids"))
        .withColumn("payload", F.to_json(payload))
    )
