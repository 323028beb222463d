"""Prices per litre, so that bottles and packs of different sizes can be compared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import effective_price
from pricelens.functions.sizes import extract_volume_ml, extract_pack_count
from pricelens.functions.text import normalize_category
from pricelens.operators.history import latest_prices
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import Timeline, row_number
from pricelens.sources.scratch import materialize


def unit_prices(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return each product's current ``price_per_litre`` and its ratio to the category median.

    Uses the lower median. Both values are null if the product has no positive price or its name
    contains no volume.
    """
    prices = latest_prices(history).select(
        "product_id", effective_price().alias("effective_price")
    )
    millilitres = F.nullif(
        extract_volume_ml("name") * extract_pack_count("name"), F.lit(0.0)
    )
    scaled_price = F.when(F.col("effective_price") > 0, F.col("effective_price") * 1000)
    product_prices = materialize(
        products.select(
            "product_id",
            normalize_category().alias("category"),
            millilitres.alias("millilitres"),
        )
        .join(prices, "product_id", "left")
        .withColumn("price_per_litre", scaled_price / F.col("millilitres"))
    )
    order_cols = ["price_per_litre", "product_id"]
    valid_prices = product_prices.select("category", *order_cols).dropna(
        subset="price_per_litre"
    )
    median_ranks = valid_prices.groupBy("category").agg(
        F.ceil(F.count("*") / 2).alias("place")
    )
    medians = (
        Timeline.of(valid_prices, ["category"], order_cols, may_hold_copies=False)
        .compute(place=row_number())
        .rows.join(median_ranks, ["category", "place"])
        .select("category", F.col("price_per_litre").alias("median"))
    )
    return salted_join(product_prices, medians, ["category"], "left").select(
        *product_prices.columns,
        F.try_divide("price_per_litre", "median").alias("versus_category")
    )
