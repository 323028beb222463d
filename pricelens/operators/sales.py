"""Sale analysis over the full history: durations, misleading discounts and co-promotions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import (
    MICROS_PER_DAY,
    wall_clock_micros,
    to_day,
    month_start,
    period_index,
)
from pricelens.functions.money import (
    LIST_PRICE_RAISED,
    SALE_NOT_BELOW_OLD_PRICE,
    effective_price,
    gouge_type,
    prices_differ,
    rounded_discount,
)
from pricelens.functions.text import extract_host
from pricelens.operators.catalog import product_categories
from pricelens.operators.history import build_product_timeline, max_observed_at
from pricelens.operators.set_similarity import find_similar_sets
from pricelens.operators.timeline import (
    Timeline,
    previous_row,
    running_max,
    running_min,
    find_streaks,
)
from pricelens.schemas import HISTORY_ORDER, PRICES


def sale_episodes(history: DataFrame) -> DataFrame:
    """Return each product's contiguous sale periods. A price change doesn't split a period."""
    streaks = find_streaks(
        build_product_timeline(history), F.col("sale_price").isNotNull(), "price"
    )
    return streaks.groupBy("product_id", F.col("spell_no").alias("episode_no")).agg(
        F.min("observed_at").alias("started_at"),
        F.max(F.when(~F.col("in_spell"), F.col("observed_at"))).alias("ended_at"),
        F.max(F.when(F.col("starts_spell"), F.col("before.price"))).alias(
            "price_before"
        ),
        F.min("sale_price").alias("lowest_sale_price"),
        F.count("sale_price").alias("history_rows"),
    )


def sale_duration_curve(products: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of sale duration, in days, for each category."""
    end_time = F.coalesce("ended_at", max_observed_at(history))
    duration_counts = (
        sale_episodes(history)
        .withColumn("sale_days", F.datediff(to_day(end_time), to_day("started_at")))
        .groupBy("product_id", "sale_days")
        .agg(F.count("*").alias("episodes"), F.count("ended_at").alias("ended"))
        .join(product_categories(products), "product_id")
        .groupBy("category", "sale_days")
        .agg(F.sum("episodes").alias("episodes"), F.sum("ended").alias("ended"))
    )
    # Window partitions stay small: a category has at most one row per duration in days.
    category_window = Window.partitionBy("category")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        category_window.orderBy("sale_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk",
            F.sum("episodes").over(category_window.orderBy(F.desc("sale_days"))),
        )
        .filter(F.col("ended") > 0)
        .select(
            "category", "sale_days", "at_risk", "ended", survival.alias("still_running")
        )
    )


def gouging_by_shop(products: DataFrame, history: DataFrame) -> DataFrame:
    """Count price changes and misleading sales per shop and month."""
    misleading_type = gouge_type("price", "sale_price", "before.price")
    product_counts = (
        build_product_timeline(history)
        .compute(before=previous_row(*PRICES))
        .rows.filter(F.col("before").isNotNull() & prices_differ("before"))
        .groupBy("product_id", month_start().alias("month"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(misleading_type == SALE_NOT_BELOW_OLD_PRICE).alias("type_1"),
            F.count_if(misleading_type == LIST_PRICE_RAISED).alias("type_2"),
        )
    )
    return (
        product_counts.join(
            products.select("product_id", extract_host().alias("shop")), "product_id"
        )
        .groupBy("shop", "month")
        .agg(
            *(F.sum(name).alias(name) for name in ("changes", "type_1", "type_2")),
            F.count_if(F.col("type_1") + F.col("type_2") > 0).alias("flagged_products"),
        )
    )


def true_discounts(history: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare each sale's advertised discount with its discount from the lowest recent price.

    A sliding window would rescan the lookback period for every sale, which is quadratic for a hot
    product. Instead, time is bucketed into blocks of ``lookback_days``. Each lookback period then
    spans a prefix of one block and a suffix of the previous one, so two running minimums cover it.
    """
    sale_starts = (
        _find_sale_starts(part, lookback_days)
        for part in build_product_timeline(history).split()
    )
    return reduce(DataFrame.unionByName, sale_starts).select(
        "run_id",
        "seq",
        "product_id",
        "observed_at",
        *PRICES,
        "prior_low",
        rounded_discount().alias("claimed_discount"),
        rounded_discount("prior_low").alias("true_discount"),
        (F.col("sale_price") >= F.col("prior_low")).alias("no_saving"),
    )


def co_promoted_products(
    history: DataFrame, min_similarity: float = 0.8, min_sales: int = 5
) -> DataFrame:
    """Find product pairs whose sets of sale start dates have a high Jaccard similarity."""
    start_days = (
        build_product_timeline(history)
        .compute(before=previous_row("sale_price"))
        .rows.filter(_is_sale_start())
        .groupBy(F.col("product_id").alias("id"))
        # The collected set is bounded: at most one element per calendar day.
        .agg(F.collect_set(F.unix_date(to_day()).cast("bigint")).alias("elements"))
        .filter(F.size("elements") >= min_sales)
    )
    pairs = find_similar_sets(start_days, min_similarity)
    return pairs.toDF("product_id_a", "product_id_b", "shared_days", "similarity")


def _find_sale_starts(timeline: Timeline, lookback_days: int) -> DataFrame:
    """Return the sale start rows with ``prior_low``, the lowest price in the lookback period."""
    # Attribute each price to the timestamp at which it ends.
    previous_price = effective_price("before.price", "before.sale_price")
    valid_previous_price = F.when(previous_price > 0, previous_price)
    block = period_index(
        wall_clock_micros("observed_at"), lookback_days * MICROS_PER_DAY
    )
    # The maximum of this struct selects the latest block, then the lowest price within it.
    block_min_key = F.struct(
        block.alias("block"), (-valid_previous_price).alias("lowness")
    )
    with_block_min = (
        timeline.compute(before=previous_row(*PRICES))
        .filter(F.col("before").isNotNull())
        .compute(so_far=running_max(block_min_key))
    )
    # Duplicate each sale start one block earlier to scan forward from there to that block's end.
    # A price ending at exactly that timestamp sorts before the duplicate, so it is excluded.
    is_lookback = F.col("looks_back")
    lookback_flags = F.when(_is_sale_start(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    offset = F.make_dt_interval(F.when(is_lookback, lookback_days).otherwise(0))
    events = with_block_min.rows.withColumn(
        "looks_back", F.explode(lookback_flags)
    ).select(
        "product_id",
        *HISTORY_ORDER,
        *PRICES,
        "looks_back",
        (F.col("observed_at") - offset).alias("moment"),
        (F.col("so_far.block") - is_lookback.cast("int")).alias("block"),
        F.when(~is_lookback, valid_previous_price).alias("ended"),
        (-F.col("so_far.lowness")).alias("low_in_block"),
    )
    order_cols = ["moment", "looks_back", "run_id", "seq"]
    with_previous_block_min = with_block_min.derive(
        events, ["product_id", "block"], order_cols
    ).compute(low_in_block_before=running_min("ended", ahead=True))
    prior_low = F.least("low_in_block", "low_in_block_before")
    return with_previous_block_min.rows.filter(is_lookback).withColumn(
        "prior_low", prior_low
    )


def _is_sale_start() -> Column:
    """Check whether a row starts a sale. A product first seen on sale has no known start."""
    was_off_sale = F.col("before").isNotNull() & F.col("before.sale_price").isNull()
    return F.col("sale_price").isNotNull() & was_off_sale
