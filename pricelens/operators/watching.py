"""Evaluate watchlist targets in bulk against a full price history or a batch of listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import MICROS_PER_HOUR, to_day
from pricelens.functions.money import effective_price
from pricelens.operators.history import build_product_timeline, price_duration_micros
from pricelens.operators.skew import salted_join, count_total_rows
from pricelens.operators.timeline import (
    Timeline,
    next_row,
    previous_row,
    running_min,
    running_sum,
)
from pricelens.sources.scratch import materialize


def watch_targets(products: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per watched product and distinct price point."""
    targets = watchlist.dropna().distinct()
    return salted_join(products, targets, ["name"]).select(
        "product_id", "name", "price_point"
    )


def watchlist_backtest(
    products: DataFrame, history: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute how often the price fell below each target, the first hit and the hours below it."""
    targets = materialize(watch_targets(products, watchlist))
    return backtest_targets(watched_history(history, targets), targets, history)


def daily_watchlist_hits(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the first time and lowest price of below-target listings per name, target and day.

    Like the backtest, this sweeps each day's price levels in ascending order to avoid a
    many-to-many join between listings and targets.
    """
    targets = watchlist.dropna().withColumnRenamed("price_point", "level")
    prices = listings.select(
        "name", "observed_at", effective_price().alias("level")
    ).dropna()
    price_levels = materialize(
        salted_join(prices, targets.select("name").distinct(), ["name"])
        .groupBy("name", to_day().alias("alert_date"), "level")
        .agg(F.min("observed_at").alias("first_at"))
    )
    # Each name has at most one row per day, so only the targets side of the join can be skewed.
    daily_lows = price_levels.groupBy("name", "alert_date").agg(
        F.min("level").alias("lowest_price")
    )
    hit_targets = (
        salted_join(targets, daily_lows, ["name"])
        .filter(F.col("lowest_price") < F.col("level"))
        .distinct()
    )
    # Targets have a null first_at, so they sort before prices at the same level.
    timeline = Timeline.of(
        materialize(price_levels.unionByName(hit_targets, allowMissingColumns=True)),
        ["name", "alert_date"],
        ["level", "first_at"],
        may_hold_copies=False,
    ).compute(first_hit_at=running_min("first_at"))
    return timeline.rows.filter(F.col("first_at").isNull()).select(
        "name",
        F.col("level").alias("price_point"),
        "alert_date",
        "first_hit_at",
        "lowest_price",
    )


def watched_history(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Return watched products' history with the effective price (``paid``) and adjacent rows."""
    return (
        build_product_timeline(history.withColumn("paid", effective_price()))
        .join(targets.select("product_id").distinct(), "left_semi")
        .compute(
            before=previous_row("paid", "sale_price"), after=next_row("observed_at")
        )
        .rows
    )


def backtest_targets(
    watched_prices: DataFrame, targets: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the ``watchlist_backtest`` result from the ``watched_history`` of ``targets``.

    Comparing every row with every target is quadratic for a popular product. Instead, rows are
    aggregated by price level, and one ascending sweep gives each target the totals below it.
    """
    # A row crosses the targets above its own price, except those also above the previous price.
    upper_bound = F.when(
        F.col("before.paid").isNotNull(), F.greatest("paid", "before.paid")
    )
    crossing_deltas = F.inline(
        F.array(
            F.struct(F.col("paid").alias("level"), F.lit(1).alias("crossings")),
            F.struct(upper_bound.alias("level"), F.lit(-1).alias("crossings")),
        )
    )
    is_observed_price = F.col("crossings") > 0
    price_levels = (
        watched_prices.filter(F.col("paid").isNotNull())
        .select(
            "product_id",
            "observed_at",
            price_duration_micros(history).alias("held"),
            crossing_deltas,
        )
        .filter(F.col("level").isNotNull())
        .groupBy("product_id", "level")
        .agg(
            F.sum("crossings").alias("net_crossings"),
            F.min(F.when(is_observed_price, F.col("observed_at"))).alias("first_at"),
            F.sum(F.when(is_observed_price, F.col("held"))).alias("held"),
            F.lit(True).alias("is_price"),
        )
    )
    # Targets sort before prices at the same level, since a price equal to the target is not a hit.
    target_levels = targets.select(
        "product_id",
        F.col("price_point").alias("level"),
        F.lit(False).alias("is_price"),
    )
    timeline = Timeline.of(
        price_levels.unionByName(target_levels, allowMissingColumns=True),
        ["product_id"],
        ["level", "is_price"],
        max_rows=count_total_rows(history, targets),
        may_hold_copies=False,
    ).compute(
        crossings=running_sum("net_crossings"),
        first_hit_at=running_min("first_at"),
        micros_below=running_sum("held"),
    )
    return timeline.rows.filter(~F.col("is_price")).select(
        "product_id",
        F.col("level").alias("price_point"),
        "crossings",
        "first_hit_at",
        (F.col("micros_below") / MICROS_PER_HOUR).alias("hours_below"),
    )
