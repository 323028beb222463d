"""Recommend when to buy a watched product. The first matching rule determines the advice:

``no_price``             no price data is available
``wait_for_restock``     the product is out of stock at every location that reports it
``buy_now``              the current price is below the target
``raise_target``         neither the target price nor a sale is expected within the maximum wait
``buy_before_sold_out``  the risk of no location having stock at the end of the wait is too high
``wait_for_target``      past wait times suggest the target price will be reached in time
``buy_at_next_sale``     the target price is not expected in time, but the next sale is
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import MICROS_PER_DAY, to_day, micros_between
from pricelens.operators.history import max_observed_at, filter_positive_prices
from pricelens.operators.skew import salted_join
from pricelens.operators.stock import STOCK_KEY, stock_readings
from pricelens.operators.timeline import Timeline, next_row
from pricelens.operators.watching import (
    backtest_targets,
    watch_targets,
    watched_history,
)
from pricelens.schemas import HISTORY_ORDER, ITEM_ORDER
from pricelens.sources.scratch import materialize


def best_time_to_buy(
    products: DataFrame,
    history: DataFrame,
    watchlist: DataFrame,
    items: DataFrame,
    max_wait_days: int = 60,
    max_sellout_risk: float = 0.25,
) -> DataFrame:
    """Return the ``advice`` and purchase date for each watched product and target price.

    Advice is computed as of the last observation in the history. Later stock readings are excluded
    so that prices and stock refer to the same point in time. Non-positive prices are excluded as
    data capture errors.
    """
    targets = materialize(watch_targets(products, watchlist))
    watched_prices = materialize(
        watched_history(filter_positive_prices(history), targets)
    )
    as_of = max_observed_at(history)
    availability = _summarize_availability(items.filter(F.col("fetched_at") <= as_of))
    days_above = (
        micros_between("first_at", as_of) / MICROS_PER_DAY - F.col("hours_below") / 24
    )
    days_to_sale = F.col("sale_cycle_days") - F.datediff(
        to_day(as_of), to_day("last_sale_at")
    )

    def wait_within_limit(days: Column) -> Column:
        return F.when(
            days <= max_wait_days, F.greatest(F.round(days).cast("int"), F.lit(1))
        )

    days_to_purchase = F.when(
        F.col("advice").isin("buy_now", "buy_before_sold_out"), 0
    ).when(F.col("advice").isin("wait_for_target", "buy_at_next_sale"), F.col("wait"))
    return (
        salted_join(targets, availability, ["name"], "left")
        .join(
            backtest_targets(watched_prices, targets, history),
            ["product_id", "price_point"],
        )
        .join(_summarize_sale_cycles(watched_prices), "product_id", "left")
        .withColumn(
            "target_wait",
            wait_within_limit(F.try_divide(days_above, F.col("crossings"))),
        )
        .withColumn("wait", F.coalesce("target_wait", wait_within_limit(days_to_sale)))
        .withColumn("sellout_risk", _sellout_risk(F.col("wait")))
        .withColumn("advice", _advice(max_sellout_risk))
        .select(
            "product_id",
            "name",
            "price_point",
            "current_price",
            "crossings",
            "sale_cycle_days",
            "sellout_risk",
            "advice",
            F.date_add(to_day(as_of), days_to_purchase).alias("buy_on"),
        )
    )


def _advice(max_sellout_risk: float) -> Column:
    return (
        F.when(F.col("current_price").isNull(), "no_price")
        .when(F.col("stocked_at") == 0, "wait_for_restock")
        .when(F.col("current_price") < F.col("price_point"), "buy_now")
        .when(F.col("wait").isNull(), "raise_target")
        .when(F.col("sellout_risk") > max_sellout_risk, "buy_before_sold_out")
        .when(F.col("target_wait").isNotNull(), "wait_for_target")
        .otherwise("buy_at_next_sale")
    )


def _summarize_sale_cycles(watched_prices: DataFrame) -> DataFrame:
    """Return each product's current price, latest sale start and mean days between sale starts."""
    is_sale_start = (
        F.col("sale_price").isNotNull() & F.col("before.sale_price").isNull()
    )
    sale_start = F.when(is_sale_start, F.col("observed_at"))
    span_days = F.datediff(to_day(F.max(sale_start)), to_day(F.min(sale_start)))
    return watched_prices.groupBy("product_id").agg(
        F.max(F.struct(*HISTORY_ORDER, "paid"))["paid"].alias("current_price"),
        F.min("observed_at").alias("first_at"),
        F.max(sale_start).alias("last_sale_at"),
        F.try_divide(span_days, F.count(sale_start) - 1).alias("sale_cycle_days"),
    )


def _summarize_availability(items: DataFrame) -> DataFrame:
    """Summarise stock availability for each title.

    Returns the number of locations currently in and out of stock, the fraction of time out of
    stock, and the daily rate of transitions between the two states.
    """
    readings = Timeline.of(
        materialize(stock_readings(items, "title")), STOCK_KEY, ITEM_ORDER
    )
    is_sold_out = F.col("quantity") <= 0
    is_current = F.col("after").isNull()
    days = micros_between("fetched_at", "after.fetched_at") / MICROS_PER_DAY
    n_transitions = F.count_if(is_sold_out != (F.col("after.quantity") <= 0))
    return (
        readings.compute(after=next_row("quantity", "fetched_at"))
        .rows.groupBy(F.col("title").alias("name"))
        .agg(
            F.count_if(is_current & ~is_sold_out).alias("stocked_at"),
            F.count_if(is_current & is_sold_out).alias("sold_out_at"),
            F.try_divide(F.sum(days * is_sold_out.cast("int")), F.sum(days)).alias(
                "out_share"
            ),
            F.try_divide(n_transitions, F.sum(days)).alias("flips_per_day"),
        )
    )


def _sellout_risk(days: Column) -> Column:
    """Estimate the probability that every location is out of stock after ``days``.

    Each location is modelled as an independent two-state Markov chain.
    """
    out_share = F.col("out_share")
    mixing_rate = F.try_divide(F.col("flips_per_day"), 2 * out_share * (1 - out_share))
    decay = F.exp(-F.coalesce(mixing_rate, F.lit(0.0)) * days)
    p_stockout = out_share * (1 - decay)
    return F.round(
        F.pow(p_stockout, "stocked_at") * F.pow(p_stockout + decay, "sold_out_at"), 6
    )
