"""Find current deals, watchlist hits and recent price changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.money import (
    DEAL_THRESHOLD,
    effective_price,
    exact_discount,
    gouge_type,
    is_deal,
    prices_differ,
    rounded_discount,
)
from pricelens.functions.text import normalize_category
from pricelens.operators.history import (
    build_product_timeline,
    max_observed_at,
    latest_prices,
    filter_positive_prices,
    recent_run_history,
)
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import newest, previous_row
from pricelens.schemas import HISTORY_ORDER, PRICES
from pricelens.sources.scratch import materialize


def current_deals(
    products: DataFrame, history: DataFrame, min_discount: float = DEAL_THRESHOLD
) -> DataFrame:
    """Return products currently more than ``min_discount`` percent off, in no particular order."""
    # Filter after selecting the latest row; otherwise expired sales would be returned.
    deals = latest_prices(history).filter(is_deal(min_discount))
    return deals.join(products, "product_id").select(
        "product_id",
        "name",
        "category",
        "link",
        *PRICES,
        rounded_discount().alias("discount"),
    )


def top_deals(
    products: DataFrame, history: DataFrame, min_discount: float = DEAL_THRESHOLD
) -> DataFrame:
    """Return all current deals, largest discount first.

    Filtering and sorting use the unrounded discount, so 25.1 passes a threshold of 25 even though
    it is reported as 25.
    """
    deals = current_deals(products, history, min_discount).drop("category")
    return deals.orderBy(exact_discount().desc(), "product_id")


def top_deals_per_category(
    products: DataFrame,
    history: DataFrame,
    top_n: int = 10,
    min_discount: float = DEAL_THRESHOLD,
) -> DataFrame:
    """Return the ``top_n`` deals in each category, with the category's total deal count."""
    deals = current_deals(products, history, min_discount).withColumn(
        "category", normalize_category()
    )
    deal_counts = deals.groupBy("category").agg(F.count("*").alias("category_deals"))
    # Spark applies the top-N limit per partition before the shuffle, so skewed categories are safe.
    rank_window = Window.partitionBy("category").orderBy(
        exact_discount().desc(), "product_id"
    )
    return (
        deals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(deal_counts, "category")
        .select(
            "category",
            "place",
            "product_id",
            "name",
            *PRICES,
            "discount",
            "category_deals",
        )
    )


def watchlist_hits(
    products: DataFrame, history: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Join each watchlist row by name to products currently priced strictly below its target."""
    prices = latest_prices(history).select(
        "product_id", effective_price().alias("price")
    )
    return (
        salted_join(watchlist, products.join(prices, "product_id"), ["name"])
        .filter(F.col("price") < F.col("price_point"))
        .select("product_id", "name", "link", "price", "price_point")
    )


def price_changes(
    products: DataFrame,
    history: DataFrame,
    runs: DataFrame,
    lookback_runs: int | None = 2,
) -> DataFrame:
    """Return each product's current (``c_``) and previous (``p_``) prices within the latest runs.

    The two may be equal. ``lookback_runs=None`` includes all runs. Unchanged prices aren't stored,
    so a limited lookback misses a change that follows a period of stable prices.
    """
    if lookback_runs is None:
        run_history = salted_join(
            history, runs.select("run_id"), ["run_id"], "left_semi"
        )
    else:
        run_history = recent_run_history(history, runs, lookback_runs)
    return _get_last_two_prices(products, run_history.distinct())


def latest_changes(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return each product's latest change, regardless of age, in the ``price_changes`` schema.

    Rows with unchanged prices are skipped, so the current and previous prices always differ.
    """
    # The latest change is between the two most recently seen distinct (price, sale_price) pairs.
    return _get_last_two_prices(
        products, newest(history, ["product_id", *PRICES], HISTORY_ORDER)
    )


def run_changes(products: DataFrame, history: DataFrame, run_id: int) -> DataFrame:
    """Return products that were first priced or had a net price change in the given run.

    The schema is that of ``price_changes`` plus ``is_first``. Previous prices have no lookback
    limit, so no change is missed.
    """
    is_current_run = F.col("run_id") == run_id
    record = F.struct(*HISTORY_ORDER, *PRICES)
    price_pairs = (
        history.filter(F.col("run_id") <= run_id)
        .groupBy("product_id")
        .agg(
            F.max(record).alias("now"),
            F.max(F.when(~is_current_run, record)).alias("before"),
        )
        .select(
            "product_id", "now.*", "before", F.col("before").isNull().alias("is_first")
        )
        .filter(F.col("is_first") | prices_differ("before"))
        .withColumns({f"p_{column}": F.col("before")[column] for column in PRICES})
        .withColumnsRenamed({column: f"c_{column}" for column in PRICES})
    )
    changes = products.join(price_pairs, "product_id")
    return changes.select(
        "product_id",
        "name",
        "link",
        "is_first",
        *_price_columns("c"),
        *_price_columns("p"),
    )


def new_watchlist_hits(changes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return watchlist hits in ``run_changes`` output, excluding those already below the target."""
    was_below = effective_price("p_price", "p_sale_price") < F.col("price_point")
    return (
        salted_join(materialize(changes), watchlist.distinct(), ["name"])
        .withColumn("price", effective_price("c_price", "c_sale_price"))
        .filter(
            (F.col("price") < F.col("price_point"))
            & ~F.coalesce(was_below, F.lit(False))
        )
        .select("product_id", "name", "link", "price", "price_point")
    )


def flag_price_gouging(changes: DataFrame) -> DataFrame:
    """Add ``gouge_type`` to ``price_changes`` output to flag misleading sales."""
    return changes.withColumn(
        "gouge_type", gouge_type("c_price", "c_sale_price", "p_price")
    )


def price_moves(history: DataFrame) -> DataFrame:
    """Return the rows where the effective price changed from ``old_price`` to ``new_price``."""
    timeline = build_product_timeline(filter_positive_prices(history)).compute(
        before=previous_row("effective_price")
    )
    return timeline.rows.select(
        "product_id",
        *HISTORY_ORDER,
        F.col("before.effective_price").alias("old_price"),
        F.col("effective_price").alias("new_price"),
    ).filter(F.col("old_price") != F.col("new_price"))


def recent_price_drops(
    products: DataFrame, history: DataFrame, days: int = 7
) -> DataFrame:
    """Return products whose latest change was a drop within ``days`` days, flagging record lows."""
    last_changes = (
        price_moves(history)
        .groupBy("product_id")
        .agg(
            F.max(F.struct(*HISTORY_ORDER, "old_price", "new_price")).alias("last"),
            # Every earlier price appears as the old_price of some change.
            F.min("old_price").alias("earlier_low"),
        )
        .select("product_id", "last.*", "earlier_low")
    )
    is_recent = F.datediff(to_day(max_observed_at(history)), to_day()) < days
    drop_percent = F.round(exact_discount("old_price", "new_price"), 2).cast(
        "decimal(5,2)"
    )
    return (
        last_changes.filter(is_recent & (F.col("new_price") < F.col("old_price")))
        .join(products, "product_id")
        .select(
            "product_id",
            "name",
            F.col("observed_at").alias("dropped_at"),
            "old_price",
            "new_price",
            drop_percent.alias("drop_percent"),
            (F.col("new_price") < F.col("earlier_low")).alias("record_low"),
        )
    )


def _get_last_two_prices(products: DataFrame, history: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("product_id").orderBy(
        *map(F.desc, HISTORY_ORDER)
    )
    # Spark keeps two rows per product in each partition before the shuffle, so hot keys are safe.
    ranked = history.withColumn("recency", F.row_number().over(recency_window))
    last_two = ranked.filter(F.col("recency") <= 2)
    pivot_exprs = [
        F.max(F.when(F.col("recency") == recency, F.col(column))).alias(
            f"{prefix}_{column}"
        )
        for recency, prefix in enumerate("cp", 1)
        for column in PRICES
    ]
    price_pairs = last_two.groupBy("product_id").agg(
        F.count("*").alias("rows"), *pivot_exprs
    )
    changes = products.join(price_pairs.filter(F.col("rows") == 2), "product_id")
    return changes.select(
        "product_id", "name", "link", *_price_columns("c"), *_price_columns("p")
    )


def _price_columns(prefix: str) -> list[Column]:
    """Return the current (``c``) or previous (``p``) price, sale price and discount columns."""
    price, sale_price = (F.col(f"{prefix}_{column}") for column in PRICES)
    return [
        price,
        sale_price,
        rounded_discount(price, sale_price).alias(f"{prefix}_discount"),
    ]
