"""Sale and price trends over time.

Rows are first aggregated to one per product and period, so each window partition holds at most one
row per calendar day or month, regardless of the size of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day, month_start
from pricelens.functions.money import effective_price, float_discount, percentage
from pricelens.operators.catalog import product_categories
from pricelens.operators.deals import price_moves
from pricelens.operators.history import closing_prices, max_observed_at

# 2**14 registers give distinct counts a standard error below one percent.
_HLL_PRECISION_BITS = 14


def with_sale_percentage(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "sale_percentage", percentage("sale_products", "total_products")
    )


def daily_sale_share(history: DataFrame) -> DataFrame:
    """Compute the share of each day's observed products that were on sale, ordered by date."""
    counts = (
        history.groupBy(to_day().alias("sale_date"), "product_id")
        .agg(F.bool_or(F.col("sale_price").isNotNull()).alias("on_sale"))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("total_products"),
            F.count_if("on_sale").alias("sale_products"),
        )
    )
    return with_sale_percentage(counts).orderBy("sale_date")


def catalog_sale_share(history: DataFrame) -> DataFrame:
    """Compute the share of all products seen to date that were on sale at the end of each day.

    Uses running totals of new products and net sale starts to avoid exploding products by day.
    """
    on_sale = F.col("sale_price").isNotNull().cast("int")
    was_on_sale = F.lag(on_sale).over(Window.partitionBy("product_id").orderBy("day"))
    daily_deltas = (
        closing_prices(history.drop("price"), "day", to_day())
        .select("day", on_sale.alias("now"), was_on_sale.alias("before"))
        .groupBy("day")
        .agg(
            F.count_if(F.col("before").isNull()).alias("arrivals"),
            F.sum(F.col("now") - F.coalesce("before", F.lit(0))).alias("net_sales"),
        )
    )
    day_window = Window.orderBy("day")
    totals = daily_deltas.select(
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day").alias("until"),
        F.sum("arrivals").over(day_window).alias("total_products"),
        F.sum("net_sales").over(day_window).alias("sale_products"),
    )
    sale_date = F.explode(F.sequence("day", "until")).alias("sale_date")
    return with_sale_percentage(
        totals.select(sale_date, "total_products", "sale_products")
    )


def rolling_sale_reach(history: DataFrame, days: int = 30) -> DataFrame:
    """Estimate, for each day, the distinct products observed and on sale in the last ``days`` days.

    Each day is summarized by two HyperLogLog sketches, so no product IDs are shuffled.
    """
    sale_product_id = F.when(F.col("sale_price").isNotNull(), F.col("product_id"))
    sketches = history.groupBy(to_day().alias("day")).agg(
        F.hll_sketch_agg("product_id", _HLL_PRECISION_BITS).alias("logged_products"),
        F.hll_sketch_agg(sale_product_id, _HLL_PRECISION_BITS).alias("sale_products"),
    )
    # Extend each row across any following gap longer than the window so that every date appears.
    # The row does not contribute to the counts for those extra dates.
    newest_first = Window.orderBy(F.desc("day"))
    range_end = F.greatest(F.date_add("day", days - 1), F.lag("day").over(newest_first))
    in_window = F.datediff("end_date", "day") < days

    def estimate_distinct(name: str) -> Column:
        merged = F.hll_union_agg(
            F.when(in_window, F.col(name)), allowDifferentLgConfigK=True
        )
        return F.hll_sketch_estimate(merged).alias(name)

    return (
        sketches.withColumn(
            "until", F.least(range_end, F.max("day").over(newest_first))
        )
        .withColumn("end_date", F.explode(F.sequence("day", "until")))
        .groupBy("end_date")
        .agg(estimate_distinct("logged_products"), estimate_distinct("sale_products"))
    )


def category_price_index(products: DataFrame, history: DataFrame) -> DataFrame:
    """Compute a chained monthly index per category from products priced in consecutive months."""
    month_window = Window.partitionBy("product_id").orderBy("since")
    log_price = F.when(effective_price() > 0, F.log(effective_price()))
    end_month = F.coalesce(
        F.add_months(F.lead("since").over(month_window), -1),
        month_start(max_observed_at(history)),
    )
    price_intervals = closing_prices(history, "since", month_start()).select(
        "product_id",
        "since",
        end_month.alias("until"),
        log_price.alias("log_price"),
        (log_price - F.lag(log_price).over(month_window)).alias("log_ratio"),
    )
    # Pre-aggregate products with the same category and price interval before exploding to months.
    cohorts = (
        price_intervals.join(product_categories(products), "product_id")
        .groupBy("category", "since", "until")
        .agg(
            F.count("log_price").alias("priced"),
            F.count("log_ratio").alias("repriced"),
            F.sum("log_ratio").alias("log_ratios"),
        )
        .withColumn(
            "month", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH")))
        )
    )
    is_first_month = F.col("month") == F.col("since")
    matched_count = F.sum(
        F.when(is_first_month, F.col("repriced")).otherwise(F.col("priced"))
    )
    mean_log_ratio = F.try_divide(
        F.sum(F.when(is_first_month, F.col("log_ratios"))), matched_count
    )
    log_index = F.sum("log_ratio").over(Window.partitionBy("category").orderBy("month"))
    return (
        cohorts.groupBy("category", "month")
        .agg(
            matched_count.alias("matched"),
            F.coalesce(mean_log_ratio, F.lit(0.0)).alias("log_ratio"),
        )
        .select(
            "category",
            "month",
            "matched",
            F.exp("log_ratio").alias("monthly_ratio"),
            (100 * F.exp(log_index)).alias("price_index"),
        )
    )


def weekday_price_pattern(products: DataFrame, history: DataFrame) -> DataFrame:
    """Count price drops and rises by category and weekday (Monday is 1), with the mean drop."""
    is_drop = F.col("new_price") < F.col("old_price")
    product_stats = (
        price_moves(history)
        .groupBy("product_id", (F.weekday(to_day()) + 1).alias("weekday"))
        .agg(
            F.count_if(is_drop).alias("drops"),
            F.count_if(~is_drop).alias("rises"),
            F.sum(F.when(is_drop, float_discount("old_price", "new_price"))).alias(
                "percents"
            ),
        )
    )
    category_drops = F.sum("drops").over(Window.partitionBy("category"))
    return (
        product_stats.join(product_categories(products), "product_id")
        .groupBy("category", "weekday")
        .agg(*(F.sum(name).alias(name) for name in ("drops", "rises", "percents")))
        .select(
            "category",
            "weekday",
            "drops",
            "rises",
            F.try_divide("drops", category_drops).alias("drop_share"),
            F.try_divide("percents", "drops").alias("mean_drop_percent"),
        )
    )
