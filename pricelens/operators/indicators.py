"""The two headline KPIs: the percentage of rows on sale and the average discount.

Both weight every input row equally, so frequently repriced products are overrepresented when the
input is the change log. Pass ``latest_prices`` to compute the KPIs on current prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import month_start
from pricelens.functions.money import float_discount, round_percent
from pricelens.operators.catalog import product_categories
from pricelens.operators.history import build_product_timeline

METRICS = ("percent_discounted", "average_discount")

# Inclusive lower bound of each traffic-light band. Anything lower is red.
GREEN_THRESHOLD = 50
ORANGE_THRESHOLD = 25

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def headline_indicators(history: DataFrame) -> DataFrame:
    """Return one row with both KPIs as whole percentages; a KPI with no eligible rows is null."""
    sale_percent = F.try_divide(
        F.count("sale_price").cast("decimal(19,0)") * 100, F.count("*")
    )
    # Cast to nine decimal places, or float error could round a mean of exactly 26.5 either way.
    avg_discount = F.avg(float_discount()).cast("decimal(38,9)")
    return history.agg(
        round_percent(sale_percent).alias("percent_discounted"),
        round_percent(avg_discount).alias("average_discount"),
    )


def percent_discounted(history: DataFrame) -> DataFrame:
    """Return the percentage of rows that have a sale price."""
    return headline_indicators(history).select("percent_discounted")


def average_discount(history: DataFrame) -> DataFrame:
    """Return the unweighted mean discount of the rows on sale."""
    return headline_indicators(history).select("average_discount")


def band(value: Column) -> Column:
    """Map a KPI value to its traffic-light colour, or to null if the value is null."""
    return (
        F.when(value >= GREEN_THRESHOLD, "green")
        .when(value >= ORANGE_THRESHOLD, "orange")
        .when(value.isNotNull(), "red")
    )


def kpi_bands(history: DataFrame) -> DataFrame:
    """Return one row per KPI, with its value and band."""
    kpis = headline_indicators(history).unpivot([], list(METRICS), "metric", "value")
    return kpis.withColumn("band", band(F.col("value")))


def category_kpi_rollup(products: DataFrame, history: DataFrame) -> DataFrame:
    """Compute both KPIs, unrounded, by category and month, with subtotals and a grand total."""
    # Pre-aggregate per product to reduce skew before the join and the cube's 4x row expansion.
    product_months = history.groupBy("product_id", month_start().alias("month")).agg(
        F.count("*").alias("rows"),
        F.count("sale_price").alias("sale_rows"),
        F.count(float_discount()).alias("discounts"),
        F.sum(float_discount()).alias("discount_total"),
    )
    levels = F.lit(["category_month", "category", "month", "all"])
    return (
        product_months.join(product_categories(products), "product_id")
        .cube("category", "month")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("rows").alias("history_rows"),
            F.count_distinct("product_id").alias("product_count"),
            (100 * F.sum("sale_rows") / F.sum("rows")).alias("percent_discounted"),
            F.try_divide(F.sum("discount_total"), F.sum("discounts")).alias(
                "average_discount"
            ),
        )
        .select("level", "category", "month", "history_rows", "product_count", *METRICS)
    )


def discount_quantiles(
    products: DataFrame, history: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate discount quantiles per category, with relative rank error up to ``1 / accuracy``."""
    discounts = history.withColumn("discount", float_discount())
    sales = (
        build_product_timeline(discounts)
        .filter(F.col("discount").isNotNull())
        .join(product_categories(products))
    )
    approx_quantiles = F.percentile_approx(
        "discount", list(QUANTILES.values()), accuracy
    )
    return sales.rows.groupBy("category").agg(
        F.count("*").alias("sale_rows"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
