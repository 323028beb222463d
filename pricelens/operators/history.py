"""Views of the price history, a change log where each row is valid until the product's next row."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day, micros_between, week_start
from pricelens.functions.money import effective_price, float_discount, rounded_discount
from pricelens.functions.text import format_money
from pricelens.operators.timeline import (
    Timeline,
    next_row,
    newest,
    number_rows,
    row_number,
)
from pricelens.schemas import HISTORY_ORDER, PRICES


def build_product_timeline(history: DataFrame, max_rows: int | None = None) -> Timeline:
    """Build a timeline of distinct rows, partitioned by product and ordered by time."""
    return Timeline.of(history, ["product_id"], HISTORY_ORDER, max_rows)


def with_derived_seq(history: DataFrame, is_scan: bool = False) -> DataFrame:
    """Add ``seq``, a row number within each run, to a history that was stored without it.

    The numbering depends only on the values within a run, so it is independent of input order and
    stable when more runs are added. Duplicate rows are preserved. For ``is_scan``, see
    ``number_rows``.
    """
    sort_cols = ["observed_at", "product_id", *PRICES]
    return number_rows(history, sort_cols, "seq", within=["run_id"], is_scan=is_scan)


def max_observed_at(df: DataFrame) -> Column:
    """Return the latest ``observed_at``, used instead of "now" to keep results deterministic."""
    return df.agg(F.max("observed_at")).scalar()


def with_effective_price(prices: DataFrame) -> DataFrame:
    return prices.withColumn("effective_price", effective_price())


def with_discount(prices: DataFrame) -> DataFrame:
    """Add the discount percentage, unrounded as ``discount_raw`` and rounded as ``discount``."""
    return prices.withColumns(
        {"discount_raw": float_discount(), "discount": rounded_discount()}
    )


def filter_positive_prices(history: DataFrame) -> DataFrame:
    """Return the rows with a positive ``effective_price``. The rest are data capture errors."""
    prices = with_effective_price(history)
    return prices.filter(F.col("effective_price") > 0)


def latest_prices(history: DataFrame) -> DataFrame:
    """Return each product's latest row, nulls included, so ended sales are not carried forward."""
    return newest(history, ["product_id"], HISTORY_ORDER)


def closing_prices(history: DataFrame, period_name: str, period: Column) -> DataFrame:
    """Return the latest row per product and ``period``, omitting periods without data.

    The calendar bounds the row count per product, so windows over the result need no skew handling.
    """
    return newest(
        history.withColumn(period_name, period),
        ["product_id", period_name],
        HISTORY_ORDER,
    )


def recent_run_history(
    history: DataFrame, runs: DataFrame, num_runs: int = 2
) -> DataFrame:
    """Return the rows written by the latest ``num_runs`` runs, counting runs that wrote nothing."""
    latest_runs = runs.select("run_id").orderBy(F.desc("run_id")).take(num_runs)
    # Literal IDs enable partition pruning and row group skipping for all other runs.
    return history.filter(F.col("run_id").isin([run.run_id for run in latest_runs]))


def price_series(
    history: DataFrame, as_of: datetime.date, product_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return labelled chart points: one per row up to ``as_of``, plus one forward-filled to it."""
    if product_ids is not None:
        history = history.filter(F.col("product_id").isin(list(product_ids)))
    timeline = (
        build_product_timeline(history)
        .filter(to_day() <= F.lit(as_of))
        .compute(row_no=row_number(), after=next_row("observed_at"))
    )
    dates = F.when(F.col("after").isNull(), F.array(to_day(), F.lit(as_of))).otherwise(
        F.array(to_day())
    )
    return timeline.rows.select(
        "*", F.posexplode(dates).alias("is_carried", "date")
    ).select(
        "product_id",
        (F.col("row_no") + F.col("is_carried")).alias("point_no"),
        "date",
        effective_price().alias("price"),
        F.date_format("date", "MM-dd").alias("date_label"),
        format_money(effective_price()).alias("price_label"),
    )


def price_intervals(history: DataFrame) -> DataFrame:
    """Convert the change log to SCD Type 2 versions, each valid for ``[valid_from, valid_to)``."""
    versions = build_product_timeline(history).compute(
        version=row_number(), after=next_row("observed_at")
    )
    return versions.rows.select(
        "product_id",
        "version",
        *PRICES,
        F.col("observed_at").alias("valid_from"),
        F.col("after.observed_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )


def daily_price_snapshot(history: DataFrame) -> DataFrame:
    """Forward-fill each product's end-of-day prices from its first row, with their age in days."""
    next_day = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    last_day = F.coalesce(F.date_sub(next_day, 1), to_day(max_observed_at(history)))
    return (
        closing_prices(history, "day", to_day())
        .withColumn("held_days", F.datediff(last_day, "day"))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "held_days")))
        .select(
            "product_id",
            F.date_add("day", "age_days").alias("snapshot_date"),
            *PRICES,
            "age_days",
        )
    )


def weekly_price_bars(history: DataFrame) -> DataFrame:
    """Return the open, high, low and close (OHLC) effective price per product and week."""
    point = F.struct(*HISTORY_ORDER, "effective_price")
    return (
        with_effective_price(history)
        .filter(F.col("effective_price").isNotNull())
        .drop(*PRICES)
        .distinct()
        .groupBy("product_id", week_start().alias("week_start"))
        .agg(
            F.min(point)["effective_price"].alias("first_price"),
            F.max("effective_price").alias("high_price"),
            F.min("effective_price").alias("low_price"),
            F.max(point)["effective_price"].alias("last_price"),
            F.count("*").alias("points"),
        )
    )


def price_duration_micros(history: DataFrame) -> Column:
    """Return the microseconds until the next row (``after``), or until the end of ``history``."""
    return micros_between(
        "observed_at", F.coalesce("after.observed_at", max_observed_at(history))
    )


def price_range_summary(history: DataFrame) -> DataFrame:
    """Return each product's lowest, highest, current and time-weighted average effective price."""
    price = F.col("effective_price")
    intervals = build_product_timeline(with_effective_price(history)).compute(
        after=next_row("observed_at")
    )
    latest_low_key = F.when(
        price.isNotNull(), F.struct((-price).alias("lowness"), "observed_at")
    )
    return (
        intervals.rows.withColumn(
            "held", F.when(price.isNotNull(), price_duration_micros(history))
        )
        .groupBy("product_id")
        .agg(
            F.min(price).alias("lowest_price"),
            F.max(latest_low_key)["observed_at"].alias("lowest_at"),
            F.max(price).alias("highest_price"),
            F.max(F.when(F.col("after").isNull(), price)).alias("current_price"),
            F.try_divide(
                F.sum(price.cast("double") * F.col("held")), F.sum("held")
            ).alias("average_price"),
        )
    )
