"""Forecast each product's price drop probability and mean price for the next two weeks.

The history is split into 14-day periods, counted back from its last day. The last period is held
out. The models are trained to predict each earlier period from the preceding one and then applied
to the holdout period, so every forecast can be compared with the actual outcome.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.operators.history import max_observed_at, filter_positive_prices
from pricelens.operators.skew import count_rows, repartition_at_least
from pricelens.schemas import HISTORY_ORDER
from pricelens.sources.scratch import materialize

HORIZON_DAYS = 14
DROP_PERCENT = 5

# Period 0 is held out, so period -1 is the last one a forecast may use.
_CUTOFF_PERIOD = -1
# Buckets with fewer training examples are unreliable and fall back to a no-change forecast.
_MIN_EXAMPLES = 5
# Limits partition size, since each task sorts and groups its history rows in memory several times.
_ROWS_PER_TASK = 300_000


def price_drop_forecast(history: DataFrame) -> DataFrame:
    """Return each product's ``probability`` of a 5% price drop and whether it ``dropped``."""
    drop_log_odds = F.log(F.col("drop_rate") / (1 - F.col("drop_rate")))
    on_sale = F.col("on_sale").cast("double")
    features = {
        "habit": drop_log_odds,
        "is_on_sale": on_sale,
        "habit_on_sale": drop_log_odds * on_sale,
        "above_usual": _clamp(-F.col("gap"), 0.0, 0.5),
        "below_usual": _clamp(F.col("gap"), 0.0, 0.5),
        "calm": F.log1p("days_held"),
        "just_dropped": F.col("just_dropped"),
        "dropped_before": F.col("dropped_before"),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(_build_examples(history).withColumns(features))
    training = examples.filter(F.col("fortnight") < _CUTOFF_PERIOD).withColumn(
        "label", F.col("dropped").cast("double")
    )
    holdout = examples.filter(F.col("fortnight") == _CUTOFF_PERIOD)
    if 0 < (training.agg(F.avg("label")).first()[0] or 0) < 1:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-2
        )
        holdout = estimator.fit(training).transform(holdout)
    else:
        # Without both classes in the training data, fall back to each product's past drop rate.
        holdout = holdout.withColumn("prediction", F.col("drop_rate"))
    return holdout.select(
        "product_id",
        "price_now",
        "dropped",
        F.round("prediction", 6).alias("probability"),
    )


def area_under_roc(forecasts: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the predicted ``probability`` against the ``dropped`` label."""
    score_counts = forecasts.groupBy("probability").agg(
        F.count_if("dropped").cast("double").alias("drops"),
        F.count_if(~F.col("dropped")).alias("others"),
    )
    # Probabilities are rounded to six decimals, which bounds the size of this unpartitioned window.
    negatives_below = (
        F.sum("others").over(Window.orderBy("probability")) - F.col("others") / 2
    )
    return score_counts.withColumn("wins", F.col("drops") * negatives_below).agg(
        F.try_divide(F.sum("wins"), F.sum("drops") * F.sum("others")).alias(
            "area_under_roc"
        )
    )


def price_forecast(history: DataFrame) -> DataFrame:
    """Return each product's ``forecast`` and ``actual`` mean price for the holdout period.

    The forecast applies the median log price change of past examples in the same feature bucket.
    Most prices don't change at all, and using the mean change would mispredict all of those.
    """
    bucket_cols = {
        "on_sale": F.col("on_sale"),
        "gap_step": F.round(_clamp(F.col("gap"), -5.0, 5.0) * 20),
        "held_step": F.least(F.floor(F.log(3.0, F.col("days_held") + 1)), F.lit(3)),
        "habit_step": F.floor(F.col("drop_rate") * 3),
    }
    examples = _build_examples(history).withColumns(bucket_cols)
    log_change = F.round(
        _clamp(F.log(F.col("actual") / F.col("price_now")), -5.0, 5.0), 2
    )
    # Features and changes are discretized, so neither this window nor the model grows with the data.
    bucket_window = Window.partitionBy(*bucket_cols)
    median_changes = (
        examples.filter(F.col("fortnight") < _CUTOFF_PERIOD)
        .groupBy(*bucket_cols, log_change.alias("move"))
        .count()
        .withColumn("up_to", F.sum("count").over(bucket_window.orderBy("move")))
        .withColumn("examples", F.sum("count").over(bucket_window))
        .filter(
            (2 * F.col("up_to") >= F.col("examples"))
            & (F.col("examples") >= _MIN_EXAMPLES)
        )
        .groupBy(*bucket_cols)
        .agg(F.min("move").alias("move"))
    )
    forecast = F.col("price_now") * F.exp(F.coalesce("move", F.lit(0.0)))
    return (
        examples.filter(F.col("fortnight") == _CUTOFF_PERIOD)
        .join(F.broadcast(median_changes), list(bucket_cols), "left")
        .select("product_id", "price_now", "actual", forecast.alias("forecast"))
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and of a no-change baseline."""
    return forecasts.agg(
        F.avg(F.abs(F.log("forecast") - F.log("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.log("price_now") - F.log("actual"))).alias("unchanged_error"),
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Build end-of-period features for each product, labelled with the next period's outcome."""
    # Every window in this module is bounded, as a product has at most one row per day or period.
    window = Window.partitionBy("product_id").orderBy("fortnight")

    def is_price_drop(low: Column, base_price: Column) -> Column:
        return F.coalesce(low * 100 <= base_price * (100 - DROP_PERCENT), F.lit(False))

    just_dropped = is_price_drop(
        F.col("low"), F.greatest(F.lag("price_now").over(window), "mean")
    )
    # Additive smoothing keeps the rate strictly between 0 and 1.
    drop_rate = (F.sum("just_dropped").over(window) + 0.5) / (
        F.row_number().over(window) + 1
    )
    regular_price = F.last("regular_price", ignorenulls=True).over(window)
    return materialize(
        _aggregate_biweekly_prices(history)
        .withColumn("just_dropped", just_dropped.cast("int"))
        .select(
            "product_id",
            "fortnight",
            "price_now",
            "on_sale",
            "days_held",
            "just_dropped",
            F.lag("just_dropped", default=0).over(window).alias("dropped_before"),
            drop_rate.alias("drop_rate"),
            F.log(F.coalesce(regular_price, "price_now") / F.col("price_now")).alias(
                "gap"
            ),
            F.lead("mean").over(window).alias("actual"),
            is_price_drop(F.lead("low").over(window), F.col("price_now")).alias(
                "dropped"
            ),
        )
        .filter(F.col("fortnight") <= _CUTOFF_PERIOD)
    )


def _aggregate_biweekly_prices(history: DataFrame) -> DataFrame:
    """Compute each product's closing, lowest and mean price per period since it was first seen."""

    def to_period(day_col: str) -> Column:
        return F.ceil(F.col(day_col) / HORIZON_DAYS)

    next_day = F.lead("day", default=1).over(
        Window.partitionBy("product_id").orderBy("day")
    )
    price_intervals = (
        _aggregate_daily_prices(history)
        .select("product_id", "day", "low", "close.effective_price", "close.on_sale")
        .withColumn("until", next_day - 1)
        .withColumn(
            "fortnight", F.explode(F.sequence(to_period("day"), to_period("until")))
        )
    )
    price = F.col("effective_price")
    period_end = F.col("fortnight") * HORIZON_DAYS
    days = (
        F.least("until", period_end)
        - F.greatest("day", period_end - HORIZON_DAYS + 1)
        + 1
    )
    return price_intervals.groupBy("product_id", "fortnight").agg(
        F.max_by(price, "day").alias("price_now"),
        F.max_by("on_sale", "day").alias("on_sale"),
        F.min(period_end - F.col("day")).alias("days_held"),
        F.min(F.when(to_period("day") == F.col("fortnight"), F.col("low"))).alias(
            "low"
        ),
        F.min(F.when(~F.col("on_sale"), price)).alias("regular_price"),
        (F.sum(price * days.cast("int")).cast("double") / HORIZON_DAYS).alias("mean"),
    )


def _aggregate_daily_prices(history: DataFrame) -> DataFrame:
    """Compute each product's daily ``close`` and ``low``, evenly partitioned by product."""
    # Day offsets are relative to the last day of the history, which is day 0.
    day = F.datediff(to_day(), to_day(max_observed_at(history)))
    state = F.struct(
        *HISTORY_ORDER, "effective_price", F.isnotnull("sale_price").alias("on_sale")
    )
    prices = filter_positive_prices(history).select(
        "product_id",
        day.alias("day"),
        # Salt with the partition ID so that a hot (product, day) key doesn't land in a single task.
        F.spark_partition_id().alias("part"),
        state.alias("close"),
        F.col("effective_price").alias("low"),
    )
    min_partitions = count_rows(history) / _ROWS_PER_TASK
    keys = ("product_id", "day", "part")
    aggs = F.max("close").alias("close"), F.min("low").alias("low")
    partials = (
        repartition_at_least(prices, min_partitions, *keys).groupBy(*keys).agg(*aggs)
    )
    return (
        repartition_at_least(partials, min_partitions, "product_id")
        .groupBy("product_id", "day")
        .agg(*aggs)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
