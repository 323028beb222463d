"""Validate sketches and models against exact results and holdout data."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.models import categories, forecasts, panel_index, segments
from pricelens.plans import market
from pricelens.plans.inputs import table, tables
from pricelens.plans.registry import load_reference_sql
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.effort import measure_workload
from tests.support.tables import create_df, parse_date, run_sql

WITH_BOTH_DATASETS = pytest.mark.parametrize("source", ["medium_dir", "awkward_dir"])

# Ground truth for the last 14 days, for products that already had a price at the cutoff.
LAST_14_DAYS_SQL = f"""
    WITH cut AS (SELECT max(observed_at)::DATE - 14 AS cut_off FROM price_history),
    payable AS (FROM ({load_reference_sql("history_with_discount")}), cut WHERE paid > 0),
    days AS (
        SELECT product_id, n, arg_max(paid, (observed_at, run_id, seq)) AS paid
        FROM payable, range(15) AS offsets(n)
        WHERE observed_at::DATE <= cut_off + n::INT
        GROUP BY product_id, n
    ), products AS (
        SELECT product_id, arg_min(paid, n) AS price_now, avg(paid) FILTER (n > 0)::DOUBLE AS actual
        FROM days GROUP BY product_id HAVING min(n) = 0
    )
    SELECT *, EXISTS (FROM payable WHERE product_id = products.product_id
                      AND observed_at::DATE > cut_off AND paid <= 0.95 * price_now) AS dropped
    FROM products
"""


def mean_log_error(predicted, actual) -> float:
    return np.abs(np.log(np.array(predicted, float) / np.array(actual, float))).mean()


@WITH_BOTH_DATASETS
def test_discount_quantile_rank_error_is_within_half_a_percent(
    request, slicing_spark, source
):
    data_dir = request.getfixturevalue(source)
    exact = run_sql(
        data_dir,
        f"""SELECT category, list(discount_raw ORDER BY discount_raw)
            FROM ({load_reference_sql("history_steps")}) JOIN ({load_reference_sql("product_categories")})
            USING (product_id) WHERE discount_raw IS NOT NULL GROUP BY category""",
    )
    estimates = collect_sorted_rows(market.discount_quantiles(slicing_spark, data_dir))
    for (category, values), row in zip(
        collect_sorted_rows(exact), estimates, strict=True
    ):
        assert row[:2] == (category, len(values))
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), row[2:], strict=True
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert (
                values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6
            )


@WITH_BOTH_DATASETS
def test_rolling_reach_approximates_exact_distinct_count_per_day(
    request, spark, source
):
    data_dir = request.getfixturevalue(source)
    exact = run_sql(
        data_dir,
        f"""SELECT day, count(DISTINCT product_id),
                   count(DISTINCT product_id) FILTER (sale_price IS NOT NULL)
            FROM ({load_reference_sql("history_days")})
            LEFT JOIN price_history ON observed_at::DATE BETWEEN day - 29 AND day GROUP BY day""",
    )
    estimates = collect_sorted_rows(market.rolling_sale_reach(spark, data_dir))
    for row, (day, *counts) in zip(estimates, collect_sorted_rows(exact), strict=True):
        assert row == (day, *(pytest.approx(count, rel=0.03) for count in counts))


def test_price_index_is_null_for_week_without_product_overlap(spark):
    prices = [(1, 10, "01"), (1, 11, "08"), (2, 50, "09"), (2, 100, "22"), (3, 7, "15")]
    rows = [
        (product_id, price, None, 1, f"2024-01-{day}", int(day))
        for product_id, price, day in prices
    ]
    assert collect_sorted_rows(
        panel_index.panel_price_index(create_df(spark, "price_history", rows))
    ) == [
        (parse_date("2024-01-01"), 1, 100),
        (parse_date("2024-01-08"), 2, pytest.approx(110)),
        (parse_date("2024-01-15"), 1, None),
        (parse_date("2024-01-22"), 1, pytest.approx(220)),
    ]


def test_categories_depend_only_on_names_and_training_labels(spark, awkward_dir):
    products_df = table(spark, awkward_dir, "products")
    masked_category = F.when(F.col("product_id") % 5 == 0, "held-out").otherwise(
        F.col("category")
    )
    baseline, relabelled = (
        collect_sorted_rows(categories.predict_category(df), "product_id", "predicted")
        for df in (
            products_df,
            products_df.withColumn("category", masked_category).repartition(3),
        )
    )
    assert baseline == relabelled
    assert {predicted for _, predicted in baseline} <= {"gin", "Gin", "rum"}


def test_predicts_high_cardinality_categories(spark):
    rows = [
        (n, f"Kind{n // 5} Maker{n % 701}", f"kind-{n // 5}", None, 1)
        for n in range(7_500)
    ]
    predictions_df = categories.predict_category(create_df(spark, "products", rows))
    actual = set(collect_sorted_rows(predictions_df, "label", "predicted"))
    assert actual == {(f"kind-{n}", f"kind-{n}") for n in range(1_500)}


def test_drop_forecast_meets_auc_threshold(spark, medium_dir):
    predictions_df = forecasts.price_drop_forecast(
        table(spark, medium_dir, "price_history")
    )
    pdf = predictions_df.toPandas()
    pairwise_diffs = np.subtract.outer(
        *(pdf.probability[pdf.dropped == label].values for label in (True, False))
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.75
    assert forecasts.area_under_roc(predictions_df).first()[0] == pytest.approx(auc)


def test_price_forecast_outperforms_naive_baseline(spark, medium_dir):
    predictions_df = forecasts.price_forecast(table(spark, medium_dir, "price_history"))
    pdf = predictions_df.toPandas()
    errors = [
        mean_log_error(predicted, pdf.actual)
        for predicted in (pdf.forecast, pdf.price_now)
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert list(forecasts.forecast_error(predictions_df).first()) == pytest.approx(
        errors
    )


def test_price_forecast_trains_on_year_old_windows(spark):
    # Ten half-price sales lasted one day each, 26 two-week windows before another sale starts.
    start = parse_date("2024-12-08") - datetime.timedelta(26 * 14)
    changes = [
        (sale, start + datetime.timedelta(n))
        for sale, n in ((None, -70), (5, 0), (None, 1))
    ]
    rows = [
        (product_id, 10, sale, 1, str(day), 0)
        for product_id in range(10)
        for sale, day in changes
    ]
    rows += [(10, 10, None, 1, "2024-09-29", 0), (10, 10, 5, 1, "2024-12-08", 0)]
    rows += [(11, 10, None, 1, "2024-12-22", 0)]
    predictions_df = forecasts.price_forecast(create_df(spark, "price_history", rows))
    assert predictions_df.filter("product_id = 10").first().forecast == pytest.approx(
        10, rel=0.01
    )


def max_rows_per_task(spark, monkeypatch, model) -> int:
    """Return the max shuffle rows read per task for 3,000 rows per core and a target of 1,000."""
    monkeypatch.setattr(forecasts, "_ROWS_PER_TASK", 1_000, raising=False)
    history_df = spark.range(3_000 * spark.sparkContext.defaultParallelism).selectExpr(
        "id DIV 10 AS product_id",
        "CAST(10 + id % 7 AS decimal(12,2)) AS price",
        "CAST(NULL AS decimal(12,2)) AS sale_price",
        "1L AS run_id",
        "CAST(date_add('2024-01-01', CAST(id % 10 * 5 AS int)) AS timestamp_ntz) AS observed_at",
        "id AS seq",
    )
    return measure_workload(
        spark, lambda: model(history_df).collect()
    ).most_rows_dealt_to_a_task


def test_drop_forecast_scales_partition_count_with_input_size(spark, monkeypatch):
    assert max_rows_per_task(spark, monkeypatch, forecasts.price_drop_forecast) < 2_000


def test_price_forecast_scales_partition_count_with_input_size(spark, monkeypatch):
    assert max_rows_per_task(spark, monkeypatch, forecasts.price_forecast) < 2_000


@pytest.mark.parametrize(
    "model", [forecasts.price_drop_forecast, forecasts.price_forecast]
)
def test_forecasts_do_not_leak_data_after_cutoff(spark, small_dir, model):
    history_df = table(spark, small_dir, "price_history")
    cutoff = history_df.agg(F.date_sub(F.max("observed_at").cast("date"), 14)).first()[
        0
    ]
    is_after_cutoff = F.col("observed_at").cast("date") > cutoff
    modified_df = history_df.withColumn(
        "sale_price", F.when(is_after_cutoff, 1).otherwise(F.col("sale_price"))
    )
    baseline_forecast_df, modified_forecast_df = (
        model(df).drop("dropped", "actual")
        for df in (history_df, modified_df.repartition(3))
    )
    assert_same_rows(baseline_forecast_df, modified_forecast_df)


def test_identical_products_share_one_segment(spark):
    history_df = create_df(
        spark, "price_history", [(i, 5, 4, 1, "2024-01-01", i) for i in range(7)]
    )
    assert set(
        collect_sorted_rows(segments.pricing_segments(history_df), "segment")
    ) == {(0,)}


def test_warns_when_segments_do_not_converge(spark, small_dir):
    with pytest.warns(RuntimeWarning, match="not settled"):
        segments.pricing_segments(
            table(spark, small_dir, "price_history"), max_passes=0
        )
