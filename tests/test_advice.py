"""Tests for best-time-to-buy advice, with a synthetic product for each advice type."""

import datetime
import json

from pyspark.sql import functions as F

from pricelens.operators.advice import best_time_to_buy
from pricelens.operators.feed import parse_feed_items
from pricelens.plans import bargains, inputs
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    parse_timestamp,
    create_df,
    run_reference_sql,
    run_sql,
    write_tables,
)

START = parse_timestamp("2024-01-01")


def day(offset: int) -> datetime.datetime:
    return START + datetime.timedelta(offset)


# Per product: (day, sale price) changes at a list price of 20, target price and daily stock levels.
MONTHLY_SALES = [
    (0, None),
    (20, 12),
    (25, None),
    (50, 12),
    (55, None),
    (80, 12),
    (85, None),
]
CASES = {
    "no_price": ([(0, 0), (90, -5)], 15, []),
    "wait_for_restock": ([(0, 10)], 15, [3, 0]),
    # This product only sells out the day after the price history ends.
    "buy_now": ([(0, None), (100, 10)], 15, [0, *[3] * 10, 0]),
    "raise_target": ([(0, None), (99, 0)], 15, [3, 3]),
    "buy_before_sold_out": (MONTHLY_SALES, 15, [3, 0, 0, 3, 0, 3]),
    "wait_for_target": (MONTHLY_SALES, 15, [3, 3, 3]),
    "buy_at_next_sale": (MONTHLY_SALES, 5, []),
}


def test_returns_expected_advice_and_buy_date_per_scenario(spark, tmp_path):
    tables = {
        "products": [],
        "price_history": [],
        "watchlist": [],
        "feed_responses": [],
    }
    for product_id, (name, (changes, target, stock)) in enumerate(CASES.items()):
        tables["products"].append((product_id, name, "gin", None, 1))
        tables["watchlist"] += [(name, target), (name, target), (name, None)]
        tables["price_history"] += [
            (product_id, 20, sale, product_id, day(n), n) for n, sale in changes
        ]
        for n, quantity in enumerate(stock):
            body = json.dumps(
                {"products": [{"id": product_id, "title": name, "quantity": quantity}]}
            )
            tables["feed_responses"].append(
                (100 * product_id + n, [product_id], 200, body, 1, day(90 + n))
            )
    advice_df = bargains.best_time_to_buy(spark, write_tables(tmp_path, tables))

    # Three sales in 85 days above the target give an expected wait of 28 days.
    # The sale cycle is 30 days.
    expected_days = {
        "buy_now": 100,
        "buy_before_sold_out": 100,
        "wait_for_target": 128,
        "buy_at_next_sale": 110,
    }
    assert collect_sorted_rows(advice_df, "name", "advice", "buy_on") == [
        (name, name, day(expected_days[name]).date() if name in expected_days else None)
        for name in sorted(CASES)
    ]


def test_returns_advice_for_every_target_on_edge_case_data(slicing_spark, awkward_dir):
    advice = bargains.best_time_to_buy(slicing_spark, awkward_dir).toArrow()
    columns = ("product_id", "price_point", "crossings")
    positive_prices = run_sql(
        awkward_dir, "FROM price_history WHERE coalesce(sale_price, price) > 0"
    )
    backtest = run_reference_sql(
        awkward_dir, "watchlist_backtest", price_history=positive_prices
    )
    assert collect_sorted_rows(advice, *columns) == collect_sorted_rows(
        backtest, *columns
    )
    assert set(advice["advice"].to_pylist()) <= set(CASES)
    assert all(
        0 <= risk <= 1 for risk in advice["sellout_risk"].drop_null().to_pylist()
    )


def test_advice_predicts_target_hits_in_holdout_period(spark, medium_dir):
    products_df, history_df, watchlist_df = inputs.tables(
        spark, medium_dir, "products", "price_history", "watchlist"
    )
    is_held_out = F.col("observed_at").cast("date") > F.lit(datetime.date(2024, 10, 22))
    empty_items_df = parse_feed_items(create_df(spark, "feed_responses"))
    advice_df = best_time_to_buy(
        products_df, history_df.filter(~is_held_out), watchlist_df, empty_items_df
    )
    min_price = F.min(F.coalesce("sale_price", "price")).alias("lowest")
    holdout_df = history_df.filter(is_held_out).groupBy("product_id").agg(min_price)
    hit_rate = F.count_if(F.col("lowest") < F.col("price_point")) / F.count("*")
    hit_rates = dict(
        collect_sorted_rows(
            advice_df.join(holdout_df, "product_id", "left")
            .groupBy("advice")
            .agg(hit_rate)
        )
    )
    assert hit_rates["wait_for_target"] >= 0.7
    assert hit_rates["raise_target"] <= 0.2
