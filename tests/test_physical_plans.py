"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from pricelens.operators import advice, feed, watching
from pricelens.operators.deals import new_watchlist_hits
from pricelens.operators.skew import SPLIT_ABOVE_SETTING, salted_join
from pricelens.plans.inputs import tables
from pricelens.plans.registry import get_named_queries


@pytest.fixture
def plan_of(slicing_spark, small_dir, capsys):
    def explain(name: str) -> str:
        get_named_queries()[name](slicing_spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_latest_prices_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of("latest_prices")
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["flag_price_gouging", "top_deals_per_category"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))


def test_recent_runs_filter_is_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [In(run_id" in plan_of("recent_run_history")


def test_indicator_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<sale_price:decimal(12,2)>" in plan_of(
        "percent_discounted"
    )


@pytest.mark.parametrize("name", ["parse_product_feed", "feed_field_drift"])
def test_response_bodies_are_scanned_once_and_not_shuffled(plan_of, name, monkeypatch):
    monkeypatch.setattr(feed, "use_all_cores", lambda df, _: df)
    plan = plan_of(name)
    assert plan.count("Location: ") == 1
    assert not re.search(r"\) Exchange\nInput .*\bbody#", plan)


@pytest.fixture
def products(slicing_spark):
    """Return skewed products (a third share one name), with AQE and auto-broadcast disabled."""
    session = slicing_spark.newSession()
    session.conf.set(SPLIT_ABOVE_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(30_000).selectExpr(
        "id AS product_id", "string(if(id % 3 = 0, 0, id)) AS name", "'' AS link"
    )


@pytest.fixture
def watchlist(products):
    return products.selectExpr("name", "CAST(9 AS decimal(12,2)) AS price_point")


def rows_per_task(joined) -> list[int]:
    return [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_watchlist_joins_distribute_skewed_key_across_partitions(products, watchlist):
    prices = {"c_price": 10, "c_sale_price": 5, "p_price": 10, "p_sale_price": 10}
    changes = products.withColumns(
        {name: F.lit(price) for name, price in prices.items()}
    )
    joined_dfs = watching.watch_targets(products, watchlist), new_watchlist_hits(
        changes, watchlist
    )
    for row_counts in map(rows_per_task, joined_dfs):
        assert sum(row_counts) == 30_000 and max(row_counts) < 7_000


def test_alert_and_advice_joins_distribute_skewed_key(
    products, watchlist, small_dir, monkeypatch
):
    joined_dfs = []

    def salted_join_spy(left_df, right_df, keys, *args, **kwargs):
        joined = salted_join(left_df, right_df, keys, *args, **kwargs)
        if keys == ["name"]:
            joined_dfs.append(joined)
        return joined

    for module in (watching, advice):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    listings = products.selectExpr(
        "name",
        "8.00 AS price",
        "5.00 AS sale_price",
        "TIMESTAMP_NTZ '2025-01-01' AS observed_at",
    )
    history, responses = tables(
        products.sparkSession, small_dir, "price_history", "feed_responses"
    )
    watching.daily_watchlist_hits(listings, watchlist)
    advice.best_time_to_buy(
        products, history, watchlist, feed.parse_feed_items(responses)
    )
    assert len(joined_dfs) == 4
    for row_counts in map(rows_per_task, joined_dfs):
        assert sum(row_counts) == 30_000 and max(row_counts) < 7_000
