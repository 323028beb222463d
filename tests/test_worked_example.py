"""End-to-end tests that load three small runs into an empty store and check hand-computed values."""

from decimal import Decimal

import pytest

from pricelens.jobs.loading import Run, load_listings
from pricelens.operators import deals, history, indicators, trends
from pricelens.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df, parse_date

DAYS = ("2024-01-01", "2024-01-02", "2024-01-04")
# Product name -> (list price, sale price) for each of the three runs, or None if not listed.
PRICE_OBSERVATIONS = {
    "Alpha": [(20, None), (20, None), (20, None)],
    "Bravo": [(40, None), (40, None), (40, "29.40")],
    "Charlie": [None, (30, None), (45, 30)],
    "Delta": [None, (50, None), (60, 45)],
    "Echo": [(10, None), (10, 5), (10, None)],
    "Foxtrot": [("4.40", "3.30"), None, None],
    "Golf": [(None, None), (None, None), (None, None)],
    "Hotel": [(100, "74.90"), None, None],
    "India": [None, None, (0, 0)],
}
WATCHLIST = [
    ("Alpha", "20.00"),
    ("Alpha", "20.01"),
    ("Bravo", 30),
    ("Bravo", 35),
    ("Echo", 6),
    ("Golf", 99),
    ("Zulu", 10),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    statuses = []
    for run_index, day in enumerate(DAYS):
        listings = [
            (name, "gin", None, *prices[run_index], f"{day} 09:00", seq)
            for seq, (name, prices) in enumerate(PRICE_OBSERVATIONS.items())
            if prices[run_index]
        ]
        load_result = load_listings(
            store, create_df(spark, "listings", listings), Run("ann")
        )
        statuses += [
            status for (status,) in collect_sorted_rows(load_result.outcomes, "status")
        ]
    return store, statuses


@pytest.fixture(scope="module")
def products(loaded):
    return loaded[0].read("products")


@pytest.fixture(scope="module")
def prices(loaded):
    return loaded[0].read("price_history")


@pytest.fixture(scope="module")
def runs(loaded):
    return loaded[0].read("runs")


def test_only_changes_are_stored(loaded, products, prices, runs):
    assert sorted(loaded[1]) == ["changed"] * 5 + ["new"] * 9 + ["unchanged"] * 5
    assert (products.count(), prices.count()) == (9, 14)
    assert collect_sorted_rows(runs) == [
        (run_id, "ann", "manual") for run_id in (1, 2, 3)
    ]


def test_watchlist_hit_requires_price_strictly_below_target(spark, products, prices):
    hits = deals.watchlist_hits(
        products, prices, create_df(spark, "watchlist", WATCHLIST)
    )
    assert collect_sorted_rows(hits, "name", "price", "price_point") == [
        ("Alpha", 20, Decimal("20.01")),
        ("Bravo", Decimal("29.40"), 30),
        ("Bravo", Decimal("29.40"), 35),
    ]


def test_top_deals_filters_on_unrounded_discount_and_sorts_descending(products, prices):
    actual = [
        (row.name, row.discount) for row in deals.top_deals(products, prices).collect()
    ]
    assert actual == [("Charlie", 33), ("Bravo", 27), ("Hotel", 25)]


@pytest.mark.parametrize(
    ("threshold", "count"), [(24.99, 5), (25.1, 2), (26.5, 1), (40, 0)]
)
def test_deal_threshold_is_configurable(products, prices, threshold, count):
    assert deals.top_deals(products, prices, threshold).count() == count


def test_price_changes_use_last_two_runs_unless_overridden(products, prices, runs):
    def get_gouging_flags(last_runs):
        changes = deals.price_changes(products, prices, runs, last_runs)
        return collect_sorted_rows(
            deals.flag_price_gouging(changes), "name", "gouge_type"
        )

    assert history.recent_run_history(prices, runs).count() == 8
    assert get_gouging_flags(2) == [("Charlie", 1), ("Delta", 2), ("Echo", None)]
    assert get_gouging_flags(None) == [("Bravo", None), *get_gouging_flags(2)]
    assert get_gouging_flags(1) == []


def test_latest_changes_skips_unchanged_rows_but_price_changes_does_not(spark):
    prices = [(1, 30, None), (1, 45, 30), (1, 45, 30), (2, 10, None), (2, 10, None)]
    rows = [(*row, run_id, DAYS[0], 1) for run_id, row in enumerate(prices)]
    products_df = create_df(
        spark, "products", [(1, "Kilo", "", None, 0), (2, "Lima", "", None, 3)]
    )
    history_df = create_df(spark, "price_history", rows)
    changes = deals.latest_changes(products_df, history_df)
    assert collect_sorted_rows(
        deals.flag_price_gouging(changes), "name", "gouge_type"
    ) == [("Kilo", 1)]

    all_runs = create_df(spark, "runs", [(run_id, "pi", "") for run_id in range(5)])
    with_uncommitted_df = history_df.union(
        create_df(spark, "price_history", [(2, 7, None, 9, DAYS[0], 1)])
    )
    for last_runs in (1000, None):
        changes = deals.price_changes(
            products_df, with_uncommitted_df, all_runs, last_runs
        )
        assert collect_sorted_rows(changes, "product_id", "c_price", "p_price") == [
            (1, 45, 45),
            (2, 10, 10),
        ]


def test_kpi_values_and_bands(prices):
    assert collect_sorted_rows(indicators.kpi_bands(prices)) == [
        ("average_discount", 31, "orange"),
        ("percent_discounted", 50, "green"),
    ]


@pytest.mark.parametrize(
    ("sale_price", "value", "band"),
    [
        ("75.51", 24, "red"),
        ("75.50", 25, "orange"),
        ("50.51", 49, "orange"),
        ("50.50", 50, "green"),
    ],
)
def test_kpi_bands_use_rounded_value(spark, sale_price, value, band):
    history_df = create_df(
        spark, "price_history", [(1, 100, sale_price, 1, DAYS[0], 1)]
    )
    assert collect_sorted_rows(indicators.kpi_bands(history_df))[0] == (
        "average_discount",
        value,
        band,
    )


def test_daily_sale_share_skips_days_without_rows(prices):
    assert [tuple(row) for row in trends.daily_sale_share(prices).collect()] == [
        (parse_date(DAYS[0]), 6, 2, Decimal("33.33")),
        (parse_date(DAYS[1]), 3, 1, Decimal("33.33")),
        (parse_date(DAYS[2]), 5, 4, Decimal("80.00")),
    ]


def test_price_series_forward_fills_last_price_to_end_date(products, prices):
    product_id = products.filter("name = 'Echo'").first().product_id
    series = history.price_series(prices, parse_date("2024-01-10"), [product_id])
    assert collect_sorted_rows(series, "point_no", "date_label", "price_label") == [
        (1, "01-01", "$10.00"),
        (2, "01-02", "$5.00"),
        (3, "01-04", "$10.00"),
        (4, "01-10", "$10.00"),
    ]
