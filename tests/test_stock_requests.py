"""Tests that deal and watchlist-hit items are requested once per location, in sized batches."""

import json

from pricelens.jobs import reporting
from pricelens.operators.stock_requests import RequestOptions, batch_into_requests
from pricelens.plans.inputs import tables
from pricelens.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_tables

DAY = "2024-01-01"
TABLES = {
    "products": [
        (n, name, "", None, 1) for n, name in enumerate(["Hit", "Deal", "Dear", "Bare"])
    ],
    "price_history": [
        (n, 20, sale, 1, DAY, n) for n, sale in enumerate([None, 10, 15, 5])
    ],
    "watchlist": [
        ("Hit", 21),
        ("Hit", 21),
        ("Hit", 3),
        ("Dear", 15),
        ("Bare", None),
        (None, 99),
    ],
    "product_items": [
        (0, 11),
        (0, 11),
        (0, 12),
        (1, 12),
        (1, 13),
        (1, 14),
        (2, 15),
        (3, None),
    ],
    "feed_responses": [
        (1, [13, 11, 11, 15], 200, None, 7, DAY),
        (2, [12, None], 503, None, 7, DAY),
        (3, [12], 200, None, 9, DAY),
        (4, [], 200, None, 8, DAY),
    ],
}


def test_builds_requests_and_reports_products_without_item_id(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", TABLES)
    output_dir = f"{tmp_path}/out"
    inputs = tables(spark, input_dir, "product_items", "feed_responses")
    options = RequestOptions('"quoted".example', default_location=9, size=2)
    store = Store(spark, input_dir)
    requests = collect_sorted_rows(
        reporting.plan_stock_requests(store, *inputs, output_dir, options)
    )
    assert [row[:3] for row in requests] == [
        (7, 1, [11, 12]),
        (7, 2, [13]),
        (9, 1, [12, 14]),
    ]
    assert json.loads(requests[0][3]) == {
        "ids": [11, 12],
        "fulfillment_type": "pickup",
        "location_id": 7,
        "shopify_shop_domain": '"quoted".example',
    }
    missing_item_id_df = spark.read.parquet(f"{output_dir}/without_item_id")
    assert collect_sorted_rows(missing_item_id_df) == [(3, "Bare", None, False, True)]


def test_skewed_location_has_no_partial_batches_at_slice_boundaries(slicing_spark):
    item_locations = slicing_spark.range(5_003).selectExpr(
        "-id AS item_id", "id DIV 5000 AS location_id"
    )
    requests = collect_sorted_rows(
        batch_into_requests(item_locations, RequestOptions("shop.example", 0, size=7))
    )
    item_ids = list(range(-4_999, 1))
    expected = [(0, n // 7 + 1, item_ids[n : n + 7]) for n in range(0, 5_000, 7)]
    assert [row[:3] for row in requests] == [
        *expected,
        (1, 1, [-5_002, -5_001, -5_000]),
    ]
