"""Property tests for price change capture and discount calculations."""

import itertools
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions.money import is_deal, rounded_discount
from pricelens.operators import ingest
from pricelens.operators.catalog import stored_prices
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df

AMOUNTS = st.sampled_from([None, 0, 5])


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    prices=st.lists(st.tuples(AMOUNTS, AMOUNTS), max_size=12),
    split_at=st.integers(0, 12),
)
def test_load_captures_exactly_the_price_changes_for_any_batch_boundary(
    spark, prices, split_at
):
    products = create_df(spark, "products", [(1, "Gin", "gin", None, 1)])
    listings = [
        ("Gin", "gin", None, *pair, "2024-01-01", seq)
        for seq, pair in enumerate(prices)
    ]
    history = []
    for run_id, batch in enumerate((listings[:split_at], listings[split_at:]), 1):
        stored = stored_prices(products, create_df(spark, "price_history", history))
        captured = ingest.capture_price_changes(
            create_df(spark, "listings", batch[::-1]), stored
        )
        history += [
            (1, *prices[seq], run_id, "2024-01-01", seq)
            for seq, status in collect_sorted_rows(captured, "seq", "status")
            if status in ingest.APPENDED_STATUSES
        ]
    assert [row[1:3] for row in history] == [
        pair for pair, _ in itertools.groupby(prices)
    ]


def test_discounts_are_exact_for_small_negative_and_extreme_amounts(spark):
    cents = F.explode(
        F.lit([*range(-40, 201), 330, 440, 749_999_999_999, 999_999_999_999])
    )
    pairs = (
        spark.range(1).select(cents.alias("list_cents")).withColumn("sale_cents", cents)
    )
    discounts = (
        pairs.withColumn("price", F.expr("cast(list_cents * 0.01 AS decimal(12,2))"))
        .withColumn("sale_price", F.expr("cast(sale_cents * 0.01 AS decimal(12,2))"))
        .select("list_cents", "sale_cents", rounded_discount(), is_deal())
    )
    for price, sale_price, discount, deal_flag in collect_sorted_rows(discounts):
        if price == 0:
            assert (discount, deal_flag) == (None, None)
        else:
            exact = 100 - Fraction(100 * sale_price, price)
            assert discount == math.copysign(
                math.floor(abs(exact) + Fraction(1, 2)), exact
            )
            assert deal_flag == (exact > 25)
