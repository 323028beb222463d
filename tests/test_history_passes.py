"""Full-history jobs limit scans and shuffles, and handle edge cases and skewed keys correctly."""

import datetime
import itertools
import random

import pytest

from pricelens.jobs import maintenance
from pricelens.operators import merging, sales
from pricelens.operators.skew import SPLIT_ABOVE_SETTING
from pricelens.sources.store import Store
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.effort import measure_workload
from tests.support.tables import create_df

ROWS = 20_000


@pytest.fixture(scope="module")
def cutting_spark(spark):
    """Return a session that splits keys with over 1,000 rows and has AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set(SPLIT_ABOVE_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def long_history(session):
    """Build a history in ten time-ordered partitions. Run 1 and product 0 each have 20% of rows."""
    return session.range(ROWS, numPartitions=10).selectExpr(
        "if(id % 5 = 0, 0, id % 499 + 1) AS product_id",
        "CAST(10 + id % 7 AS decimal(12,2)) AS price",
        "CAST(if(id % 3 = 0, 9, NULL) AS decimal(12,2)) AS sale_price",
        f"if(id < {ROWS // 5}, 1, id DIV 200) AS run_id",
        "timestampadd(MINUTE, 10 * id, TIMESTAMP_NTZ '2024-01-01') AS observed_at",
        "id AS seq",
    )


def generate_edge_case_history(seed: int, count: int) -> list[tuple]:
    """Generate rows with nulls in every column but ``seq``, tied timestamps and duplicates."""
    rng = random.Random(seed)
    dates = [
        f"2024-{month:02}-{day:02}"
        for month in (1, 3, 4, 5, 9)
        for day in (1, 2, 29, 30)
    ]
    rows = [
        (
            rng.choice([None, 1, 1, rng.randrange(2, 60)]),
            rng.choice([None, 0, 8, 8, rng.randrange(5, 40)]),
            rng.choice([None, None, None, rng.randrange(-1, 30)]),
            rng.choice([None, 1, 1, rng.randrange(2, 40)]),
            rng.choice([None, *dates]),
            seed * count + seq,
        )
        for seq in range(count)
    ]
    return rows + rng.choices(rows, k=count // 10)


def assert_numbered_by_run(imported_df, history_df):
    columns = ("run_id", "observed_at", "product_id", "price", "sale_price")
    runs = itertools.groupby(
        collect_sorted_rows(history_df, *columns), key=lambda row: row[0]
    )
    expected = [(*row, seq) for _, rows in runs for seq, row in enumerate(rows, 1)]
    assert collect_sorted_rows(imported_df, *columns, "seq") == sort_rows(expected)


def round_trip_history(history_df, store_dir):
    store = Store(history_df.sparkSession, str(store_dir))
    store.write_settled("price_history", history_df)
    return store.read("price_history")


def group_history_by_product(history_df) -> list[list[tuple]]:
    """Return each product's distinct rows in time order, with the two price columns last."""
    columns = ("product_id", "observed_at", "run_id", "seq", "price", "sale_price")
    rows = collect_sorted_rows(history_df.distinct(), *columns)
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


def assert_prior_lows(discounts_df, history_df, days=30):
    def is_in_window(ended_at, observed_at) -> bool:
        if ended_at is None or observed_at is None:
            return ended_at == observed_at
        return ended_at > observed_at - datetime.timedelta(days)

    expected = []
    for product_rows in group_history_by_product(history_df):
        prior_prices = []
        for (*_, price, sale_price), row in itertools.pairwise(product_rows):
            effective_price = price if sale_price is None else sale_price
            if effective_price is not None and effective_price > 0:
                prior_prices.append((row[1], effective_price))
            if sale_price is None and row[-1] is not None:
                window_prices = (
                    prior
                    for ended_at, prior in prior_prices
                    if is_in_window(ended_at, row[1])
                )
                expected.append((*row[:4], min(window_prices, default=None)))
    actual = collect_sorted_rows(
        discounts_df, "product_id", "observed_at", "run_id", "seq", "prior_low"
    )
    assert actual == sort_rows(expected)


def test_skewed_product_does_not_reshuffle_other_products(cutting_spark, tmp_path):
    history_df = round_trip_history(long_history(cutting_spark), tmp_path)
    path = f"{tmp_path}/discounts"
    workload = measure_workload(
        cutting_spark, lambda: sales.true_discounts(history_df).write.parquet(path)
    )
    assert_prior_lows(cutting_spark.read.parquet(path), history_df)
    assert workload.rows_read < 5.5 * ROWS
    assert workload.rows_moved < 2.5 * ROWS
    assert workload.most_rows_dealt_to_a_task < ROWS / 5


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
@pytest.mark.parametrize(("count", "days"), [(0, 30), (1500, 30), (1500, 1)])
def test_prior_lows_match_python_reference_on_edge_cases(request, session, count, days):
    history_df = create_df(
        request.getfixturevalue(session),
        "price_history",
        generate_edge_case_history(2, count),
    )
    assert_prior_lows(sales.true_discounts(history_df, days), history_df, days)


def test_merge_scans_main_history_only_for_interleaving(cutting_spark, tmp_path):
    main, secondary, merged = (
        Store(cutting_spark, f"{tmp_path}/{name}") for name in "abc"
    )
    tables = {"runs": [(99, "pi", "")], "products": [(499, "Gin", "", None, 99)]}
    for store, table in itertools.product((main, secondary), tables):
        store.write_settled(table, create_df(cutting_spark, table, tables[table]))
    main.write_settled("price_history", long_history(cutting_spark))
    secondary.write_settled(
        "price_history", main.read("price_history").filter("seq = 498")
    )
    workload = measure_workload(
        cutting_spark, lambda: maintenance.merge_stores(main, secondary, merged)
    )
    assert merged.read("price_history").count() == ROWS
    assert workload.rows_read < 4.5 * ROWS


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
@pytest.mark.parametrize("counts", [(0, 0), (0, 300), (1500, 0), (1500, 300)])
def test_interleave_compacts_only_products_in_both_stores(request, session, counts):
    histories = generate_edge_case_history(3, counts[0]), generate_edge_case_history(
        4, counts[1]
    )
    main_df, secondary_df = (
        create_df(request.getfixturevalue(session), "price_history", rows)
        for rows in histories
    )
    shared_ids = {row[0] for row in histories[0]} & {row[0] for row in histories[1]} - {
        None
    }
    expected = [
        row
        for product_rows in group_history_by_product(main_df.union(secondary_df))
        for prev_row, row in itertools.pairwise([(), *product_rows])
        if row[0] not in shared_ids or row[-2:] != prev_row[-2:]
    ]
    actual = group_history_by_product(
        merging.interleave_histories(main_df, secondary_df)
    )
    assert list(itertools.chain(*actual)) == expected


def test_skewed_product_is_compacted_when_secondary_has_only_its_last_row(
    cutting_spark,
):
    rows = [(1, 5, None, 1, "2024-01-01", seq) for seq in range(ROWS)]
    main_df = create_df(cutting_spark, "price_history", rows)
    secondary_df = create_df(
        cutting_spark, "price_history", [(1, 6, None, 2, "2024-01-02", 0)]
    )
    assert collect_sorted_rows(
        merging.interleave_histories(main_df, secondary_df), "run_id", "seq"
    ) == [(1, 0), (2, 0)]


@pytest.mark.parametrize(
    ("listed", "others", "highest"),
    [
        ([], [], 0),
        ([None], [-3], -3),
        ([-2], [None, -3], -2),
        ([4], [4, 1], 4),
        ([4], [9, 9], 9),
    ],
)
def test_get_max_id_handles_orphaned_and_missing_ids(spark, listed, others, highest):
    def create_ids_df(values):
        return spark.createDataFrame([(value,) for value in values], "run_id bigint")

    assert (
        merging.get_max_id(create_ids_df(listed + others), create_ids_df(listed))
        == highest
    )
