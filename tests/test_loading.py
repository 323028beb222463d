"""Tests for store loads: written output, input validation and failure recovery."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.jobs import loading, maintenance, reporting, upserts
from pricelens.jobs.loading import Run
from pricelens.operators import catalog, repair
from pricelens.plans import loads
from pricelens.plans.inputs import table
from pricelens.schemas import RUN_COLUMNS, SchemaError
from pricelens.sources.store import Store
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    parse_timestamp,
    create_df,
    run_reference_sql,
    write_tables,
)

STORED_TABLES = {
    "runs": [(1, "ann", "cron")],
    "products": [(1, "Gin", "gin", None, 1), (2, "Rum", "rum", None, 1)],
    "price_history": [
        (1, 10, None, 1, "2024-01-05", 1),
        (90_000, 5, None, 3, "2024-01-05", 1),
    ],
}
LISTINGS = [
    ("Gin", "gin", None, 9, None, "2024-01-04", 1),
    ("Gin", "gin", None, 10, None, "2024-01-05", 2),
    ("Gin", "gin", None, 10, 8, "2024-01-06", 3),
    ("Rum", "rum", None, 20, None, "2024-01-06", 4),
    ("Ale", "beer", "first", 3, None, "2024-01-06", 5),
    ("Ale", "front", "second", 4, None, "2024-01-06", 6),
]


def failing_store(store: Store, failing_table: str) -> Store:
    class FailingStore(Store):
        def write_run(self, table, df, run_id):
            if table == failing_table:
                raise OSError("disk full")
            super().write_run(table, df, run_id)

    return FailingStore(store.spark, store.location, store.base)


def snapshot_store(store: Store) -> dict:
    return {name: collect_sorted_rows(store.read(name)) for name in RUN_COLUMNS}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return Store(spark, write_tables(tmp_path_factory.mktemp("base"), STORED_TABLES))


@pytest.fixture(scope="module")
def listings(spark):
    return create_df(spark, "listings", LISTINGS)


@pytest.fixture(scope="module")
def undisturbed(base, listings, tmp_path_factory):
    store = base.branch(str(tmp_path_factory.mktemp("undisturbed")))
    return store, loading.load_listings(store, listings, Run("bob"))


def test_load_assigns_statuses_and_quarantines_late_listings(undisturbed):
    store, result = undisturbed
    statuses = [
        status for _, status in collect_sorted_rows(result.outcomes, "seq", "status")
    ]
    assert statuses == ["late", "unchanged", "changed", "backfilled", "new", "changed"]
    assert collect_sorted_rows(
        store.read("quarantine"), "run_id", "reason", "seq", "price"
    ) == [(4, "late", 1, 9)]


def test_orphaned_history_ids_are_not_reused(undisturbed):
    store, result = undisturbed
    ale_rows = store.read("products").filter("name = 'Ale'").collect()
    assert [(row.category, row.link, row.first_run_id) for row in ale_rows] == [
        ("beer", "first", 4)
    ]
    assert result.run_id == 4
    assert ale_rows[0].product_id > 90_000


def test_branch_does_not_modify_base_store(base, undisturbed):
    assert base.read("price_history").count() == 2
    assert undisturbed[0].read("price_history").count() == 6


@pytest.mark.parametrize("failing_table", RUN_COLUMNS)
def test_resumed_load_matches_uninterrupted_load(
    base, listings, undisturbed, tmp_path, failing_table
):
    store = base.branch(str(tmp_path))
    with pytest.raises(OSError, match="disk full"):
        loading.load_listings(failing_store(store, failing_table), listings, Run("bob"))
    assert not store.is_finished(4)
    loading.load_listings(store, listings, Run("bob", run_id=4))
    assert loading.load_listings(store, listings, Run("eve", run_id=4)).outcomes is None
    assert snapshot_store(store) == snapshot_store(undisturbed[0])


@pytest.mark.parametrize("run_id", [2, 3])
def test_resume_rejects_superseded_or_finalized_run(base, listings, tmp_path, run_id):
    with pytest.raises(ValueError, match="later runs"):
        loading.load_listings(
            base.branch(str(tmp_path)), listings, Run("bob", run_id=run_id)
        )


def test_latest_price_snapshot_is_used_until_covered_run_is_overwritten(
    spark, tmp_path
):
    def create_history_df(run_id, price):
        return create_df(
            spark, "price_history", [(1, price, None, run_id, f"2024-01-0{run_id}", 1)]
        )

    store = Store(spark, str(tmp_path))
    for run_id in (1, 2):
        store.write_run("price_history", create_history_df(run_id, 10 * run_id), run_id)
    loading.load_listings(
        store, create_df(spark, "listings", LISTINGS[-1:]), Run("bob")
    )
    assert collect_sorted_rows(store.abridged_history(), "run_id", "price") == [
        (2, 20),
        (3, 4),
    ]
    store.write_run("price_history", create_history_df(2, 25), 2)
    assert collect_sorted_rows(store.abridged_history(), "run_id", "price") == [
        (1, 10),
        (2, 25),
        (3, 4),
    ]


def test_run_without_changes_is_still_recorded(base, listings, tmp_path):
    store = base.branch(str(tmp_path))
    loading.load_listings(store, listings.filter("seq = 2"), Run("bob", "cron"))
    assert snapshot_store(store) == snapshot_store(base) | {
        "runs": [(1, "ann", "cron"), (4, "bob", "cron")]
    }


def test_failed_load_writes_no_message(spark, base, awkward_dir, tmp_path):
    store = failing_store(base.branch(f"{tmp_path}/store"), "price_history")
    pages_df = table(spark, awkward_dir, "listing_pages")
    with pytest.raises(OSError, match="disk full"):
        reporting.scrape_to_digest(
            pages_df,
            store,
            f"{tmp_path}/out",
            Run("bob"),
            parse_timestamp("2024-01-01"),
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("new_ids", [[7, 7], [2, 7]])
def test_product_id_collision_raises(spark, base, new_ids):
    new_products_df = create_df(
        spark, "products", [(product_id, "", "", None, 1) for product_id in new_ids]
    )
    with pytest.raises(catalog.ProductIdCollision):
        catalog.check_ids_unused(new_products_df, base.read("products"))


def test_new_ids_are_unique_and_independent_of_row_order(spark, base):
    names_df = spark.range(20_000).select(F.col("id").cast("string").alias("name"))
    first, second = (
        collect_sorted_rows(catalog.assign_product_ids(df, base.read("products")))
        for df in (
            names_df,
            names_df.repartition(5).sortWithinPartitions(F.desc("name")),
        )
    )
    ids = {product_id for _, product_id in first}
    assert first == second
    assert len(ids) == 20_000
    assert min(ids) > 2


def test_new_products_take_attributes_from_first_listing(slicing_spark, awkward_dir):
    actual_df = loads.register_new_products(slicing_spark, awkward_dir).drop(
        "product_id"
    )
    assert_same_rows(actual_df, run_reference_sql(awkward_dir, "unknown_names"))


@pytest.mark.parametrize(
    ("watchlist", "complaint"),
    [
        (pa.table({"name": ["Gin"]}), "price_point is missing"),
        (pa.table({"name": ["Gin"], "price_point": [1.5]}), "price_point is double"),
    ],
)
def test_import_rejects_schema_mismatch(spark, tmp_path, watchlist, complaint):
    source = Store(spark, write_tables(tmp_path / "source", STORED_TABLES))
    pq.write_table(watchlist, tmp_path / "source" / "watchlist.parquet")
    with pytest.raises(SchemaError, match=complaint):
        loading.import_store(source, Store(spark, f"{tmp_path}/target"))
    assert not (tmp_path / "target").exists()


def test_imported_run_can_be_overwritten_independently(spark, base, tmp_path):
    store = Store(spark, str(tmp_path))
    loading.import_store(base, store)
    store.write_run(
        "price_history",
        create_df(spark, "price_history", [(2, 7, 6, 3, "2024-02-01", 1)]),
        3,
    )
    assert collect_sorted_rows(store.read("price_history"), "run_id", "product_id") == [
        (1, 1),
        (3, 2),
    ]


def test_open_raises_for_missing_store_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, f"{tmp_path}/nowhere")


def test_bootstrap_quarantines_invalid_cards_and_requires_empty_store(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    cards_df = table(spark, awkward_dir, "cards")
    loading.bootstrap_store(store, cards_df, Run("bob"))
    errors = collect_sorted_rows(
        run_reference_sql(awkward_dir, "normalize_cards"), "seq", "error"
    )
    assert collect_sorted_rows(store.read("quarantine"), "seq", "reason") == [
        row for row in errors if row[1]
    ]
    with pytest.raises(ValueError, match="not empty"):
        loading.bootstrap_store(store, cards_df, Run("bob"))


def test_repairs_preserve_other_tables_and_are_idempotent(spark, awkward_dir, tmp_path):
    source = Store(spark, awkward_dir)
    merged = Store(spark, f"{tmp_path}/merged")
    compacted = Store(spark, f"{tmp_path}/compacted")
    maintenance.merge_duplicate_products(source, merged)
    assert merged.read("price_history").count() == source.read("price_history").count()
    assert repair.duplicate_product_map(merged.read("products")).isEmpty()
    maintenance.compact_history(merged, compacted)
    history_df = compacted.read("price_history")
    assert_same_rows(repair.compact_history(history_df), history_df)
    for name in ("runs", "watchlist"):
        assert_same_rows(compacted.read(name), source.read(name))


def test_upsert_current_prices_is_idempotent(base, listings, tmp_path):
    first, second = (
        collect_sorted_rows(
            upserts.upsert_current_prices(base, listings, str(tmp_path)).drop("action")
        )
        for _ in range(2)
    )
    assert first == second
    assert [row[:3] for row in first] == [
        ("Ale", 4, None),
        ("Gin", 10, 8),
        ("Rum", 20, None),
    ]
