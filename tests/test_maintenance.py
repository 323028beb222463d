"""Repair, merge and archive jobs account for every row, even when rerun or interrupted."""

import pytest
from pyspark.sql import functions as F

from pricelens.jobs import maintenance
from pricelens.jobs.loading import Run
from pricelens.sources.archive import Archive, ColdTier
from pricelens.sources.store import Store
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df, write_tables

TABLES = {
    "runs": [(1, "pi", ""), (2, "ann", ""), (3, "pi", "")],
    "products": [
        (1, "Gin", "", None, 1),
        (2, "Trial", "", None, 2),
        (3, "Rum", "", None, 2),
    ],
    "price_history": [
        (1, 10, None, 1, "2024-01-01", 1),
        (1, 10, None, 1, "2024-01-01", 1),
        (1, 99, None, 2, "2024-01-09 23:59:59", 1),
        (2, 5, None, 2, "2024-01-09", 2),
        (3, 7, None, 2, "2024-01-10", 3),
        (1, 10, None, 3, "2024-01-20 12:00", 1),
        (3, 7, None, 3, "2024-01-20", 3),
    ],
}

# Gin's only valid price is superseded by a trial run. Rum is registered twice.
OLD_TRIAL_TABLES = {
    "runs": [(1, "pi", ""), (2, "ann", ""), (3, "pi", ""), (4, "pi", "")],
    "products": [
        (1, "Gin", "", None, 1),
        (2, "Rum", "", None, 1),
        (3, "Rum", "", None, 2),
    ],
    "price_history": [
        (1, 10, None, 1, "2024-01-01", 1),
        (1, 99, None, 2, "2024-01-05", 1),
        (2, 20, None, 1, "2024-01-01", 2),
        (2, 20, None, 1, "2024-01-01", 2),
        (2, 77, None, 2, "2024-01-05", 2),
        (2, 20, None, 3, "2024-01-09", 2),
        (2, 21, None, 3, "2024-01-10", 4),
        (3, 30, None, 2, "2024-01-06", 3),
        (3, 30, None, 3, "2024-01-09", 3),
        (3, 31, None, 4, "2024-02-01", 3),
        (3, 32, None, 4, "2024-06-01", 4),
    ],
}


def splice_an_old_listing(source: Store, target: Store) -> None:
    late_listing_df = create_df(
        source.spark, "listings", [("Gin", "", None, 10, None, "2024-01-03", 1)]
    )
    maintenance.merge_late_listings(source, target, late_listing_df, Run("pi"))


REPAIRS = {
    "retract": lambda *stores: maintenance.retract_runs(*stores, F.col("run_id") == 2),
    "compact": maintenance.compact_history,
    "merge duplicates": maintenance.merge_duplicate_products,
    "merge late": splice_an_old_listing,
}


@pytest.fixture
def source(spark, tmp_path):
    return Store(spark, write_tables(tmp_path / "source", TABLES))


def test_retract_runs_saves_removed_rows_and_is_idempotent(spark, source, tmp_path):
    first_pass = Store(spark, f"{tmp_path}/once")
    second_pass = Store(spark, f"{tmp_path}/twice")
    maintenance.retract_runs(source, first_pass, F.col("run_id") == 2)
    retracted = Store(spark, f"{first_pass.location}/retracted")
    assert collect_sorted_rows(retracted.read("runs"), "run_id") == [(2,)]
    assert collect_sorted_rows(retracted.read("products"), "name", "first_run_id") == [
        ("Trial", 2)
    ]
    assert collect_sorted_rows(retracted.read("price_history"), "run_id", "seq") == [
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
    ]
    assert collect_sorted_rows(first_pass.read("products"), "name", "first_run_id") == [
        ("Gin", 1),
        ("Rum", 3),
    ]

    maintenance.retract_runs(first_pass, second_pass, F.col("run_id") == 2)
    for table in TABLES:
        assert_same_rows(second_pass.read(table), first_pass.read(table))


def test_interrupted_archive_job_can_be_retried(spark, source, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    # Simulate an uncommitted archive write, then an attempt whose target store is never used.
    source.read("price_history").write.parquet(f"{archive.location}/1")
    (tmp_path / "archive/1/_SUCCESS").unlink()
    for attempt in ("abandoned", "target"):
        target = Store(spark, f"{tmp_path}/{attempt}")
        maintenance.archive_history(source, target, archive, retention_days=10)
    assert collect_sorted_rows(archive.read(), "run_id", "seq") == [(1, 1), (1, 1)]
    full_history_df = archive.read().union(target.read("price_history"))
    assert_same_rows(full_history_df, source.read("price_history"))


@pytest.fixture(scope="module")
def old_trial(spark, tmp_path_factory):
    """Return a full store and a copy of it archived with 30-day retention."""
    data_dir = tmp_path_factory.mktemp("old-trial")
    full_store = Store(spark, write_tables(data_dir, OLD_TRIAL_TABLES))
    live_store = Store(spark, f"{data_dir}/live")
    maintenance.archive_history(
        full_store, live_store, Archive(spark, f"{data_dir}/cold"), 30
    )
    return full_store, live_store


@pytest.mark.parametrize("name", REPAIRS)
def test_archive_and_repair_produce_same_tiers_in_either_order(
    old_trial, tmp_path, name
):
    (full_store, archived), spark = old_trial, old_trial[0].spark
    repaired, repaired_then_archived, archived_then_repaired = (
        Store(spark, f"{tmp_path}/{n}") for n in range(3)
    )
    archive = Archive(spark, f"{tmp_path}/archive")
    REPAIRS[name](full_store, repaired)
    maintenance.archive_history(repaired, repaired_then_archived, archive, 30)
    REPAIRS[name](archived, archived_then_repaired)

    assert (
        collect_sorted_rows(ColdTier.of(archived_then_repaired).read())
        == collect_sorted_rows(archive.read())
        != []
    )
    for table in OLD_TRIAL_TABLES:
        assert_same_rows(
            archived_then_repaired.read(table), repaired_then_archived.read(table)
        )
    if name == "retract":
        assert (1, 10) in collect_sorted_rows(
            archived_then_repaired.read("price_history"), "product_id", "price"
        )


def test_archived_store_must_reuse_its_archive(spark, old_trial, tmp_path):
    full_store, archived = old_trial
    rearchived = Store(spark, f"{tmp_path}/later")
    existing_archive = ColdTier.of(archived).archive
    with pytest.raises(ValueError, match="archive is at"):
        maintenance.archive_history(
            archived, rearchived, Archive(spark, f"{tmp_path}/other"), 0
        )
    maintenance.archive_history(archived, rearchived, existing_archive, 0)
    for store in (archived, rearchived, rearchived.branch(f"{tmp_path}/branch")):
        assert_same_rows(
            maintenance.read_full_history(store), full_store.read("price_history")
        )


def test_repair_raises_when_archive_is_missing(spark, source, tmp_path):
    ColdTier(Archive(spark, f"{tmp_path}/elsewhere"), 1, 30).note_in(source)
    with pytest.raises(FileNotFoundError, match="is gone"):
        maintenance.compact_history(source, Store(spark, f"{tmp_path}/target"))


def test_merge_remaps_secondary_ids_and_deduplicates_shared_records(
    slicing_spark, tmp_path
):
    main_tables = TABLES | {"watchlist": [("Gin", 8)]}
    main_tables["price_history"] = [
        *TABLES["price_history"],
        (8, 1, None, 5, "2024-01-01", 1),
    ]
    secondary_tables = {
        "runs": [(0, "bob", ""), (1, "bob", "")],
        "products": [(1, "Ale", "beer", None, 0), (2, "Gin", "other", None, 0)],
        "watchlist": [("Gin", 8), ("Ale", 2)],
        "price_history": [
            (1, 3, None, 0, "2024-01-02", 1),
            (1, 3, None, 1, "2024-01-15", 1),
            (2, 10, None, 0, "2024-01-02", 2),
            (2, 10, None, 1, "2024-01-15", 2),
            (3, 4, None, 1, "2024-01-15", 3),
        ],
    }
    main = Store(slicing_spark, write_tables(tmp_path / "main", main_tables))
    secondary = Store(
        slicing_spark, write_tables(tmp_path / "second", secondary_tables)
    )
    merged = Store(slicing_spark, f"{tmp_path}/merged")
    maintenance.merge_stores(main, secondary, merged)

    def read_id_map(name: str) -> list[tuple]:
        return collect_sorted_rows(
            slicing_spark.read.parquet(f"{merged.location}/{name}_id_map.parquet")
        )

    assert read_id_map("run") == [(0, 6), (1, 7)] and merged.next_run_id() == 8
    assert read_id_map("product") == [(1, 9, False), (2, 1, True), (3, 10, False)]
    assert collect_sorted_rows(merged.read("runs")) == [
        *TABLES["runs"],
        (6, "bob", ""),
        (7, "bob", ""),
    ]
    assert collect_sorted_rows(merged.read("products")) == [
        *TABLES["products"],
        (9, "Ale", "beer", None, 6),
    ]
    assert collect_sorted_rows(merged.read("watchlist")) == [("Ale", 2), ("Gin", 8)]
    gin_rows = [(1, 1), (1, 2), (1, 7)]
    other_rows = [(2, 2), (3, 2), (3, 3), (8, 5), (9, 6), (9, 7), (10, 7)]
    assert (
        collect_sorted_rows(merged.read("price_history"), "product_id", "run_id")
        == gin_rows + other_rows
    )
