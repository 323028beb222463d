"""Repair a store by writing a corrected copy.

The source is only read, so it stays available throughout. The copy's ``runs`` table is written last:
once it exists, the copy is complete and readers and loads can switch to it.

Repairing an archived store covers both the live and cold tiers, since an old row can determine a
current price. The copy gets its own archive, in its ``archive`` folder, with the most recent
retention period. Archiving and repairing therefore produce the same rows in either order.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.jobs.loading import Run
from pricelens.operators import merging, repair
from pricelens.operators.ingest import register_run
from pricelens.schemas import RUN_COLUMNS, STORE_TABLES
from pricelens.sources import files
from pricelens.sources.archive import Archive, ColdTier
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.scratch import materialize
from pricelens.sources.store import Store
from pricelens.sources.tables import table_path, write_table


@dataclass(frozen=True)
class BackfillResult:
    """The run ID assigned to late-arriving listings, and the affected products."""

    run_id: int
    affected: DataFrame


def read_full_history(store: Store) -> DataFrame:
    """Read the store's price history, including archived rows."""
    live = store.read("price_history")
    cold_tier = ColdTier.of(store)
    if cold_tier is None:
        return live
    # An aborted archive job may have archived rows that are still live.
    return live.unionByName(
        materialize(repair.subtract_history(cold_tier.read(), live))
    )


def compact_history(source: Store, target: Store) -> None:
    """Drop duplicate and unchanged history rows, and compact the per-run folders into one."""
    _rewrite_store(source, target, repair.compact_history(read_full_history(source)))


def merge_duplicate_products(source: Store, target: Store) -> DataFrame:
    """Deduplicate products by name, and return the ``product_id_map`` written to ``target``."""
    products = source.read("products")
    id_map = write_table(
        repair.duplicate_product_map(products),
        table_path(target.location, "product_id_map"),
    )
    history = repair.reassign_history(read_full_history(source), id_map)
    _rewrite_store(
        source, target, history, products=repair.drop_merged_products(products, id_map)
    )
    return id_map


def merge_late_listings(
    source: Store, target: Store, listings: DataFrame, run: Run
) -> BackfillResult:
    """Backfill the history with late-arriving listings that a normal load would reject."""
    runs = source.read("runs")
    products = source.read("products")
    history = read_full_history(source)
    run_id = source.next_run_id()
    late_listings = materialize(repair.late_listings(listings, products, history))
    run_row, late_rows = register_run(
        runs, late_listings, run.username, run.context, run_id
    )
    affected_ids = materialize(late_listings.select("product_id").distinct())
    history = repair.insert_late_history(history, late_rows, affected_ids)
    _rewrite_store(source, target, history, runs=runs.unionByName(run_row))
    return BackfillResult(run_id, affected_ids)


def retract_runs(source: Store, target: Store, condition: Column) -> None:
    """Roll back the runs whose row in ``runs`` matches ``condition``.

    Rows removed from the three tables are written to the ``retracted`` folder in ``target``.
    """
    runs = source.read("runs")
    products = source.read("products")
    history = read_full_history(source)
    is_removed = F.col("is_removed")
    runs = runs.withColumn("is_removed", F.coalesce(condition, F.lit(False)))
    run_ids = runs.filter(is_removed).select("run_id")
    history = materialize(repair.retract_history(history, run_ids))
    products = materialize(
        repair.retract_products(products, history.filter(~is_removed), run_ids)
    )

    flagged = {"runs": runs, "products": products, "price_history": history}
    retracted_store = Store(target.spark, f"{target.location}/retracted")
    removed = ((table, df.filter(is_removed)) for table, df in flagged.items())
    run_in_parallel(
        source.spark,
        *(partial(retracted_store.write_settled, *item) for item in removed),
    )
    _rewrite_store(
        source,
        target,
        **{table: df.filter(~is_removed) for table, df in flagged.items()},
    )


def merge_stores(primary: Store, secondary: Store, target: Store) -> None:
    """Merge two independent stores whose run and product IDs may collide.

    Primary IDs are preserved. Secondary runs are renumbered to follow all primary runs, and products
    are matched by name. The resulting ``run_id_map`` and ``product_id_map`` are written to ``target``.
    """
    base = _read_full_tables(primary)
    incoming = _read_full_tables(secondary)
    max_run_id = merging.get_max_id(_get_run_ids(base), base["runs"].select("run_id"))
    old_run_ids = materialize(_get_run_ids(incoming).distinct())
    min_run_id = old_run_ids.agg(F.least(F.min("old_id"), F.lit(1))).first()[0]
    offset = max_run_id + 1 - min_run_id
    for table, column in RUN_COLUMNS.items():
        incoming[table] = incoming[table].withColumn(column, F.col(column) + offset)
    run_id_map = old_run_ids.withColumn("new_id", F.col("old_id") + offset)
    write_table(run_id_map, table_path(target.location, "run_id_map"))

    products = incoming["products"]
    history = incoming["price_history"]
    id_map = merging.build_product_id_map(
        base["products"], base["price_history"], products, history
    )
    id_map = write_table(id_map, table_path(target.location, "product_id_map"))
    remapped = materialize(repair.reassign_history(history, id_map))
    new_rows = {
        "runs": incoming["runs"],
        "products": merging.added_products(products, id_map),
        "watchlist": incoming["watchlist"].exceptAll(base["watchlist"]),
        "quarantine": incoming["quarantine"],
    }
    merged = {
        table: base[table].union(new_rows[table])
        for table in new_rows
        if secondary.has(table)
    }
    _rewrite_store(
        primary,
        target,
        merging.interleave_histories(base["price_history"], remapped),
        **merged,
    )


def archive_history(
    source: Store, target: Store, archive: Archive, retention_days: int
) -> None:
    """Archive the history rows that no price in the last ``retention_days`` depends on.

    The archive is written first, and only missing rows are appended. An interrupted or completed
    job can therefore be rerun into another ``target`` without losing or duplicating rows. A store
    has a single archive and records its location.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    if (cold_tier := ColdTier.of(source)) and not cold_tier.is_in(archive):
        raise ValueError(f"This store's archive is at {cold_tier.archive.location}")
    live = _archive_old_rows(
        source.read("price_history"), target, archive, retention_days
    )
    _copy_store(source, target, price_history=live)


def _read_full_tables(store: Store) -> dict[str, DataFrame]:
    tables = {
        table: store.read(table, validate=True)
        for table in (*STORE_TABLES, "quarantine")
    }
    return tables | {"price_history": read_full_history(store)}


def _get_run_ids(tables: dict[str, DataFrame]) -> DataFrame:
    run_id_dfs = (tables[table].select(column) for table, column in RUN_COLUMNS.items())
    return reduce(DataFrame.union, run_id_dfs).toDF("old_id")


def _archive_old_rows(
    history: DataFrame, target: Store, archive: Archive, days: int
) -> DataFrame:
    """Append old rows to the archive, record it in ``target``, and return the remaining live rows."""
    live, superseded = repair.split_by_age(history, days)
    move_id = archive.extend(repair.subtract_history(superseded, archive.read()))
    ColdTier(archive, move_id, days).note_in(target)
    return live


def _rewrite_store(
    source: Store, target: Store, price_history: DataFrame, **overrides: DataFrame
) -> None:
    """Write the copy, splitting the full corrected history into tiers if the source is archived."""
    if cold_tier := ColdTier.of(source):
        archive = Archive(target.spark, f"{target.location}/archive")
        days = cold_tier.retention_days
        if files.exists(target.spark, archive.location):
            raise FileExistsError(f"There is an archive at {archive.location} already")
        price_history = _archive_old_rows(
            materialize(price_history), target, archive, days
        )
    _copy_store(source, target, price_history=price_history, **overrides)


def _copy_store(source: Store, target: Store, **overrides: DataFrame) -> None:
    source_tables = {
        table: source.read(table)
        for table in (*STORE_TABLES, "quarantine")
        if source.has(table)
    }
    tables = source_tables | overrides
    runs = tables.pop("runs", source.read("runs"))
    run_in_parallel(
        source.spark, *(partial(target.write_settled, *item) for item in tables.items())
    )
    target.write_settled("runs", runs)
