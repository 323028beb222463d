"""Load listings into the store.

A load writes its row in ``runs`` last, so an unfinished run is never listed there. To resume one,
load the same input under the same run ID: it restarts from the store's state before the run and
overwrites only that run's rows.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.markup import CardLayout
from pricelens.operators import ingest
from pricelens.operators.audit import fingerprint
from pricelens.operators.cards import (
    DEFAULT_LAYOUT,
    extract_cards,
    normalize_cards,
    sequence_cards,
    limit_page_batch_size,
)
from pricelens.operators.catalog import check_ids_unused, stored_prices
from pricelens.operators.history import latest_prices
from pricelens.operators.skew import count_rows
from pricelens.schemas import RUN_COLUMNS, SCHEMAS, STORE_TABLES
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.scratch import materialize
from pricelens.sources.store import Store
from pricelens.sources.tables import conform_to_schema

logger = logging.getLogger(__name__)

# A load refreshes the latest-price snapshot once it is more than this many runs old.
LATEST_SNAPSHOT_INTERVAL = 30


@dataclass(frozen=True)
class Run:
    """The user and context of a load. Set ``run_id`` only to resume that run."""

    username: str
    context: str = ingest.DEFAULT_CONTEXT
    run_id: int | None = None

    def is_finished_in(self, store: Store) -> bool:
        return self.run_id is not None and store.is_finished(self.run_id)


@dataclass(frozen=True)
class LoadResult:
    """The run ID and per-row outcomes of a load."""

    run_id: int
    # Every distinct input row with its ``status``; None if the run had already finished.
    outcomes: DataFrame | None


def load_listings(
    store: Store, listings: DataFrame, run: Run, rejected: DataFrame | None = None
) -> LoadResult:
    """Load typed listings as one run. ``rejected`` rows need an ``error`` and are quarantined."""
    if run.is_finished_in(store):
        return LoadResult(run.run_id, None)
    run_id = _resolve_run_id(store, run)
    logger.info("Loading run %d into %s", run_id, store.location)

    is_prior_run = F.col("run_id") < run_id
    snapshot_run_id = store.latest_saved_run()
    if snapshot_run_id is None or run_id - snapshot_run_id > LATEST_SNAPSHOT_INTERVAL:
        store.save_latest(
            latest_prices(store.abridged_history().filter(is_prior_run)), run_id - 1
        )
    products = store.read("products").filter(F.col("first_run_id") < run_id)
    history = store.abridged_history().filter(is_prior_run)

    run_row, run_listings = ingest.register_run(
        store.read("runs"), listings, run.username, run.context, run_id
    )
    write = partial(store.write_run, run_id=run_id)
    outcomes = _append_listings(run_listings, rejected, products, history, write)
    store.write_run("runs", run_row, run_id)
    return LoadResult(run_id, outcomes)


def load_pages(
    store: Store, pages: DataFrame, run: Run, layout: CardLayout = DEFAULT_LAYOUT
) -> LoadResult:
    """Load stored pages as one run. Invalid cards are quarantined, never loaded as null prices."""
    if run.is_finished_in(store):
        return LoadResult(run.run_id, None)
    cards = sequence_cards(
        normalize_cards(extract_cards(pages, layout)).drop("url"), pages
    )
    with limit_page_batch_size(pages.sparkSession):
        valid, invalid = _split_by_error(materialize(cards))
    return load_listings(store, valid, run, rejected=invalid)


def bootstrap_store(store: Store, cards: DataFrame, run: Run) -> None:
    """Populate an empty store from archived cards, as if each day had been loaded in order."""
    if store.next_run_id() != 1:
        raise ValueError(f"The store at {store.location} is not empty")
    daily_runs = materialize(ingest.daily_runs(cards))
    # One row per calendar day is always small enough to broadcast.
    run_cards = normalize_cards(cards).join(
        F.broadcast(daily_runs), to_day() == F.col("day")
    )
    valid, invalid = _split_by_error(materialize(run_cards.drop("url", "day")))
    products = store.read("products")
    history = store.read("price_history")
    _append_listings(
        valid, invalid.distinct(), products, history, write=store.write_runs
    )
    store.write_runs(
        "runs", ingest.build_run_rows(daily_runs, run.username, run.context)
    )


def import_store(source: Store, target: Store) -> dict[str, DataFrame]:
    """Copy the four tables into a new store, partitioned by run, and return the written tables.

    Raises if a table doesn't match its schema, or if its row count or checksum differs on read-back.
    """
    source_tables = {table: source.read(table, validate=True) for table in STORE_TABLES}

    def copy_table(table: str) -> DataFrame:
        write = target.write_runs if table in RUN_COLUMNS else target.write_settled
        write(table, source_tables[table])
        written = target.read(table)
        expected, actual = (
            fingerprint(source_tables[table]).union(fingerprint(written)).collect()
        )
        if actual != expected:
            raise RuntimeError(f"{table} reads back as {actual}, not {expected}")
        return written

    copies = run_in_parallel(
        target.spark, *(partial(copy_table, table) for table in STORE_TABLES)
    )
    return dict(zip(STORE_TABLES, copies))


def _resolve_run_id(store: Store, run: Run) -> int:
    next_run_id = store.next_run_id()
    if run.run_id is None:
        return next_run_id
    is_last_attempt = run.run_id == next_run_id - 1 and store.has_own_folders(
        run.run_id
    )
    if run.run_id < next_run_id and not is_last_attempt:
        raise ValueError(
            f"Run {run.run_id} can't be resumed: later runs or repairs build on it"
        )
    return run.run_id


def _split_by_error(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("error").isNull()
    return cards.filter(is_valid).drop(
        "price_text", "offer_text", "error"
    ), cards.filter(~is_valid)


def _append_listings(
    listings: DataFrame,
    rejected: DataFrame | None,
    products: DataFrame,
    history: DataFrame,
    write: Callable[[str, DataFrame], None],
) -> DataFrame:
    """Write product, history and quarantine rows for listings with run IDs; return the outcomes."""
    captured = materialize(
        ingest.capture_price_changes(listings, stored_prices(products, history))
    )
    outcomes = captured
    if rejected is not None:
        errors = rejected.withColumnRenamed("error", "status")
        outcomes = captured.unionByName(errors, allowMissingColumns=True)

    def write_quarantine() -> None:
        failed = outcomes.filter(
            ~F.col("status").isin(*ingest.APPENDED_STATUSES, ingest.UNCHANGED)
        )
        quarantine_rows = failed.withColumnRenamed("status", "reason")
        write("quarantine", conform_to_schema(quarantine_rows, SCHEMAS["quarantine"]))

    def write_products_and_history() -> None:
        # The history may reference products missing from the catalogue. Don't reuse their IDs.
        ids_in_use = products.select("product_id").union(history.select("product_id"))
        new_products = materialize(ingest.build_new_product_rows(captured, ids_in_use))
        check_ids_unused(new_products, ids_in_use)
        write("products", new_products)
        changes = ingest.build_new_history_rows(
            captured, new_products, count_rows(listings)
        )
        write("price_history", changes)

    run_in_parallel(listings.sparkSession, write_quarantine, write_products_and_history)
    return outcomes
