"""Queries that preview a load or run it against a copy of the store."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.jobs import loading, upserts
from pricelens.operators import audit, catalog, ingest
from pricelens.operators.skew import salted_join
from pricelens.plans.inputs import (
    create_empty_store,
    table,
    tables,
    create_scratch_store,
)
from pricelens.schemas import PRICES
from pricelens.sources.scratch import materialize, new_scratch_path
from pricelens.sources.store import Store

MANUAL_RUN = loading.Run(audit.PRODUCTION_USER)


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from catalogue name to product ID."""
    return catalog.build_name_index(table(spark, data_dir, "products"))


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to a product ID, or mark it as new."""
    return catalog.match_products(
        table(spark, data_dir, "listings"), name_index(spark, data_dir)
    )


def register_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each listing with the next run ID."""
    runs, listings = tables(spark, data_dir, "runs", "listings")
    run_id = Store.open(spark, data_dir).next_run_id()
    _, tagged_listings = ingest.register_run(
        runs, listings, MANUAL_RUN.username, run_id=run_id
    )
    return tagged_listings


def register_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to listed names missing from the catalogue and check for ID collisions."""
    listings, products = tables(spark, data_dir, "listings", "products")
    new_products = materialize(catalog.register_new_products(listings, products))
    catalog.check_ids_unused(new_products, products)
    return new_products


def capture_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each listing's load status: new, backfilled, changed, unchanged or late."""
    stored_prices = catalog.stored_prices(
        *tables(spark, data_dir, "products", "price_history")
    )
    classified = ingest.capture_price_changes(
        table(spark, data_dir, "listings"), stored_prices
    )
    return classified.select("seq", "name", "product_id", *PRICES, "status")


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings in a single run and return the appended history rows."""
    store = create_scratch_store(spark, data_dir)
    listings = table(spark, data_dir, "listings", validate=True)
    run_id = loading.load_listings(store, listings, MANUAL_RUN).run_id
    return _join_product_details(
        store.read("price_history").filter(F.col("run_id") == run_id), store
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages in a single run and return each card's status and stored row, if any."""
    store = create_scratch_store(spark, data_dir)
    pages = table(spark, data_dir, "listing_pages", validate=True)
    load_result = loading.load_pages(store, pages, MANUAL_RUN)
    appended = store.read("price_history").filter(F.col("run_id") == load_result.run_id)
    return (
        load_result.outcomes.select("seq", "page_id", "position", "name", "status")
        .join(appended.select("seq", *PRICES, "run_id"), "seq", "left")
        .drop("seq")
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed load, resume it, rerun it, and return row counts per run."""
    store = create_scratch_store(spark, data_dir)
    listings = table(spark, data_dir, "listings", validate=True)
    run = loading.Run(MANUAL_RUN.username, run_id=store.next_run_id())
    with suppress(_SimulatedFailure):
        loading.load_listings(
            _FailingStore(spark, store.location, store.base), listings, run
        )
    if store.is_finished(run.run_id):
        raise RuntimeError(f"Run {run.run_id} is listed although it was broken off")
    loading.load_listings(store, listings, run)
    loading.load_listings(store, listings, run)
    return audit.run_totals(*map(store.read, ("runs", "products", "price_history")))


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store from archived cards, one run per day, and return its price history."""
    store = create_empty_store(spark)
    loading.bootstrap_store(
        store, table(spark, data_dir, "cards", validate=True), MANUAL_RUN
    )
    return _join_product_details(store.read("price_history"), store)


def upsert_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into the current prices table, keyed by name, and return the table."""
    store = Store.open(spark, data_dir)
    listings = table(spark, data_dir, "listings")
    return upserts.upsert_current_prices(
        store, listings, new_scratch_path(spark, "prices")
    )


class _SimulatedFailure(Exception):
    pass


class _FailingStore(Store):
    """A store that fails a load after writing products and before writing price history."""

    def write_run(self, table: str, df: DataFrame, run_id: int) -> None:
        if table == "price_history":
            raise _SimulatedFailure
        super().write_run(table, df, run_id)


def _join_product_details(history: DataFrame, store: Store) -> DataFrame:
    return salted_join(history, store.read("products"), ["product_id"]).select(
        "seq",
        "name",
        "category",
        "link",
        "first_run_id",
        *PRICES,
        "run_id",
        "observed_at",
    )
