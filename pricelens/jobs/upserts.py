"""Maintain current-state tables so that reports don't have to scan the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import feed, ingest, stock
from pricelens.operators.catalog import stored_prices
from pricelens.sources.keyed_table import BatchLog, KeyedTable
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.scratch import materialize
from pricelens.sources.store import Store


def current_price_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the current-price table, keyed by name, with each row's last merge ``action``."""
    return KeyedTable(
        spark,
        f"{base_dir}/current_prices",
        "name string, price decimal(12,2), sale_price decimal(12,2), observed_at timestamp_ntz, "
        "action string",
        keys=["name"],
    )


def stock_level_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the stock table, keyed by location and item. Each row references its source response."""
    return KeyedTable(
        spark,
        f"{base_dir}/stock_levels",
        "location_id bigint, id bigint, title string, price decimal(12,2), quantity bigint, "
        "in_stock boolean, fetched_at timestamp_ntz, request_id bigint, position int",
        keys=stock.STOCK_KEY,
    )


def feed_error_log(spark: SparkSession, base_dir: str) -> BatchLog:
    """Return the per-batch log of failed and unparseable responses."""
    schema = "request_id bigint, status_code int, body string, reason string"
    return BatchLog(spark, f"{base_dir}/feed_errors", schema)


def upsert_current_prices(
    store: Store, listings: DataFrame, base_dir: str
) -> DataFrame:
    """Upsert listings into the current-price table, initializing it from the store if missing."""
    table = current_price_table(store.spark, base_dir)
    if table.next_version() == 0:
        initial_prices = stored_prices(store.read("products"), store.abridged_history())
        table.replace(0, ingest.current_prices(initial_prices))
    # A batch covers nearly every product, so rewrite the entire table.
    table.replace(
        table.next_version(), ingest.merge_current_prices(table.read(), listings)
    )
    return table.read()


def upsert_stock_levels(responses: DataFrame, base_dir: str) -> DataFrame:
    """Upsert a batch of responses into the stock table. Batches may be out of order or replayed."""
    spark = responses.sparkSession
    table = stock_level_table(spark, base_dir)
    error_log = feed_error_log(spark, base_dir)
    readings = stock.stock_readings(feed.parse_feed_items(responses), "title", "price")
    incoming = materialize(stock.stock_levels(readings))
    existing = table.read(matching=incoming.select(*stock.STOCK_KEY)).drop("in_stock")
    levels = stock.stock_levels(incoming.unionByName(existing))
    merged = levels.withColumn("in_stock", F.col("quantity") > 0)
    run_in_parallel(
        spark,
        lambda: table.upsert(table.next_version(), merged),
        lambda: error_log.append(
            error_log.next_batch_id(), feed.feed_errors(responses)
        ),
    )
    return table.read()
