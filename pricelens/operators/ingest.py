"""Change data capture for batches of listings. Only price changes are appended to the history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.money import prices_differ
from pricelens.operators.catalog import assign_product_ids
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import Timeline, newest, previous_row
from pricelens.schemas import LISTING_ORDER, PRICES, SCHEMAS

NEW = "new"  # The first listing of a name that is not in the catalogue.
BACKFILLED = (
    "backfilled"  # The first listing of an existing product that has no history.
)
CHANGED = "changed"
UNCHANGED = "unchanged"
LATE = "late"  # Late-arriving: older than the product's latest stored row.
APPENDED_STATUSES = (NEW, BACKFILLED, CHANGED)

# Execution context for runs that were not triggered by a scheduler.
DEFAULT_CONTEXT = "manual"


def register_run(
    runs: DataFrame,
    listings: DataFrame,
    username: str,
    context: str = DEFAULT_CONTEXT,
    run_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return a new ``runs`` row and the listings tagged with its ID (default: the next run ID)."""
    if run_id is None:
        run_id = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
    run = runs.sparkSession.range(run_id, run_id + 1, numPartitions=1).toDF("run_id")
    run_listings = listings.withColumn("run_id", F.lit(run_id).cast("bigint"))
    return build_run_rows(run, username, context), run_listings


def build_run_rows(run_ids: DataFrame, username: str, context: str) -> DataFrame:
    """Build rows for the ``runs`` table."""
    return run_ids.select(
        "run_id",
        F.lit(username).alias("username"),
        F.lit(context).alias("execution_context"),
    )


def daily_runs(cards: DataFrame) -> DataFrame:
    """Assign a sequential ``run_id``, starting at 1, to each ``day`` that has a product card."""
    days = cards.select(to_day().alias("day")).distinct()
    # The unpartitioned window is safe because there is only one row per calendar day.
    return days.withColumn(
        "run_id", F.row_number().over(Window.orderBy("day")).cast("bigint")
    )


def capture_price_changes(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``product_id`` and a change ``status`` to each distinct listing, given ``stored_prices``.

    Each listing is compared with the previous one in the batch, and the first with the stored row,
    so A, B, A counts as two changes. Listings older than the stored row are marked as late and
    excluded from the comparison.
    """
    timeline = (
        Timeline.of(listings, ["name"], LISTING_ORDER)
        .compute(before=previous_row("observed_at", *PRICES))
        .join(stored, "left")
    )
    # Late listings sort first, so of the on-time listings only the earliest can follow a late one.
    prev_is_late = F.col("before.observed_at") < F.col("stored.observed_at")
    baseline = F.when(prev_is_late, F.col("stored")).otherwise(
        F.coalesce("before", "stored")
    )
    status = (
        F.when(F.col("observed_at") < F.col("stored.observed_at"), LATE)
        .when(baseline.isNull() & F.col("product_id").isNull(), NEW)
        .when(baseline.isNull(), BACKFILLED)
        .when(prices_differ(baseline), CHANGED)
        .otherwise(UNCHANGED)
    )
    return timeline.rows.select(*listings.columns, "product_id", status.alias("status"))


def build_new_product_rows(classified: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Build catalogue rows for new product names from listings with ``run_id`` and ``status``."""
    new_listings = classified.filter(F.col("status") == NEW).withColumnRenamed(
        "run_id", "first_run_id"
    )
    return assign_product_ids(new_listings, existing_ids).select(
        *SCHEMAS["products"].names
    )


def build_new_history_rows(
    classified: DataFrame, new_products: DataFrame, max_rows: int
) -> DataFrame:
    """Build the history rows to append for a batch of at most ``max_rows`` classified listings."""
    columns = SCHEMAS["price_history"].names
    to_append = classified.filter(F.col("status").isin(*APPENDED_STATUSES))
    has_product_id = F.col("product_id").isNotNull()
    new_product_history = salted_join(
        to_append.filter(~has_product_id).drop("product_id"),
        new_products,
        ["name"],
        max_rows=max_rows,
    )
    return (
        to_append.filter(has_product_id)
        .select(*columns)
        .union(new_product_history.select(*columns))
    )


def current_prices(stored: DataFrame) -> DataFrame:
    """Convert ``stored_prices`` into the target table for ``merge_current_prices``."""
    return stored.filter(F.col("stored").isNotNull()).select(
        "name",
        "stored.price",
        "stored.sale_price",
        "stored.observed_at",
        F.lit("kept").alias("action"),
    )


def merge_current_prices(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert the latest listing per name, ignoring late arrivals, and record the ``action``."""
    value_cols = (*PRICES, "observed_at")
    incoming = newest(
        listings.select("name", *PRICES, *LISTING_ORDER), ["name"], LISTING_ORDER
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new.observed_at") >= F.col("old.observed_at"), "updated")
        .otherwise("kept")
    )
    return (
        current.select("name", F.struct(*value_cols).alias("old"))
        .join(
            incoming.select("name", F.struct(*value_cols).alias("new")), "name", "full"
        )
        .withColumn("action", action)
        .withColumn(
            "row",
            F.when(F.col("action") == "kept", F.col("old")).otherwise(F.col("new")),
        )
        .select("name", "row.*", "action")
    )
