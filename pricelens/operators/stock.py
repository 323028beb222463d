"""Availability, deal and price analysis based on items from the stock service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    wall_clock_micros,
    micros_between,
    period_index,
)
from pricelens.operators.catalog import build_name_index
from pricelens.operators.deals import current_deals
from pricelens.operators.feed import STATUS_OK
from pricelens.operators.history import latest_prices
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import (
    Timeline,
    next_row,
    forward_fill,
    newest,
    previous_row,
    running_min,
    running_sum,
    find_streaks,
)
from pricelens.schemas import ITEM_ORDER, LOCAL_TIME, PRICES
from pricelens.sources.scratch import materialize

STOCK_KEY = ("location_id", "id")
STATUS_THROTTLED = 429


def stock_readings(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Select key, order, quantity and ``extra_columns`` for items with an ID and a quantity."""
    readings = items.filter(F.col("id").isNotNull() & F.col("quantity").isNotNull())
    return readings.select(*STOCK_KEY, *ITEM_ORDER, "quantity", *extra_columns)


def stock_levels(readings: DataFrame) -> DataFrame:
    """Return the latest reading per location and item.

    The result has the same columns as the input, so it can be merged with new readings.
    """
    return newest(readings, STOCK_KEY, ITEM_ORDER)


def stockout_periods(items: DataFrame) -> DataFrame:
    """Summarize each streak of out-of-stock readings and the restock that ended it, if any."""
    timeline = Timeline.of(materialize(stock_readings(items)), STOCK_KEY, ITEM_ORDER)
    is_restock = ~F.col("in_spell")
    return (
        find_streaks(timeline, F.col("quantity") <= 0)
        .groupBy(*STOCK_KEY, "spell_no")
        .agg(
            F.min("fetched_at").alias("out_at"),
            F.max(F.when(is_restock, F.col("fetched_at"))).alias("back_at"),
            F.max(F.when(is_restock, F.col("quantity"))).alias("back_quantity"),
            F.count_if("in_spell").alias("checks"),
        )
    )


def detect_restocks(readings: DataFrame, previous_levels: DataFrame) -> DataFrame:
    """Return in-stock readings whose previous reading, at ``last_out_at``, was out of stock.

    ``previous_levels`` holds the last processed reading for the items in ``readings``.
    Readings up to and including that one are not reported again.
    """
    # A stored level sorts after a reading that duplicates it.
    combined = readings.withColumn("is_level", F.lit(0)).unionByName(
        previous_levels.withColumn("is_level", F.lit(1))
    )
    order = [*ITEM_ORDER, "is_level"]
    timeline = Timeline.of(
        combined, STOCK_KEY, order, max_rows=2 * readings.count()
    ).compute(
        before=previous_row("quantity", "fetched_at"),
        levels_ahead=running_sum("is_level", ahead=True),
    )
    is_restock = (F.col("quantity") > 0) & (F.col("before.quantity") <= 0)
    return timeline.rows.filter(is_restock & (F.col("levels_ahead") == 0)).select(
        *readings.columns, F.col("before.fetched_at").alias("last_out_at")
    )


def deals_in_stock(
    products: DataFrame, history: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the units in stock, location count and best-stocked location per current deal."""
    stock_by_name = (
        stock_levels(stock_readings(items, "title"))
        .filter(F.col("quantity") > 0)
        .groupBy(F.col("title").alias("name"), "location_id")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("name")
        .agg(
            F.count("*").alias("locations"),
            F.sum("units").alias("units"),
            F.min_by("location_id", F.struct(-F.col("units"), "location_id")).alias(
                "best"
            ),
        )
    )
    deals = current_deals(products, history)
    return salted_join(
        deals, stock_by_name, ["name"], "left", max_rows=products.count()
    ).select(
        "product_id",
        "name",
        "sale_price",
        "discount",
        F.coalesce("locations", F.lit(0)).alias("locations"),
        F.coalesce("units", F.lit(0)).alias("units"),
        F.col("best").alias("best_location_id"),
    )


def feed_price_check(
    items: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare each item's feed price with the stored list price as of its fetch time."""
    feed_prices = materialize(
        items.select(
            F.col("title").alias("name"),
            *ITEM_ORDER,
            F.col("price").alias("feed_price")
        )
    )
    joined = materialize(
        salted_join(feed_prices, build_name_index(products), ["name"], "left").drop(
            "name"
        )
    )
    is_matched = F.col("product_id").isNotNull()
    verdict = (
        F.when(~is_matched, "unknown_product")
        .when(F.col("feed_price") == F.col("stored.price"), "same")
        .when(F.col("feed_price") > F.col("stored.price"), "higher")
        .when(F.col("feed_price") < F.col("stored.price"), "lower")
        .otherwise("no_price")
    )
    return (
        with_stored_prices(joined.filter(is_matched), history)
        .unionByName(joined.filter(~is_matched).distinct(), allowMissingColumns=True)
        .select(
            "request_id",
            "position",
            "product_id",
            "feed_price",
            F.col("stored.price").alias("stored_price"),
            verdict.alias("verdict"),
        )
    )


def sell_through(
    items: DataFrame, product_items: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute units sold per location per day, by product and sale status.

    Sales are inferred from consecutive readings of an item at a location. Intervals that start
    out of stock or in which stock increases are excluded, as their sales cannot be inferred.
    """
    timeline = Timeline.of(materialize(stock_readings(items)), STOCK_KEY, ITEM_ORDER)
    units_sold = F.col("quantity") - F.greatest("after.quantity", F.lit(0))
    duration_micros = micros_between("fetched_at", "after.fetched_at")
    is_valid_interval = (F.col("quantity") > 0) & (
        F.col("quantity") >= F.col("after.quantity")
    )
    intervals = materialize(
        timeline.compute(after=next_row("quantity", "fetched_at"))
        .rows.filter(is_valid_interval & (duration_micros > 0))
        .select(
            "id", *ITEM_ORDER, units_sold.alias("sold"), duration_micros.alias("micros")
        )
    )
    item_mapping = product_items.withColumnRenamed("item_id", "id").dropna().distinct()
    sales = materialize(salted_join(intervals, item_mapping, ["id"]))
    location_days = (
        F.sum(F.col("micros").cast("decimal(28,0)")).cast("double") / MICROS_PER_DAY
    )
    return (
        with_stored_prices(sales, history)
        .groupBy("product_id", F.col("stored.sale_price").isNotNull().alias("on_sale"))
        .agg(
            F.count("*").alias("intervals"),
            F.sum("sold").alias("units_sold"),
            location_days.alias("location_days"),
        )
        .withColumn("units_per_day", F.col("units_sold") / F.col("location_days"))
    )


def with_stored_prices(items: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate items and add a ``stored`` struct of their product's prices as of fetch time.

    The as-of join forward-fills over one timeline per product, which avoids a many-to-many join.
    ``items`` is read several times and should be materialized.
    """
    product_ids = items.select("product_id").distinct()
    min_fetched_at = items.agg(F.min("fetched_at").cast("string")).first()[0]
    # Before the first fetch, only the latest history row per product can affect the result.
    is_earlier = F.col("observed_at") < F.lit(min_fetched_at).cast(LOCAL_TIME)
    initial_prices = materialize(
        latest_prices(history.filter(is_earlier)).join(product_ids, "product_id")
    )
    price_events = initial_prices.unionByName(history.filter(~is_earlier)).select(
        "product_id",
        F.col("observed_at").alias("fetched_at"),
        "run_id",
        "seq",
        F.struct(*PRICES).alias("logged"),
    )
    # History rows have a null request_id, so they sort before items with the same timestamp.
    combined = items.unionByName(price_events, allowMissingColumns=True)
    return (
        Timeline.of(combined, ["product_id"], [*ITEM_ORDER, "run_id", "seq"])
        .join(product_ids, "left_semi")
        .compute(stored=forward_fill(F.col("logged")))
        .rows.filter(F.col("logged").isNull())
        .select(*items.columns, "stored")
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """Convert each failed response to a single-failure outage, keeping its ``request_id``."""
    return responses.filter(F.col("status_code") != STATUS_OK).select(
        "request_id",
        "location_id",
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("failures"),
        (F.col("status_code") == STATUS_THROTTLED).cast("bigint").alias("throttled"),
    )


def merge_outages(outages: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Merge each location's outages that overlap or are at most ``gap_minutes`` apart."""
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
        F.sum("failures").alias("failures"),
        F.sum("throttled").alias("throttled"),
    ]
    # Outages that start in the same gap-sized time bucket always merge. Pre-aggregating them
    # bounds each location's partition by the time range, regardless of the number of failures.
    time_bucket = period_index(wall_clock_micros("started_at"), gap_micros).alias(
        "slot"
    )
    window = Window.partitionBy("location_id").orderBy("slot")
    last_failure = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outages.groupBy("location_id", time_bucket)
        .agg(*aggregations)
        .withColumn(
            "follows_gap", micros_between(last_failure, "started_at") > gap_micros
        )
        .withColumn("outage_no", F.count_if("follows_gap").over(window))
        .groupBy("location_id", "outage_no")
        .agg(*aggregations)
        .drop("outage_no")
    )


def confirm_deals(
    deals: DataFrame,
    in_stock_readings: DataFrame,
    hours: int = 24,
    max_rows: int | None = None,
) -> DataFrame:
    """Return deals seen in stock within ``hours``, with first confirmation and location count.

    ``deals`` are listings; ``in_stock_readings`` has ``name``, ``location_id`` and ``fetched_at``.
    A range join would pair every deal of a hot name with each of its readings. Instead, each
    location's readings are converted to disjoint time intervals in which deals are confirmed, and
    a sweep line counts the intervals that cover each deal.
    """
    lookahead_micros = hours * MICROS_PER_HOUR
    readings = in_stock_readings.withColumn("moment", wall_clock_micros("fetched_at"))
    # Each lookahead-sized time bucket yields one interval, so the time range bounds this window.
    previous_end = F.lag("end").over(
        Window.partitionBy("name", "location_id").orderBy("end")
    )
    intervals = (
        readings.groupBy(
            "name", "location_id", period_index(F.col("moment"), lookahead_micros)
        )
        .agg(F.min("moment").alias("first"), F.max("moment").alias("end"))
        .withColumn(
            "start", F.greatest(F.col("first") - lookahead_micros, previous_end + 1)
        )
    )
    # Summing forward from a deal counts the intervals whose end is ahead but whose start is not.
    boundaries = F.inline(
        F.array(
            F.struct(F.col("end").alias("moment"), F.lit(1).alias("cover")),
            F.struct((F.col("start") - 1).alias("moment"), F.lit(-1).alias("cover")),
        )
    )
    stock_events = (
        intervals.select("name", boundaries)
        .unionByName(
            readings.select("name", "moment", "fetched_at"), allowMissingColumns=True
        )
        .groupBy("name", "moment")
        .agg(F.sum("cover").alias("cover"), F.min("fetched_at").alias("fetched_at"))
        .withColumn("is_mark", F.lit(True))
    )
    deal_events = deals.select("seq", "name", "sale_price", "observed_at").withColumns(
        {"moment": wall_clock_micros("observed_at"), "is_mark": F.lit(False)}
    )
    events = deal_events.unionByName(stock_events, allowMissingColumns=True)
    timeline = Timeline.of(
        events, ["name"], ["moment", "is_mark", "seq"], max_rows
    ).compute(
        confirmed_at=running_min("fetched_at", ahead=True),
        locations=running_sum("cover", ahead=True),
    )
    return timeline.rows.filter(~F.col("is_mark") & (F.col("locations") > 0)).select(
        "seq", "name", "sale_price", "observed_at", "confirmed_at", "locations"
    )
