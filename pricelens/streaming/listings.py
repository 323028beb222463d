"""Streaming jobs that maintain tables from listings. By default, late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.money import (
    DEAL_THRESHOLD,
    gouge_type,
    is_deal,
    prices_differ,
    rounded_discount,
)
from pricelens.functions.text import normalize_category
from pricelens.operators.skew import salted_join, deduplicate_within_batches
from pricelens.operators.timeline import Timeline, next_row, newest, previous_row
from pricelens.operators.trends import with_sale_percentage
from pricelens.operators.watching import daily_watchlist_hits
from pricelens.schemas import LISTING_ORDER, PRICES
from pricelens.sources.keyed_table import TOMBSTONE_COLUMN, BatchLog, KeyedTable
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.scratch import materialize
from pricelens.streaming.job import StreamingJob

_OBSERVATION_COLUMNS = (*LISTING_ORDER, *PRICES)
_OBSERVATION_SCHEMA = "observed_at timestamp_ntz, seq bigint, price decimal(12,2), sale_price decimal(12,2)"


class CurrentDeals(StreamingJob):
    """Tracks products whose latest listing is a deal. The state is one listing per product name."""

    inputs = ("listings",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, min_discount: float = DEAL_THRESHOLD
    ):
        super().__init__(spark, location)
        self.min_discount = min_discount
        self.deals = KeyedTable(
            spark,
            f"{location}/deals",
            "name string, link string, price decimal(12,2), sale_price decimal(12,2), "
            "discount bigint, observed_at timestamp_ntz",
            keys=["name"],
        )

    def transform(self, listings_df: DataFrame) -> DataFrame:
        return newest(listings_df.drop("category"), ["name"], LISTING_ORDER)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_ended = ~F.coalesce(is_deal(self.min_discount), F.lit(False))
        changes_df = batch_df.withColumns(
            {"discount": rounded_discount(), TOMBSTONE_COLUMN: has_ended}
        )
        self.deals.upsert(batch_id, changes_df)

    def result(self) -> DataFrame:
        return self.deals.read()


class SaleShare(StreamingJob):
    """Counts the distinct product names listed and on sale, per day and category.

    The state holds each day's names. With ``max_delay``, such as ``"30 days"``, a watermark
    finalizes and evicts a day that long after it ends. Otherwise all late listings count.
    """

    inputs = ("listings",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, max_delay: str | None = None
    ):
        super().__init__(spark, location)
        self.max_delay = max_delay
        self.trend = KeyedTable(
            spark,
            f"{location}/trend",
            "sale_date date, category string, total_products bigint, sale_products bigint, "
            "sale_percentage decimal(5,2)",
            keys=["sale_date", "category"],
        )

    def transform(self, listings_df: DataFrame) -> DataFrame:
        observations_df = listings_df.select(
            to_day().alias("sale_date"),
            normalize_category().alias("category"),
            "name",
            F.col("sale_price").isNotNull().alias("is_sale_mark"),
        )
        # A sale listing also emits a non-sale row, so that one deduplication serves both counts.
        sale_flags = F.array_distinct(F.array(F.lit(False), "is_sale_mark"))
        exploded_df = deduplicate_within_batches(observations_df).withColumn(
            "is_sale_mark", F.explode(sale_flags)
        )
        group_keys = ["sale_date", "category"]
        if self.max_delay:
            group_keys.append("day_end")
            day_end = F.date_add("sale_date", 1).cast("timestamp")
            exploded_df = exploded_df.withColumn("day_end", day_end).withWatermark(
                "day_end", self.max_delay
            )
        return (
            exploded_df.dropDuplicates()
            .groupBy(*group_keys)
            .agg(
                F.count_if(~F.col("is_sale_mark")).alias("total_products"),
                F.count_if("is_sale_mark").alias("sale_products"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trend.upsert(batch_id, with_sale_percentage(batch_df))

    def result(self) -> DataFrame:
        return self.trend.read()


class WatchlistAlerts(StreamingJob):
    """Emits one alert per product name, target price and day with a listing below the target.

    ``outbox`` receives each alert once, for delivery. Later hits for the same day only update its
    aggregates in ``alerts``.
    """

    inputs = ("listings",)

    def __init__(self, spark: SparkSession, location: str, watchlist: DataFrame):
        super().__init__(spark, location)
        self.watchlist = watchlist
        schema = (
            "name string, price_point decimal(12,2), alert_date date, first_hit_at timestamp_ntz, "
            "lowest_price decimal(12,2)"
        )
        keys = ["name", "price_point", "alert_date"]
        self.alerts = KeyedTable(spark, f"{location}/alerts", schema, keys)
        self.outbox = BatchLog(spark, f"{location}/outbox", schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(self.alerts.keys)
        hits_df = materialize(daily_watchlist_hits(batch_df, self.watchlist))
        existing_df = self.alerts.read(before=batch_id, matching=hits_df.select(*keys))
        aggregations = [
            F.min(name).alias(name) for name in ("first_hit_at", "lowest_price")
        ]
        merged_df = hits_df.unionByName(existing_df).groupBy(*keys).agg(*aggregations)
        run_in_parallel(
            self.spark,
            lambda: self.outbox.append(
                batch_id, hits_df.join(existing_df, keys, "left_anti")
            ),
            lambda: self.alerts.upsert(batch_id, merged_df),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class PriceChanges(StreamingJob):
    """Tracks price changes between consecutive listings of a name, revising them for late data.

    A late listing is compared with its adjacent listings, so all are logged, each with its
    predecessor. The latest listing per name is stored separately. A batch therefore scans the log
    only from its own earliest day onward, and still finds the preceding listing regardless of age.
    """

    inputs = ("listings",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.log = BatchLog(
            spark,
            f"{location}/log",
            f"name string, day date, {_OBSERVATION_SCHEMA}, before struct<{_OBSERVATION_SCHEMA}>, "
            "is_newest boolean",
        )
        self.newest = KeyedTable(
            spark,
            f"{location}/newest",
            f"name string, {_OBSERVATION_SCHEMA}",
            keys=["name"],
        )
        self.changes = KeyedTable(
            spark,
            f"{location}/changes",
            "seq bigint, name string, observed_at timestamp_ntz, c_price decimal(12,2), "
            "c_sale_price decimal(12,2), p_price decimal(12,2), p_sale_price decimal(12,2), "
            "gouge_type int",
            keys=["seq"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        relinked_df = self.log.append(batch_id, self._relink(batch_df, batch_id))
        changes_df = relinked_df.filter(F.col("before").isNotNull()).select(
            "seq",
            "name",
            "observed_at",
            *(F.col(column).alias(f"c_{column}") for column in PRICES),
            *(F.col(f"before.{column}").alias(f"p_{column}") for column in PRICES),
            gouge_type("price", "sale_price", "before.price").alias("gouge_type"),
            (~prices_differ("before")).alias(TOMBSTONE_COLUMN),
        )
        run_in_parallel(
            self.spark,
            lambda: self.changes.upsert(batch_id, changes_df),
            lambda: self.newest.upsert(batch_id, relinked_df.filter("is_newest")),
        )

    def result(self) -> DataFrame:
        return self.changes.read()

    def _relink(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the new listings and their immediate successors, each with its predecessor."""
        min_day, batch_row_count = batch_df.agg(F.min(to_day()), F.count("*")).first()
        recent_df = self.log.read(before=batch_id).filter(
            F.col("day") >= F.lit(min_day)
        )
        names_df = batch_df.select("name").distinct()
        current_and_previous = F.inline(
            F.array_compact(F.array(F.struct(*_OBSERVATION_COLUMNS), "before"))
        )
        existing_df = (
            salted_join(recent_df, names_df, ["name"], "left_semi")
            .select("name", current_and_previous)
            .unionByName(self.newest.read(before=batch_id, matching=names_df))
            .withColumn("is_new", F.lit(False))
        )
        observations_df = batch_df.select(
            "name", *_OBSERVATION_COLUMNS, F.lit(True).alias("is_new")
        ).unionByName(existing_df)
        max_rows = 2 * (batch_row_count + recent_df.count())
        timeline = Timeline.of(
            observations_df, ["name"], LISTING_ORDER, max_rows
        ).compute(
            before=previous_row(*_OBSERVATION_COLUMNS, "is_new"), after=next_row("seq")
        )
        return timeline.rows.filter(
            F.col("is_new") | F.col("before.is_new")
        ).withColumns(
            {
                "day": to_day(),
                "before": F.col("before").dropFields("is_new"),
                "is_newest": F.col("after").isNull(),
            }
        )
