"""Streaming jobs that maintain tables from stock service responses."""

import datetime
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.money import DEAL_THRESHOLD, is_deal
from pricelens.jobs.upserts import feed_error_log
from pricelens.operators import feed, stock
from pricelens.operators.skew import salted_join, deduplicate_within_batches
from pricelens.sources.keyed_table import BatchLog, KeyedTable
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.scratch import materialize
from pricelens.streaming.job import StreamingJob

_READING_SCHEMA = (
    "request_id bigint, position int, location_id bigint, id bigint, title string, "
    "quantity bigint, fetched_at timestamp_ntz"
)


class RestockAlerts(StreamingJob):
    """Emits an alert whenever a requested item is back in stock at a location.

    The state is the latest reading per location and item. Responses are expected in time order:
    a reading that is no newer than the stored one is ignored as stale.
    """

    inputs = ("feed_responses",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.errors = feed_error_log(spark, location)
        self.levels = KeyedTable(
            spark, f"{location}/levels", _READING_SCHEMA, stock.STOCK_KEY
        )
        self.outbox = BatchLog(
            spark, f"{location}/outbox", f"{_READING_SCHEMA}, last_out_at timestamp_ntz"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        requested_df = feed.parse_feed_items(batch_df).filter(feed.was_requested())
        readings_df = materialize(stock.stock_readings(requested_df, "title"))
        previous_df = self.levels.read(
            before=batch_id, matching=readings_df.select(*stock.STOCK_KEY)
        )
        run_in_parallel(
            self.spark,
            lambda: self.errors.append(batch_id, feed.feed_errors(batch_df)),
            lambda: self.outbox.append(
                batch_id, stock.detect_restocks(readings_df, previous_df)
            ),
            lambda: self.levels.upsert(
                batch_id, stock.stock_levels(readings_df.unionByName(previous_df))
            ),
        )

    def result(self) -> DataFrame:
        return self.outbox.read()


class FeedOutages(StreamingJob):
    """Groups each location's failures into outages. A late failure may merge two outages.

    The state holds the failed request IDs. With ``max_delay``, such as ``"30 days"``, a watermark
    evicts them after that delay and drops failures arriving later. Otherwise all failures count.
    """

    inputs = ("feed_responses",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap_minutes: int = 15,
        max_delay: str | None = None,
    ):
        super().__init__(spark, location)
        self.gap_minutes = gap_minutes
        self.max_delay = max_delay
        self.outages = KeyedTable(
            spark,
            f"{location}/outages",
            "location_id bigint, started_at timestamp_ntz, last_at timestamp_ntz, "
            "failures bigint, throttled bigint",
            keys=["location_id", "started_at"],
        )

    def transform(self, responses_df: DataFrame) -> DataFrame:
        failures_df = deduplicate_within_batches(stock.failed_requests(responses_df))
        if self.max_delay:
            failures_df = failures_df.withColumn(
                "event_time", F.col("started_at").cast("timestamp")
            )
            failures_df = failures_df.withWatermark("event_time", self.max_delay)
        return failures_df.dropDuplicates().drop("request_id", "event_time")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        failures_df = materialize(batch_df)
        existing_df = self.outages.read(
            before=batch_id, matching=failures_df.select("location_id")
        )
        merged_df = stock.merge_outages(
            failures_df.unionByName(existing_df), self.gap_minutes
        )
        self.outages.upsert(batch_id, self.outages.difference(existing_df, merged_df))

    def result(self) -> DataFrame:
        return self.outages.read()


class DealConfirmations(StreamingJob):
    """Tracks observed deals that the stock service reported in stock within ``hours``.

    Deals and stock observations are logged, so they may arrive in any order and arbitrarily late.
    A batch reprocesses only its own product names, over the date range that its rows can affect.
    """

    inputs = ("listings", "feed_responses")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_discount: float = DEAL_THRESHOLD,
        hours: int = 24,
    ):
        super().__init__(spark, location)
        self.min_discount = min_discount
        self.hours = hours
        self.log = BatchLog(
            spark,
            f"{location}/log",
            "name string, day date, seq bigint, sale_price decimal(12,2), "
            "observed_at timestamp_ntz, location_id bigint, fetched_at timestamp_ntz",
        )
        self.confirmed = KeyedTable(
            spark,
            f"{location}/confirmed",
            "seq bigint, name string, sale_price decimal(12,2), observed_at timestamp_ntz, "
            "confirmed_at timestamp_ntz, locations bigint",
            keys=["seq"],
        )

    def transform(self, listings_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        deals_df = listings_df.filter(is_deal(self.min_discount)).select(
            "name", to_day().alias("day"), "seq", "sale_price", "observed_at"
        )
        in_stock_df = feed.in_stock_products(
            feed.parse_feed_items(responses_df)
        ).select(
            F.col("title").alias("name"),
            to_day("fetched_at").alias("day"),
            "location_id",
            "fetched_at",
        )
        return deals_df.unionByName(
            in_stock_df.dropna(subset="name"), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self.log.append(batch_id, batch_df.distinct())
        min_day, max_day = new_events_df.agg(F.min("day"), F.max("day")).first()
        if min_day is None:
            return
        margin = datetime.timedelta(days=math.ceil(self.hours / 24))
        in_range_df = self.log.read().filter(
            F.col("day").between(min_day - margin, max_day + margin)
        )
        events_df = salted_join(
            in_range_df, new_events_df.select("name").distinct(), ["name"], "left_semi"
        )
        is_listing = F.col("seq").isNotNull()
        confirmed_df = stock.confirm_deals(
            events_df.filter(is_listing & (F.col("day") <= max_day)),
            events_df.filter(~is_listing),
            self.hours,
            max_rows=in_range_df.count(),
        )
        self.confirmed.upsert(batch_id, confirmed_df)

    def result(self) -> DataFrame:
        return self.confirmed.read()
