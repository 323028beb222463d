"""Queries that replay a full capture through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import wall_clock_micros
from pricelens.operators.audit import PRODUCTION_USER
from pricelens.plans.inputs import table, create_scratch_store
from pricelens.sources.scratch import new_scratch_path
from pricelens.streaming.feed import DealConfirmations, FeedOutages, RestockAlerts
from pricelens.streaming.job import StreamingJob
from pricelens.streaming.listings import (
    CurrentDeals,
    PriceChanges,
    SaleShare,
    WatchlistAlerts,
)
from pricelens.streaming.pages import PageIngest
from pricelens.streaming.replay import replay, split_in_order

# Sequence numbers define arrival order, so late rows follow rows with newer event times.
_SEQUENCE_COLUMNS = {"listings": "seq", "feed_responses": "request_id"}


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages into a scratch store in micro-batches and return the appended history rows."""
    job = PageIngest(
        create_scratch_store(spark, data_dir),
        new_scratch_path(spark, "stream"),
        PRODUCTION_USER,
    )
    return _replay_in_time_order(job, data_dir, "observed_at")


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming table of price changes, with misleading sales flagged."""
    return _replay(PriceChanges(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming table of current deals, with ended sales removed."""
    return _replay(CurrentDeals(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist alerts emitted as listings arrive, at most one per target per day."""
    job = WatchlistAlerts(
        spark, new_scratch_path(spark, "stream"), table(spark, data_dir, "watchlist")
    )
    return _replay(job, data_dir)


def stream_sale_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listed products on sale per day and category from the stream."""
    return _replay(SaleShare(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts emitted as requested items come back into stock."""
    job = RestockAlerts(spark, new_scratch_path(spark, "stream"))
    return _replay_in_time_order(job, data_dir, "fetched_at")


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming table of stock feed outages per location."""
    return _replay(FeedOutages(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_deal_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming table of observed deals confirmed in stock within a day."""
    return _replay(
        DealConfirmations(spark, new_scratch_path(spark, "stream")), data_dir
    )


def _replay(job: StreamingJob, data_dir: str, num_batches: int = 2) -> DataFrame:
    """Replay the job's inputs in their original arrival order."""
    batches_by_input = {}
    for name in job.inputs:
        df = table(job.spark, data_dir, name)
        batches_by_input[name] = split_in_order(
            df, F.col(_SEQUENCE_COLUMNS[name]), num_batches
        )
    return replay(job, batches_by_input)


def _replay_in_time_order(
    job: StreamingJob, data_dir: str, time: str, num_batches: int = 3
) -> DataFrame:
    (name,) = job.inputs
    df = table(job.spark, data_dir, name)
    return replay(job, {name: split_in_order(df, wall_clock_micros(time), num_batches)})
