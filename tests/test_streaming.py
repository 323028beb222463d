"""Tests that streaming output is unaffected by out-of-order data and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricelens.functions.dates import wall_clock_micros
from pricelens.plans.inputs import table
from pricelens.sources.store import Store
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
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.page_tree import expected_listings
from tests.support.tables import create_df, parse_date, run_reference_sql


def split_unordered_with_duplicates(df, num_batches: int = 3) -> list:
    """Hash rows into out-of-order batches, duplicating the first batch's rows in the last."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    batches = [df.filter(bucket == index) for index in range(num_batches)]
    return [*batches[:-1], batches[-1].union(batches[0])]


def replay_with_crash(job: StreamingJob, batches_by_input: dict):
    """Replay with a crash between the second batch's write and commit, so Spark reprocesses it."""
    write_batch = job.write_batch

    def write_and_crash(batch, batch_id):
        write_batch(batch, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay(job, {name: batches[:2] for name, batches in batches_by_input.items()})
    job.write_batch = write_batch
    return replay(
        job, {name: batches[2:] for name, batches in batches_by_input.items()}
    )


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (CurrentDeals, "stream_current_deals"),
        (SaleShare, "stream_sale_share"),
        (PriceChanges, "stream_price_changes"),
        (FeedOutages, "stream_feed_outages"),
        (DealConfirmations, "stream_deal_confirmations"),
    ],
)
def test_output_matches_reference_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job_class, statement
):
    job = job_class(spark, str(tmp_path))
    batches = {
        name: split_unordered_with_duplicates(table(spark, awkward_dir, name))
        for name in job.inputs
    }
    assert_same_rows(
        replay_with_crash(job, batches), run_reference_sql(awkward_dir, statement)
    )


def test_watchlist_alerts_are_emitted_exactly_once(spark, awkward_dir, tmp_path):
    job = WatchlistAlerts(spark, str(tmp_path), table(spark, awkward_dir, "watchlist"))
    alerts = replay_with_crash(
        job,
        {
            "listings": split_unordered_with_duplicates(
                table(spark, awkward_dir, "listings")
            )
        },
    )
    assert_same_rows(alerts, run_reference_sql(awkward_dir, "stream_watchlist_alerts"))
    assert collect_sorted_rows(
        job.outbox.read(), *job.alerts.keys
    ) == collect_sorted_rows(alerts, *job.alerts.keys)


def test_redelivered_response_does_not_duplicate_restock_alert(
    spark, awkward_dir, tmp_path
):
    responses = table(spark, awkward_dir, "feed_responses")
    first_batch, second_batch, _ = split_in_order(
        responses, wall_clock_micros("fetched_at"), 3
    )
    job = RestockAlerts(spark, str(tmp_path))
    alerts = replay_with_crash(
        job, {"feed_responses": [first_batch, second_batch, responses]}
    )
    assert_same_rows(alerts, run_reference_sql(awkward_dir, "stream_restock_alerts"))
    assert_same_rows(
        job.errors.read().distinct(), run_reference_sql(awkward_dir, "feed_errors")
    )


def test_replayed_page_batch_does_not_create_duplicate_run(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, awkward_dir).branch(f"{tmp_path}/store")
    page_batches = split_in_order(
        table(spark, awkward_dir, "listing_pages"), wall_clock_micros("observed_at"), 3
    )
    appended = replay_with_crash(
        PageIngest(store, f"{tmp_path}/job", "bob"), {"listing_pages": page_batches}
    )
    expected = run_reference_sql(
        awkward_dir, "ingest_run", listings=expected_listings(awkward_dir)[0]
    )
    columns = ("name", "observed_at", "price", "sale_price")
    assert collect_sorted_rows(appended, *columns) == collect_sorted_rows(
        expected, *columns
    )
    assert store.read("runs").filter("username = 'bob'").count() == 3


def test_sale_share_drops_listings_older_than_max_delay(spark, tmp_path):
    def create_listings(*days):
        rows = [
            (f"Gin {day}", "gin", None, 5, 4, f"2024-01-{day} 23:00", int(day))
            for day in days
        ]
        return create_df(spark, "listings", rows)

    job = SaleShare(spark, str(tmp_path), max_delay="5 days")
    trend = replay(
        job, {"listings": [create_listings("20"), create_listings("20", "18", "02")]}
    )
    assert collect_sorted_rows(trend, "sale_date", "total_products") == [
        (parse_date("2024-01-18"), 1),
        (parse_date("2024-01-20"), 1),
    ]


def test_feed_outages_drops_failures_older_than_max_delay(spark, tmp_path):
    def create_failures(*days):
        rows = [(int(day), [], 503, None, 7, f"2024-01-{day}") for day in days]
        return create_df(spark, "feed_responses", rows)

    job = FeedOutages(spark, str(tmp_path), max_delay="5 days")
    outages = replay(
        job,
        {"feed_responses": [create_failures("20"), create_failures("20", "18", "02")]},
    )
    assert [
        (time.day, n)
        for time, n in collect_sorted_rows(outages, "started_at", "failures")
    ] == [
        (18, 1),
        (20, 1),
    ]
