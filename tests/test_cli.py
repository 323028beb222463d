"""End-to-end CLI tests, from initial ingestion to store maintenance."""

import json
import shutil

import pytest

from pricelens.cli import main
from pricelens.sources.store import Store
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import run_reference_sql, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, **options) -> None:
    arguments = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([*command.split(), *arguments])


def test_pipeline_writes_digest_and_reports_end_to_end(spark, small_dir, tmp_path):
    store_path = f"{tmp_path}/store"
    output_dir = tmp_path / "out"
    pages_path = f"{small_dir}/listing_pages.parquet"
    run(
        "scrape-to-digest --dev",
        pages=pages_path,
        store=store_path,
        output=output_dir,
        user="ann",
        context="cron",
    )
    run("sale-trend", store=store_path, output=output_dir)
    run("price-series", store=store_path, output=output_dir, as_of="2025-02-01")
    run("audit", store=store_path, output=output_dir)
    run(
        "stock-check",
        responses=f"{small_dir}/feed_responses.parquet",
        output=output_dir,
    )
    run(
        "plan-requests --shop-domain=shop.example --default-location=1",
        store=store_path,
        items=f"{small_dir}/product_items.parquet",
        responses=f"{small_dir}/feed_responses.parquet",
        output=output_dir,
    )
    run("compact", store=store_path, target=f"{tmp_path}/compacted")

    assert collect_sorted_rows(Store(spark, f"{tmp_path}/compacted").read("runs")) == [
        (1, "ann", "cron")
    ]
    assert spark.read.parquet(f"{output_dir}/digest").first().subject.endswith("(DEV)")
    assert {path.name for path in output_dir.iterdir()} == {
        "digest_entries",
        "digest",
        "daily_sale_share",
        "price_series",
        "offending_rows",
        "in_stock",
        "feed_errors",
        "stock_requests",
        "without_item_id",
    }


def test_merging_store_with_itself_appends_runs_and_deduplicates_prices(
    spark, tmp_path
):
    history_rows = [
        (1, 10, None, 1, "2024-01-01", 1),
        (1, 12, None, 1, "2024-03-01", 2),
    ]
    tables = {"runs": [(1, "pi", "")], "products": [(1, "Gin", "", None, 1)]}
    store_path = write_tables(
        tmp_path / "store", tables | {"price_history": history_rows}
    )
    run("merge-stores", store=store_path, second=store_path, target=tmp_path / "merged")
    merged = Store(spark, f"{tmp_path}/merged")
    assert collect_sorted_rows(merged.read("runs"), "run_id") == [(1,), (2,)]
    assert_same_rows(
        merged.read("price_history"), Store(spark, store_path).read("price_history")
    )


def test_stream_processes_available_data_and_stops(spark, small_dir, tmp_path):
    (tmp_path / "listings").mkdir()
    shutil.copy(f"{small_dir}/listings.parquet", tmp_path / "listings")
    run("stream-alerts", store=small_dir, inbox=tmp_path, location=f"{tmp_path}/job")
    outbox_df = spark.read.parquet(f"{tmp_path}/job/outbox").drop("batch_id")
    assert_same_rows(outbox_df, run_reference_sql(small_dir, "stream_watchlist_alerts"))


def test_lists_and_runs_named_queries(spark, small_dir, tmp_path, capsys):
    run("list")
    assert "Every product now more than 25 percent off" in capsys.readouterr().out
    run("query", name="top_deals", data=small_dir, output=f"{tmp_path}/deals")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/deals"),
        run_reference_sql(small_dir, "top_deals"),
    )
