"""Digests and alerts contain every line in order, with unsafe HTML escaped."""

import re

import pytest
from pyspark.sql import functions as F

from pricelens.jobs import reporting
from pricelens.operators import messages
from pricelens.plans import bargains
from pricelens.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.tables import parse_timestamp, run_reference_sql


def list_items(body: str) -> list[str]:
    return re.findall("<li>(.*?)</li>", body, re.DOTALL)


@pytest.fixture(scope="module")
def sections(awkward_dir):
    """Return the expected lines for each of the three sections, in display order."""
    sort_columns = {
        "watchlist_lines": "product_id",
        "deal_lines": "line_no",
        "change_lines": "product_id",
    }
    return [
        [
            line
            for _, line in collect_sorted_rows(
                run_reference_sql(awkward_dir, name), sort_column, "line"
            )
        ]
        for name, sort_column in sort_columns.items()
    ]


def test_digest_lists_every_line_in_order(
    slicing_spark, awkward_dir, sections, monkeypatch
):
    monkeypatch.setattr("pricelens.operators.messages._LINES_PER_CHUNK", 4)
    (digest,) = bargains.digest(slicing_spark, awkward_dir).collect()
    assert list_items(digest.body_html) == sum(sections, [])
    assert [digest.watch_items, digest.deal_items, digest.change_items] == list(
        map(len, sections)
    )
    assert digest.subject == "Price update"
    assert "Sun Dec 22 09:00:00 2024" in digest.body_html
    assert '<"Best">' not in digest.body_html
    for metric, value, band in collect_sorted_rows(
        run_reference_sql(awkward_dir, "kpi_bands")
    ):
        assert digest[metric] == value
        assert f'<b style="color:{band}">{value}%</b>' in digest.body_html


def test_long_digest_is_split_into_multiple_messages(spark, awkward_dir, sections):
    parts = bargains.digest_parts(spark, awkward_dir, lines=7).orderBy("part").collect()
    lines = sum(sections, [])
    assert [list_items(part.body_html) for part in parts] == [
        lines[start : start + 7] for start in range(0, len(lines), 7)
    ]
    assert [part.subject for part in parts[:2]] == [
        "Price update",
        "Price update, part 2",
    ]


def test_over_one_million_lines_produce_single_message(spark):
    entries_df = spark.range(3, 1_000_004).select(
        F.col("id").alias("entry_no"),
        F.lit("watchlist").alias("section"),
        F.lit("x").alias("line"),
        F.lit("Gin").alias("name"),
        F.lit(None).cast("bigint").alias("percent"),
    )
    alert_df = messages.watchlist_alert(entries_df).select(
        "subject", "hits", F.length("body_html")
    )
    assert collect_sorted_rows(alert_df) == [("Watchlist Hit!", 1_000_001, 10_000_010)]
    digest_df = messages.digest(entries_df, parse_timestamp("2024-03-05")).select(
        "subject", "watch_items"
    )
    assert collect_sorted_rows(digest_df) == [("Price update", 1_000_001)]


def test_oversized_body_raises_error_suggesting_split(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(messages, "MAX_BODY_BYTES", 25)
    lines_df = spark.range(3).select(
        F.col("id").alias("product_id"), F.lit("x").alias("line")
    )
    entries_df = messages.alert_entries(lines_df)
    with pytest.raises(messages.MessageTooLong, match="digest_parts"):
        reporting.publish_alert(entries_df, str(tmp_path))
    options = reporting.MessageOptions(lines_per_message=2)
    assert collect_sorted_rows(
        reporting.publish_alert(entries_df, str(tmp_path), options), "hits"
    ) == [(1,), (2,)]


def test_dev_mode_tags_message_subjects(spark, awkward_dir, sections, tmp_path):
    options = reporting.MessageOptions(dev=True)
    reporting.publish_messages(
        Store(spark, awkward_dir), str(tmp_path), parse_timestamp("2024-03-05"), options
    )
    (digest,) = spark.read.parquet(f"{tmp_path}/digest").collect()
    (alert,) = spark.read.parquet(f"{tmp_path}/watchlist_alert").collect()
    assert (digest.subject, alert.subject) == (
        "Price update (DEV)",
        "Watchlist Hit (DEV)",
    )
    assert "Tue Mar  5 00:00:00 2024" in digest.body_html
    assert list_items(alert.body_html) == sections[0]


def test_empty_store_produces_digest_without_sections_and_no_alert(spark, tmp_path):
    reporting.publish_messages(
        Store(spark, f"{tmp_path}/store"), str(tmp_path), parse_timestamp("2024-03-05")
    )
    (digest,) = spark.read.parquet(f"{tmp_path}/digest").collect()
    assert digest.body_html.count("n/a") == 2
    assert "<h2>" not in digest.body_html
    assert not (tmp_path / "watchlist_alert").exists()
