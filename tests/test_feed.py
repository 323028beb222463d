"""Tests for parsing stock service responses. Bodies are synthetic, some intentionally malformed."""

from decimal import Decimal

from pricelens.jobs import reporting, upserts
from pricelens.operators import feed
from tests.support.awkward import BROKEN_BODIES
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df

ITEM_FIELDS = ("position", "id", "title", "offer", "price", "quantity")
GOOD_BODY = """{"products": [
    {"id": 1, "title": "Alpha", "offer": {"kind": "cut", "amount": 2},
     "price": 20.00, "quantity": 3},
    {"id": 2, "title": "Bravo", "offer": null, "price": 40.00, "quantity": 0},
    {"id": 3, "title": "Charlie", "offer": null, "price": 30.00, "quantity": 9}
]}"""


def responses(spark, *bodies, status=200, first_id=0, time="2024-01-01"):
    rows = [
        (request_id, [1, 2, 1], status, body, 7, time)
        for request_id, body in enumerate(bodies, first_id)
    ]
    return create_df(spark, "feed_responses", rows)


def test_stock_job_returns_requested_in_stock_items_and_quarantines_errors(
    spark, tmp_path
):
    batch_df = responses(spark, GOOD_BODY, "nonsense").union(
        responses(spark, GOOD_BODY, status=503, first_id=2)
    )
    in_stock_df = reporting.check_stock(batch_df.union(batch_df), str(tmp_path))
    assert collect_sorted_rows(in_stock_df) == [
        (0, 1, 7, 1, "Alpha", '{"kind":"cut","amount":2}', 20)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/feed_errors")) == [
        (1, 200, "nonsense", "bad_body"),
        (2, 503, GOOD_BODY, "bad_status"),
    ]


def test_malformed_body_yields_error_and_no_items(spark):
    bodies = [
        *BROKEN_BODIES,
        '{"products": [{"id": NaN}]}',
        '{"products": [{}]}, {"end_mark": 1}]} x',
    ]
    batch_df = responses(spark, *bodies)
    assert feed.parse_product_feed(batch_df).isEmpty()
    assert feed.feed_errors(batch_df).count() == len(bodies)


def test_invalid_field_or_element_does_not_affect_valid_values(spark):
    body = """{"end_mark": "x", "products": [
        7, "{\\"id\\": 1}",
        {"id": "2", "title": 5, "offer": "Save", "price": "4.995", "quantity": "plenty"},
        {"ID": 3, "price": 1e2, "quantity": 2.5},
        {"id": 99999999999999999999, "price": 12345678901, "quantity": -1},
        {"id": 4, "id": 5, "price": 1234567890.12}
    ]}"""
    assert collect_sorted_rows(
        feed.parse_product_feed(responses(spark, body)), *ITEM_FIELDS
    ) == [
        (1, None, None, None, None, None),
        (2, None, None, None, None, None),
        (3, 2, "5", "Save", 5, None),
        (4, None, None, None, 100, None),
        (5, None, None, None, None, -1),
        (6, 5, None, None, Decimal("1234567890.12"), None),
    ]
    assert feed.feed_errors(responses(spark, body, '{"products": []}')).isEmpty()


def test_duplicate_json_key_uses_last_value(spark):
    batch_df = responses(spark, '{"products": [{"a": 1, "a": "1", "b.c": null}]}')
    assert collect_sorted_rows(
        feed.feed_field_drift(batch_df), "field", "json_type", "item_count"
    ) == [
        ("a", "string", 1),
        ("b.c", "null", 1),
    ]


def test_json_like_strings_are_typed_as_strings(spark):
    fields = (
        r'"a": "{}", "b": "true", "c" : "x\": [", "d\"": "\\", "e": ["1"], "f": -1e3'
    )
    batch_df = responses(
        spark, '{"products": ["{\\"z\\": 1}", [{"y": 1}], {' + fields + "}]}"
    )
    assert collect_sorted_rows(
        feed.feed_field_drift(batch_df), "field", "json_type"
    ) == [
        *((name, "string") for name in ("a", "b", "c", 'd"')),
        ("e", "array"),
        ("f", "number"),
    ]


def test_parsing_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    batch_df = responses(session, GOOD_BODY)
    for operator in (feed.parse_product_feed, feed.feed_errors, feed.feed_field_drift):
        operator(batch_df).collect()
    assert session.conf.getAll == original_conf


def test_late_or_replayed_batch_does_not_overwrite_stock_levels(spark, tmp_path):
    newer_df = responses(
        spark, '{"products": [{"id": 1, "quantity": 0}]}', None, time="2024-01-02"
    )
    older_df = responses(spark, GOOD_BODY, first_id=5)
    for batch_df in (newer_df, older_df, older_df):
        stock_levels_df = upserts.upsert_stock_levels(batch_df, str(tmp_path))
    assert collect_sorted_rows(stock_levels_df, "id", "title", "in_stock") == [
        (1, None, False),
        (2, "Bravo", False),
        (3, "Charlie", True),
    ]
    assert collect_sorted_rows(upserts.feed_error_log(spark, str(tmp_path)).read()) == [
        (1, 200, None, "bad_body")
    ]
