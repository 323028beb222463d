"""Parse the stock service's stored JSON responses and compute data quality metrics for them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.operators.feed_bodies import (
    infer_field_types,
    parse_masked_products,
    parse_raw_products,
    with_raw_items,
)
from pricelens.operators.skew import use_all_cores

STATUS_OK = 200

_REQUEST_COLUMNS = ("request_id", "requested_ids", "location_id", "fetched_at")
_INTEGER_PATTERN = r"\A *([+-]?[0-9]++)(\.0+)? *\z"
_NUMBER_PATTERN = r"\A *([+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?) *\z"


def parse_feed_items(responses: DataFrame) -> DataFrame:
    """Return one typed row per item of each valid response, without deduplicating.

    This avoids a shuffle, so prefer it when duplicates are harmless or are removed downstream.
    """
    return _explode_items(with_raw_items(_filter_successful_responses(responses)))


def parse_product_feed(responses: DataFrame) -> DataFrame:
    """Return one typed row per item of each distinct valid response.

    Bodies are parsed map-side, so deduplication compares only the five retained item fields. It
    runs before the explode, while the requested IDs are stored once per response, not per item.
    """
    parsed = with_raw_items(
        use_all_cores(_filter_successful_responses(responses), "request_id")
    )
    return _explode_items(parsed.select(*_REQUEST_COLUMNS, "items").distinct())


def feed_errors(responses: DataFrame) -> DataFrame:
    """Return the distinct responses that failed (bad_status) or lack a product array (bad_body)."""
    has_failed = F.col("status_code") != STATUS_OK
    return (
        responses.filter(has_failed | parse_raw_products().isNull())
        .select("request_id", "status_code", "body", _error_reason())
        .distinct()
    )


@contextmanager
def stock_and_errors(responses: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the distinct ``in_stock_products`` and the ``feed_errors``, parsing each body once.

    Both share a cache within the context. Cached partitions are recomputed if an executor is lost.
    """
    body_if_ok = F.when(F.col("status_code") == STATUS_OK, F.col("body"))
    repartitioned = use_all_cores(responses, "request_id")
    parsed = with_raw_items(
        repartitioned.withColumns({"sent": F.col("body"), "body": body_if_ok})
    )
    error = F.struct("status_code", F.col("sent").alias("body"), _error_reason())
    exploded = _explode_items_outer(
        parsed.withColumn("error", F.when(F.col("items").isNull(), error)), "error"
    )
    is_error = F.col("error").isNotNull()
    results = exploded.filter(is_error | _is_in_stock())
    results = (
        results.drop("requested_ids", "fetched_at", "quantity").distinct().persist()
    )
    try:
        errors = results.filter(is_error).select("request_id", "error.*")
        yield results.filter(~is_error).drop("error"), errors
    finally:
        results.unpersist()


def was_requested() -> Column:
    """Check whether an item's ID was requested. The service also returns unrequested items."""
    return F.array_contains("requested_ids", F.col("id"))


def in_stock_products(items: DataFrame) -> DataFrame:
    """Return the requested items that are in stock."""
    return items.filter(_is_in_stock())


def feed_coverage(responses: DataFrame) -> DataFrame:
    """Count requested, missing, unrequested and in-stock IDs per location and day."""

    def extract_ids(items: Column) -> Column:
        return F.array_compact(F.transform(items["id"], _parse_integer))

    body_if_ok = F.when(F.col("status_code") == STATUS_OK, F.col("body"))
    requested_ids = F.array_distinct(F.array_compact("requested_ids"))
    returned_ids = F.col("answered")
    in_stock_ids = extract_ids(
        F.filter("items", lambda item: _parse_integer(item["quantity"]) > 0)
    )
    id_sets = {
        "asked": F.when(F.col("items").isNotNull(), requested_ids),
        "missing": F.array_except(requested_ids, returned_ids),
        "unrequested": F.array_except(returned_ids, requested_ids),
        "in_stock": F.array_intersect(requested_ids, in_stock_ids),
    }
    return (
        with_raw_items(responses.withColumn("body", body_if_ok))
        .withColumn("answered", extract_ids(F.col("items")))
        .select(
            "request_id",
            "location_id",
            to_day("fetched_at").alias("fetch_date"),
            F.col("items").isNull().alias("failed"),
            *(
                F.coalesce(F.array_size(ids), F.lit(0)).alias(name)
                for name, ids in id_sets.items()
            ),
        )
        .distinct()
        .groupBy("location_id", "fetch_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("failed").alias("failed"),
            *(F.sum(name).alias(name) for name in id_sets),
        )
    )


def feed_field_drift(responses: DataFrame) -> DataFrame:
    """Report schema drift: item count and first/last seen time per field name and JSON type."""
    return (
        use_all_cores(_filter_successful_responses(responses), "request_id")
        .select("request_id", "fetched_at", parse_masked_products().alias("outlines"))
        .distinct()
        .select("fetched_at", F.explode_outer("outlines").alias("outline"))
        .select("fetched_at", F.inline(infer_field_types(F.col("outline"))))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("item_count"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def _filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("status_code") == STATUS_OK)


def _explode_items(parsed: DataFrame) -> DataFrame:
    return _explode_items_outer(parsed).filter(F.col("position").isNotNull())


def _explode_items_outer(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``items`` into typed rows; a null or empty array gives one with null ``position``."""
    item = F.col("item")
    # With a non-outer explode, Spark infers an empty-array filter that parses every body again.
    return parsed.select(
        "*", F.posexplode_outer("items").alias("index", "item")
    ).select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        "requested_ids",
        "location_id",
        "fetched_at",
        _parse_integer(item["id"]).alias("id"),
        item["title"].alias("title"),
        item["offer"].alias("offer"),
        _parse_amount(item["price"]).alias("price"),
        _parse_integer(item["quantity"]).alias("quantity"),
        *extra_cols,
    )


def _is_in_stock() -> Column:
    return was_requested() & (F.col("quantity") > 0)


def _error_reason() -> Column:
    has_failed = F.col("status_code") != STATUS_OK
    return F.when(has_failed, "bad_status").otherwise("bad_body").alias("reason")


def _parse_integer(text: Column) -> Column:
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def _parse_amount(text: Column) -> Column:
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("decimal(12,2)")
