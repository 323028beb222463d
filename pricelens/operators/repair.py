"""Repair and maintenance transformations for the store's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import to_day
from pricelens.functions.money import prices_differ
from pricelens.operators.catalog import build_name_index
from pricelens.operators.history import build_product_timeline
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import Timeline, previous_row
from pricelens.schemas import HISTORY_ORDER, LOCAL_TIME, PRICES
from pricelens.sources.scratch import materialize


def compact_history(history: DataFrame) -> DataFrame:
    """Drop duplicate and unchanged rows from the history, preserving every price change."""
    return _drop_unchanged_rows(build_product_timeline(history)).select(
        *history.columns
    )


def duplicate_product_map(products: DataFrame) -> DataFrame:
    """Map each duplicate product's ``old_id`` to ``new_id``, the highest ID with the same name."""
    canonical_ids = build_name_index(products).withColumnRenamed("product_id", "new_id")
    return (
        salted_join(products.select("name", "product_id"), canonical_ids, ["name"])
        .filter(F.col("product_id") != F.col("new_id"))
        .select(F.col("product_id").alias("old_id"), "new_id")
    )


def drop_merged_products(products: DataFrame, id_map: DataFrame) -> DataFrame:
    return products.join(id_map, F.col("product_id") == F.col("old_id"), "left_anti")


def reassign_history(history: DataFrame, id_map: DataFrame) -> DataFrame:
    """Remap the history of merged products to their canonical IDs, keeping every row."""
    id_lookup = id_map.withColumnRenamed("old_id", "product_id")
    return (
        salted_join(history, id_lookup, ["product_id"], "left")
        .withColumn("product_id", F.coalesce("new_id", "product_id"))
        .select(*history.columns)
    )


def merged_product_summary(
    products: DataFrame, history: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Return each product's merged IDs, history row count and latest prices after a repair."""
    merged_ids = id_map.groupBy(F.col("new_id").alias("product_id")).agg(
        F.sort_array(F.collect_list("old_id")).alias("merged_ids")
    )
    history_stats = history.groupBy("product_id").agg(
        F.count("*").alias("history_rows"),
        F.max(F.struct(*HISTORY_ORDER, *PRICES)).alias("latest"),
    )
    return (
        products.join(merged_ids, "product_id", "left")
        .join(history_stats, "product_id", "left")
        .select(
            "product_id",
            "name",
            F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias(
                "merged_ids"
            ),
            F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
            "latest.price",
            "latest.sale_price",
        )
    )


def late_listings(
    listings: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the distinct listings that are older than their product's latest history row."""
    latest_timestamps = history.groupBy("product_id").agg(
        F.max("observed_at").alias("last_logged_at")
    )
    product_lookup = build_name_index(products).join(latest_timestamps, "product_id")
    return (
        salted_join(listings.drop("category", "link"), product_lookup, ["name"])
        .filter(F.col("observed_at") < F.col("last_logged_at"))
        .drop("name", "last_logged_at")
        .distinct()
    )


def insert_late_history(
    history: DataFrame, late_rows: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Merge late-arriving rows into the history and compact the products in ``affected_ids``.

    ``late_rows`` belong to a run newer than all stored runs, so they sort last on timestamp ties.
    """
    merged = build_product_timeline(history.unionByName(late_rows)).join(
        affected_ids, "left_semi"
    )
    unaffected_rows = salted_join(history, affected_ids, ["product_id"], "left_anti")
    return unaffected_rows.unionByName(_drop_unchanged_rows(merged))


def retract_history(history: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Deduplicate the history and set ``is_removed`` on rows deleted by rolling back ``run_ids``.

    Also flags rows that only restored the prices changed by a retracted run.
    """
    run_flags = run_ids.select("run_id", F.lit(True).alias("is_removed"))
    flagged_history = materialize(salted_join(history, run_flags, ["run_id"], "left"))
    is_retracted = F.col("is_removed").isNotNull()
    remaining = (
        build_product_timeline(flagged_history)
        .compute(before=previous_row("is_removed"))
        .filter(~is_retracted)
        .compute(standing=previous_row(*PRICES))
        .rows
    )
    is_redundant = F.col("standing").isNotNull() & ~prices_differ("standing")
    flagged_remaining = remaining.withColumn(
        "is_removed", F.col("before.is_removed").isNotNull() & is_redundant
    )
    return flagged_remaining.select(*flagged_history.columns).union(
        flagged_history.filter(is_retracted).distinct()
    )


def retract_products(
    products: DataFrame, remaining_history: DataFrame, run_ids: DataFrame
) -> DataFrame:
    """Reassign products first seen in ``run_ids`` to their earliest remaining run.

    Those with no remaining history are flagged ``is_removed``.
    """
    run_flags = run_ids.select(
        F.col("run_id").alias("first_run_id"), F.lit(True).alias("is_affected")
    )
    first_runs = remaining_history.groupBy("product_id").agg(
        F.min("run_id").alias("next_run_id")
    )
    is_affected = F.col("is_affected").isNotNull()
    new_first_run_id = F.coalesce(
        F.when(is_affected, F.col("next_run_id")), "first_run_id"
    )
    return (
        salted_join(products, run_flags, ["first_run_id"], "left")
        .join(first_runs, "product_id", "left")
        .withColumn("first_run_id", new_first_run_id)
        .withColumn("is_removed", is_affected & F.col("next_run_id").isNull())
        .select(*products.columns, "is_removed")
    )


def split_by_age(
    history: DataFrame, retention_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split the history into retained and expired rows, keeping ``retention_days`` whole days.

    Each product's latest row before the cutoff is retained regardless of age, as it holds the
    price at the start of the retention window. Duplicate rows go to the same output.
    """
    last_day = history.agg(F.max(to_day()).cast("string")).first()[0]
    cutoff = F.date_sub(F.lit(last_day).cast("date"), retention_days).cast(LOCAL_TIME)
    is_before_cutoff = F.col("observed_at") < cutoff
    sort_key = F.struct(*HISTORY_ORDER)
    old_rows = history.filter(is_before_cutoff)
    latest_sort_keys = old_rows.groupBy("product_id").agg(F.max(sort_key).alias("last"))
    is_last = (sort_key == F.col("last")).alias("is_last")
    flagged_rows = materialize(
        salted_join(old_rows, latest_sort_keys, ["product_id"]).select(
            *history.columns, is_last
        )
    )
    retained, superseded = (
        flagged_rows.filter(F.col("is_last") == flag).drop("is_last")
        for flag in (True, False)
    )
    return history.filter(~is_before_cutoff).union(retained), superseded


def subtract_history(history: DataFrame, other: DataFrame) -> DataFrame:
    """Return the history rows whose ``(run_id, seq)`` key is not in ``other``."""
    join_keys = ["run_id", "seq"]
    return salted_join(
        history, other.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _drop_unchanged_rows(timeline: Timeline) -> DataFrame:
    with_previous = timeline.compute(before=previous_row(*PRICES)).rows
    return with_previous.filter(
        F.col("before").isNull() | prices_differ("before")
    ).drop("before")
