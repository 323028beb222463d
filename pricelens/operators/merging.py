"""Merge a source store into a target store, using ID maps from ``old_id`` to ``new_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import prices_differ
from pricelens.operators.catalog import build_name_index
from pricelens.operators.history import build_product_timeline
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import (
    number_rows,
    overall_max,
    overall_min,
    previous_row,
)
from pricelens.schemas import PRICES
from pricelens.sources.scratch import materialize


def get_max_id(all_ids: DataFrame, known_ids: DataFrame) -> int:
    """Return the maximum of ``all_ids``, a superset of ``known_ids``, or 0 if there are no IDs.

    Both inputs have one column. Few IDs exceed the largest known ID, so predicate pushdown lets
    the scan skip most rows.
    """
    all_ids = all_ids.toDF("id")
    max_known_id = known_ids.toDF("id").agg(F.max("id")).first()[0]
    if max_known_id is not None:
        all_ids = all_ids.filter(F.col("id") > max_known_id)
    return all_ids.agg(F.coalesce(F.max("id"), F.lit(max_known_id), F.lit(0))).first()[
        0
    ]


def build_product_id_map(
    target_products: DataFrame,
    target_history: DataFrame,
    source_products: DataFrame,
    source_history: DataFrame,
) -> DataFrame:
    """Map every source product ID to a target ID, flagging name matches as ``is_joined``.

    A product whose name exactly matches a target product takes that product's ID. Unmatched IDs,
    including those found only in the history, keep their order and are numbered sequentially after
    the target store's maximum ID.
    """
    name_index = build_name_index(target_products).withColumnRenamed(
        "product_id", "new_id"
    )
    source_names = source_products.select("name", F.col("product_id").alias("old_id"))
    matched = materialize(salted_join(source_names, name_index, ["name"]).drop("name"))

    def union_ids(*tables: DataFrame) -> DataFrame:
        catalog_ids, history_ids = (
            table.select(F.col("product_id").alias("old_id")) for table in tables
        )
        return catalog_ids.union(history_ids)

    max_id = get_max_id(
        union_ids(target_products, target_history), target_products.select("product_id")
    )
    unmatched = (
        union_ids(source_products, source_history)
        .distinct()
        .join(matched, "old_id", "left_anti")
    )
    numbered = number_rows(unmatched, ["old_id"], "number")
    new_ids = numbered.select("old_id", F.col("number") + max_id, F.lit(False))
    return matched.withColumn("is_joined", F.lit(True)).union(new_ids)


def added_products(source_products: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return the source products that are missing from the target store, with remapped IDs."""
    new_ids = id_map.filter(~F.col("is_joined"))
    remapped = source_products.join(new_ids, F.col("product_id") == F.col("old_id"))
    return remapped.withColumn("product_id", F.col("new_id")).select(
        *source_products.columns
    )


def interleave_histories(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge and deduplicate two histories that share product IDs but have disjoint run IDs.

    A product tracked by both stores has the same prices logged twice, so its rows without a price
    change are dropped. Other products keep all of their distinct rows.
    """
    combined = target.withColumn("store", F.lit(1)).unionByName(
        source.withColumn("store", F.lit(2))
    )
    timeline = build_product_timeline(combined).compute(
        before=previous_row(*PRICES),
        first_store=overall_min("store"),
        last_store=overall_max("store"),
    )
    in_both_stores = F.col("product_id").isNotNull() & (
        F.col("first_store") != F.col("last_store")
    )
    should_keep = ~in_both_stores | F.col("before").isNull() | prices_differ("before")
    return timeline.rows.filter(should_keep).select(*target.columns)
