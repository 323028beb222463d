"""Fuzzy name matching for misspellings, spelling variants and renamed products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import normalize_link, normalize_name
from pricelens.operators.catalog import build_name_index
from pricelens.operators.components import connected_components
from pricelens.operators.edit_distance import join_by_edit_distance
from pricelens.operators.set_similarity import find_similar_sets
from pricelens.operators.skew import salted_join, repartition_for_parallelism
from pricelens.operators.timeline import newest
from pricelens.sources.scratch import materialize


def with_trigrams(df: DataFrame, text: Column) -> DataFrame:
    """Add ``elements``: a 64-bit hash of each distinct code point trigram in ``text``."""

    def hash_trigram(first_char: Column, index: Column) -> Column:
        return F.xxhash64(
            first_char, F.get("_points", index + 1), F.get("_points", index + 2)
        )

    start_chars = F.slice("_points", 1, F.greatest(F.size("_points") - 2, F.lit(0)))
    return (
        df.withColumn("_points", F.split(text, ""))
        .withColumn(
            "elements", F.array_distinct(F.transform(start_chars, hash_trigram))
        )
        .drop("_points")
    )


def similar_product_names(
    products: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Find product pairs whose normalised names have a high trigram Jaccard similarity."""
    trigram_sets = with_trigrams(
        repartition_for_parallelism(build_name_index(products), "product_id"),
        normalize_name("name"),
    )
    pairs = find_similar_sets(
        trigram_sets.select(F.col("product_id").alias("id"), "elements"), min_similarity
    )
    return pairs.drop("shared").toDF("product_id_a", "product_id_b", "similarity")


def watchlist_name_suggestions(watchlist: DataFrame, products: DataFrame) -> DataFrame:
    """Return unmatched watchlist names with the closest product within edit distance 2, if any."""
    name_index = build_name_index(products)
    unmatched_names = materialize(
        watchlist.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("watch_rows"))
        .join(name_index, "name", "left_anti")
        .withColumn("query", normalize_name("name"))
    )
    normalized_names = name_index.select(
        normalize_name("name").alias("text"),
        "product_id",
        F.col("name").alias("suggested_name"),
    )
    catalog_names = materialize(newest(normalized_names, ["text"], ["product_id"]))
    candidates = join_by_edit_distance(
        unmatched_names.select("query").distinct(), catalog_names.select("text")
    ).join(catalog_names, "text")
    best_matches = newest(
        candidates.withColumn("nearness", -F.col("distance")),
        ["query"],
        ["nearness", "product_id"],
    )
    return unmatched_names.join(best_matches, "query", "left").select(
        "name", "watch_rows", "product_id", "suggested_name", "distance"
    )


def product_identity_groups(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Group names that are connected, directly or transitively, by shared links."""
    observations = products.select("name", "link", "product_id").unionByName(
        listings.select("name", "link"), allowMissingColumns=True
    )
    name_links = materialize(
        observations.groupBy("name", normalize_link().alias("link")).agg(
            F.max("product_id").alias("product_id")
        )
    )
    # Connect each of a link's names to its minimum name instead of building all pairwise edges.
    hubs = (
        name_links.filter(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.min("name").alias("hub"), F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    components = connected_components(
        salted_join(name_links, hubs, ["link"]).select("name", "hub")
    )
    members = components.withColumnRenamed("node", "name")
    name_index = build_name_index(name_links)
    groups = (
        members.join(name_index, "name")
        .groupBy("component")
        .agg(
            F.min("name").alias("group_name"),
            F.count("*").alias("group_size"),
            F.max("product_id").alias("group_product_id"),
        )
    )
    return name_index.join(
        salted_join(members, groups, ["component"]), "name", "left"
    ).select(
        "name",
        F.coalesce("group_name", "name").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_product_id", "product_id").alias("product_id"),
    )
