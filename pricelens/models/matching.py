"""Match differently named offers for the same product across shops.

Uses the Fellegi-Sunter (1969) record linkage model, fitted by expectation maximisation, so no
labelled pairs are needed. Candidate pairs are compared on spelling, price and category, and the
model estimates how often matches and non-matches agree on each. One rule is fixed rather than
learned: names that differ in size, age, vintage or a whole word never match. Word frequencies
across names determine whether a similar word is a typo or a distinct word.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import normalize_category, extract_host
from pricelens.operators import articles, spelling
from pricelens.sources.scratch import materialize

# Prior probabilities of each comparison level, for matches (m) and non-matches (u).
_PRIORS = {
    # Levels: same words, typos or abbreviations, different words.
    "spelling": ((0.6, 0.39, 0.01), (0.01, 0.04, 0.95)),
    # Levels: within 25%, within 50%, further apart.
    "price": ((0.8, 0.15, 0.05), (0.4, 0.3, 0.3)),
    # Levels: same category, different category.
    "category": ((0.9, 0.1), (0.7, 0.3)),
}
# Weight of the priors as a pseudo-count of pairs, which stabilises the fit on a small catalogue.
_PRIOR_PAIRS = 20
_FIT_ITERATIONS = 50


def match_products_across_shops(
    products: DataFrame, listings: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Return name pairs that likely refer to the same product, with a shop that uses each name."""
    offers = materialize(
        articles.with_name_features(_build_name_features(products, listings))
    )
    offers = articles.with_lexicon_entries(offers, spelling.build_lexicon(offers))
    pairs = articles.find_candidate_pairs(offers, offers).filter(
        F.col("name_a") < F.col("name_b")
    )
    # Unless all four shops are equal, one name's first shop differs from the other's last shop.
    differs = F.col("a.first_shop") != F.col("b.last_shop")
    comparisons = materialize(
        pairs.select(
            "name_a",
            F.when(differs, F.col("a.first_shop"))
            .otherwise(F.col("a.last_shop"))
            .alias("shop_a"),
            "name_b",
            F.when(differs, F.col("b.last_shop"))
            .otherwise(F.col("b.first_shop"))
            .alias("shop_b"),
            *_comparison_levels(),
        ).filter(F.col("shop_a") != F.col("shop_b"))
    )
    probability = F.round(1 / (1 + F.exp(-_fit_log_odds(comparisons))), 6)
    candidates = comparisons.filter(F.col("spelling") != articles.DIFFERENT)
    scored = candidates.withColumn("probability", probability).drop(*_PRIORS)
    return scored.filter(F.col("probability") >= min_probability)


def _build_name_features(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate shop, mean log price and category features for each name used by a shop."""
    offers = listings.unionByName(products, allowMissingColumns=True).withColumn(
        "shop", extract_host()
    )
    log_price = F.when(F.col("price") > 0, F.log("price")).cast("decimal(12,9)")
    category = F.nullif(normalize_category(), F.lit(""))
    catalog_category = F.when(F.col("product_id").isNotNull(), category)
    return (
        offers.filter(F.col("shop") != "")
        .groupBy("name")
        .agg(
            F.min("shop").alias("first_shop"),
            F.max("shop").alias("last_shop"),
            F.avg(log_price).alias("log_price"),
            # Prefer the catalogue's category, as listings can come from mixed-category front pages.
            F.coalesce(F.max(catalog_category), F.max(category)).alias("category"),
        )
    )


def _comparison_levels() -> list[Column]:
    """Return each comparison's level, indexed as in ``_PRIORS``; null if a value is missing."""
    price_ratio = F.exp(F.abs(F.col("a.log_price") - F.col("b.log_price")))
    return [
        articles.spelling_difference().alias("spelling"),
        ((price_ratio > 1.25).cast("int") + (price_ratio > 1.5).cast("int")).alias(
            "price"
        ),
        (F.col("a.category") != F.col("b.category")).cast("int").alias("category"),
    ]


def _fit_log_odds(comparisons: DataFrame) -> Column:
    """Fit the model to comparison pattern counts (at most 36 rows) and return match log odds."""
    patterns = comparisons.groupBy(*_PRIORS).count().collect()
    counts = np.array([row["count"] for row in patterns], float)
    indicators = {
        name: np.array(
            [[row[name] == level for row in patterns] for level in range(len(m_prior))],
            float,
        )
        for name, (m_prior, _) in _PRIORS.items()
    }

    def fit_log_probs(name: str, prior: tuple, pair_counts: np.ndarray) -> np.ndarray:
        smoothed_counts = indicators[name] @ pair_counts + _PRIOR_PAIRS * np.array(
            prior
        )
        return np.log(smoothed_counts / smoothed_counts.sum())

    matches = non_matches = np.zeros(len(patterns))
    for _ in range(_FIT_ITERATIONS):
        prior_log_odds = np.log((matches.sum() + 1) / (non_matches.sum() + 1))
        weights = {
            name: fit_log_probs(name, m_prior, matches)
            - fit_log_probs(name, u_prior, non_matches)
            for name, (m_prior, u_prior) in _PRIORS.items()
        }
        log_odds = prior_log_odds + sum(
            weights[name] @ indicators[name] for name in _PRIORS
        )
        matches = counts / (1 + np.exp(-log_odds))
        non_matches = counts - matches
    evidence = (F.get(F.lit(weights[name].tolist()), F.col(name)) for name in _PRIORS)
    return sum(
        (F.coalesce(weight, F.lit(0.0)) for weight in evidence),
        F.lit(float(prior_log_odds)),
    )
