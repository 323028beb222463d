"""Match other shops' price lists to the catalogue using manually labelled name pairs.

Shops add noise words, such as "(Online Only)", and omit others, such as a manufacturer's legal
suffix. These are learned from the labelled pairs: a word is optional if names that differ by little
else usually match. Names are compared without those words. The labels also show which similar
words are equivalent, such as a shop's usual abbreviations, and which are distinct.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import extract_host
from pricelens.models.words import HOLD_OUT_ONE_IN
from pricelens.operators import articles, spelling
from pricelens.operators.catalog import build_name_index
from pricelens.operators.skew import salted_join
from pricelens.sources.scratch import materialize

# Minimum matching pairs needed to treat a word as optional; fewer could all be labelling errors.
_MIN_OMISSIONS = 3


@dataclass(frozen=True)
class OfferMatcher:
    """A fitted model for matching offers to catalogue products.

    ``optional_words`` has one ``word`` per row. For ``judgements``, see ``build_lexicon``.
    """

    optional_words: DataFrame
    judgements: DataFrame

    @classmethod
    def learn(cls, name_pairs: DataFrame) -> "OfferMatcher":
        """Fit the matcher on the labelled pairs, excluding the holdout set."""
        training = (
            name_pairs.filter(~is_held_out())
            .select("name_a", "name_b", "same")
            .dropna()
        )
        name_features = articles.with_name_features(_get_distinct_names(training))
        names = materialize(name_features.select("name", "variant", "words"))
        only_a, only_b = articles.exclusive_words()
        differences = materialize(
            articles.with_pair_features(training.distinct(), names, names)
            .filter(F.col("a.variant") == F.col("b.variant"))
            .select("same", only_a, only_b, articles.unmatched_words())
            .toDF("same", "only_a", "only_b", "unmatched")
        )
        return cls(
            *map(
                materialize,
                (_learn_optional_words(differences), _label_word_pairs(differences)),
            )
        )

    def match(self, offers: DataFrame, products: DataFrame) -> DataFrame:
        """Return each offer with its ``shop`` and best catalogue match, or nulls if unmatched.

        Exact word matches rank above fuzzy ones (``is_respelt``). Ties go to the highest product ID.
        """
        offer_names = (
            offers.select("name")
            .dropna()
            .distinct()
            .withColumn("is_offered", F.lit(True))
        )
        names = self._describe(
            offer_names.join(build_name_index(products), "name", "full")
        )
        matches = _match_names(
            names.filter("is_offered"), names.dropna(subset="product_id")
        )
        candidate = F.struct(
            F.col("b.product_id"),
            F.col("name_b").alias("product_name"),
            (F.col("difference") == articles.RESPELT).alias("is_respelt"),
        )
        best = F.max_by(
            candidate, F.struct(-F.col("difference"), "b.product_id")
        ).alias("best")
        best_matches = matches.groupBy(F.col("name_a").alias("name")).agg(best)
        return salted_join(offers, best_matches, ["name"], "left").select(
            "offer_id", extract_host().alias("shop"), "name", "price", "best.*"
        )

    def quality(self, name_pairs: DataFrame) -> DataFrame:
        """Compute holdout ``precision`` and ``recall`` of candidate generation plus comparison."""
        holdout = name_pairs.filter(is_held_out()).dropna()
        names = self._describe(
            _get_distinct_names(name_pairs), only=_get_distinct_names(holdout)
        )
        matches = _match_names(names, names).select("name_a", "name_b", "difference")
        is_matched = F.col("difference").isNotNull()
        true_positives = F.count_if(is_matched & F.col("same"))
        return salted_join(holdout, matches, ["name_a", "name_b"], "left").agg(
            F.count("*").alias("test_pairs"),
            F.try_divide(true_positives, F.count_if(is_matched)).alias("precision"),
            F.try_divide(true_positives, F.count_if("same")).alias("recall"),
        )

    def _describe(self, names: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Build matching features for distinct names, excluding optional words.

        ``only`` restricts the output to a subset. Word frequencies are still counted over all names.
        """
        name_features = materialize(articles.with_name_features(names))
        lexicon = spelling.build_lexicon(name_features, self.judgements)
        required_words = lexicon.join(self.optional_words, "word", "left_anti")
        if only is not None:
            name_features = materialize(name_features.join(only, "name", "left_semi"))
        return articles.with_lexicon_entries(name_features, required_words)


def is_held_out() -> Column:
    """Flag holdout pairs by hashing sorted names, so duplicate or reversed pairs share a split."""
    sorted_names = F.least("name_a", "name_b"), F.greatest("name_a", "name_b")
    return F.xxhash64(*sorted_names) % HOLD_OUT_ONE_IN == 0


def _learn_optional_words(differences: DataFrame) -> DataFrame:
    # Skip pairs with unmatched words on both sides, which may be substitutions, not omissions.
    in_a, in_b = (
        F.arrays_overlap("unmatched", col_name) for col_name in ("only_a", "only_b")
    )
    n_matches = F.count_if("same")
    return (
        differences.filter(~(in_a & in_b))
        .select("same", F.explode("unmatched").alias("word"))
        .groupBy("word")
        .agg(
            ((n_matches >= _MIN_OMISSIONS) & (2 * n_matches > F.count("*"))).alias(
                "is_optional"
            )
        )
        .filter("is_optional")
        .select("word")
    )


def _label_word_pairs(differences: DataFrame) -> DataFrame:
    """Label pairs of similar words as equivalent or distinct by majority vote.

    A non-matching name pair votes only if the two words are its sole difference.
    """
    is_sole_difference = (F.size("only_a") == 1) & (F.size("only_b") == 1)
    similar_words = F.filter(
        "only_b", lambda other: spelling.look_alike(F.col("word"), other)
    )
    votes = (
        differences.filter(F.col("same") | is_sole_difference)
        .withColumn("word", F.explode("only_a"))
        .select("word", F.explode(similar_words).alias("other"), "same")
    )
    symmetric_votes = votes.union(votes.select("other", "word", "same")).groupBy(
        "word", "other"
    )
    return symmetric_votes.agg((2 * F.count_if("same") > F.count("*")).alias("same"))


def _get_distinct_names(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.explode(F.array("name_a", "name_b")).alias("name"))
        .dropna()
        .distinct()
    )


def _match_names(left: DataFrame, right: DataFrame) -> DataFrame:
    pairs = articles.find_candidate_pairs(left, right)
    comparisons = pairs.withColumn("difference", articles.spelling_difference())
    return comparisons.filter(F.col("difference") != articles.DIFFERENT)
