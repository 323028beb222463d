"""Multinomial naive Bayes on DataFrames, for any number of labels and words.

A label's cost for a name is its negative log likelihood. Scoring every label that shares a word
with the name would produce names x labels rows for a common word like "750ml". Prediction therefore
uses MaxScore-style pruning (Turtle and Flood 1995): the labels of the most selective word are
scored first, and those of a more common word only if a lower bound does not rule them out. The
result is identical to scoring every label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.skew import salted_join
from pricelens.sources.scratch import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial naive Bayes model.

    ``labels`` holds each label's ``prior`` cost and its cost for an ``unseen`` word. ``pairs`` holds
    both columns plus the word's ``cost`` for each (word, label) pair seen in training.
    """

    labels: DataFrame
    pairs: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float) -> NaiveBayes:
        """Fit the model on rows with a ``label`` and an array of distinct ``words``."""
        tokens = examples.select("label", F.explode("words").alias("word"))
        counts = materialize(tokens.groupBy("word", "label").count())
        vocabulary_size = max(counts.select("word").distinct().count(), 1)
        n_words = F.coalesce(F.sum(F.array_size("words")), F.lit(0))
        labels = materialize(
            examples.groupBy("label").agg(
                _to_fixed_point(-F.log(F.count("*"))).alias("prior"),
                _to_fixed_point(F.log(n_words / smoothing + vocabulary_size)).alias(
                    "unseen"
                ),
            )
        )
        cost = F.col("unseen") - _to_fixed_point(F.log1p(F.col("count") / smoothing))
        pairs = (
            salted_join(counts, labels, ["label"])
            .withColumn("cost", cost)
            .drop("count")
        )
        return cls(labels, materialize(pairs))

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Replace the ``words`` column with the ``predicted`` label. ``key`` must be unique.

        Out-of-vocabulary words are ignored, and rows with the same known words are scored once.
        Ties go to the alphabetically first label. A model fitted on no examples predicts null.
        """
        tokens = materialize(df.select(key, F.explode("words").alias("word")))
        terms_by_selectivity = F.sort_array(
            F.collect_list(F.struct("breadth", "word", "floor"))
        )
        known_tokens = salted_join(tokens, self._vocabulary(), ["word"]).groupBy(key)
        rows_with_bags = materialize(
            df.drop("words")
            .join(known_tokens.agg(terms_by_selectivity.alias("known")), key, "left")
            .withColumn("bag", F.unhex(F.sha2(F.concat_ws(" ", "known.word"), 256)))
        )
        best_label = F.min(F.struct("cost", "label"))["label"].alias("predicted")
        bags = materialize(rows_with_bags.select("bag", "known").distinct())
        predictions = self._contenders(bags).groupBy("bag").agg(best_label)
        return salted_join(rows_with_bags.drop("known"), predictions, ["bag"]).drop(
            "bag"
        )

    def _vocabulary(self) -> DataFrame:
        """Return each word's label count (``breadth``) and cost lower bound (``floor``)."""
        min_unseen_cost = self.labels.agg(F.min("unseen")).scalar()
        return (
            self.pairs.groupBy("word")
            .agg(F.count("*").alias("breadth"), F.min("cost").alias("floor"))
            .withColumn("floor", F.least("floor", min_unseen_cost))
        )

    def _contenders(self, bags: DataFrame) -> DataFrame:
        """Return candidate (``bag``, ``label``, ``cost``) rows, including each bag's best label."""
        length = F.coalesce(F.array_size("known"), F.lit(0))
        fallbacks = self._blind_choices(bags.agg(F.max(length)).first()[0] or 0)
        # Lower bound on the cost of a label never seen with any of the more selective words.
        suffix_window = Window.partitionBy("bag").orderBy(F.desc("place"))
        lower_bound = F.get(fallbacks, "place")["cost"] + F.col("floors")
        terms = materialize(
            bags.select("bag", F.posexplode("known").alias("place", "term"))
            .withColumn("floors", F.sum("term.floor").over(suffix_window))
            .select("bag", "place", "term.word", lower_bound.alias("bound"))
        )

        baselines = bags.select("bag", F.get(fallbacks, length).alias("guess"))
        baselines = baselines.select("bag", "guess.label", "guess.cost")
        is_first_term = F.col("place") == 0
        candidates = materialize(
            self._costs(terms.filter(is_first_term), terms).union(baselines)
        )
        best_costs = candidates.groupBy("bag").agg(F.min("cost").alias("to_beat"))
        remaining_terms = terms.filter(~is_first_term).join(best_costs, "bag")
        unpruned_terms = materialize(
            remaining_terms.filter(F.col("bound") <= F.col("to_beat"))
        )
        return candidates.union(self._costs(unpruned_terms, terms))

    def _blind_choices(self, max_length: int) -> Column:
        """Return an array of the lowest-cost label for 0 to ``max_length`` unseen words."""
        cost = F.col("prior") + F.col("length") * F.col("unseen")
        best_by_length = (
            self.labels.withColumn(
                "length", F.explode(F.sequence(F.lit(0), F.lit(max_length)))
            )
            .groupBy("length")
            .agg(F.min(F.struct("length", cost.alias("cost"), "label")).alias("choice"))
        )
        return best_by_length.agg(F.sort_array(F.collect_list("choice"))).scalar()

    def _costs(self, seed_terms: DataFrame, terms: DataFrame) -> DataFrame:
        """Score each label seen with any of a bag's ``seed_terms`` on all of the bag's ``terms``."""
        candidates = salted_join(
            seed_terms.select("bag", "word"), self.pairs.drop("cost"), ["word"]
        )
        candidate_terms = (
            candidates.drop("word").distinct().join(terms.select("bag", "word"), "bag")
        )
        word_costs = self.pairs.select("word", "label", "cost")
        return (
            salted_join(
                materialize(candidate_terms), word_costs, ["word", "label"], "left"
            )
            .groupBy("bag", "label")
            .agg((F.min("prior") + F.sum(F.coalesce("cost", "unseen"))).alias("cost"))
        )


def _to_fixed_point(value: Column) -> Column:
    """Convert to a fixed-point integer so that sums do not depend on row order."""
    return F.rint(value * 1e9).cast("bigint")
