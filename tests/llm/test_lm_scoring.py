"""Tests that backoff automaton scores match the n-gram model's recursive definition."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens.llm.backoff_automaton import Smoothing
from pricelens.llm.lm_scoring import score_documents
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    deduplicate_texts_by_id,
    random_words,
    split_words,
)

SMOOTHING = Smoothing(added=0.1, prior=2.0, trust=0.9)
END_TOKEN = ""


def reference_lm_scores(texts: dict[int, str], order: int) -> dict[int, tuple]:
    tokens_by_id = {
        doc_id: (END_TOKEN, *split_words(text, True), END_TOKEN)
        for doc_id, text in texts.items()
    }
    ngram_counts = Counter(
        tokens[start : end + 1]
        for doc_id, tokens in tokens_by_id.items()
        if doc_id % 3
        for end in range(1, len(tokens))
        for start in range(max(end + 1 - order, 0), end + 1)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (
                context_counts[()] + 0.1 * (vocab_size + 1)
            )
        context_count = context_counts[ngram[:-1]]
        weight = SMOOTHING.trust * context_count / (context_count + SMOOTHING.prior)
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    def score(tokens: tuple, max_order: int) -> float:
        ngrams = (
            tokens[max(end + 1 - max_order, 0) : end + 1]
            for end in range(1, len(tokens))
        )
        return sum(math.log10(probability(ngram)) for ngram in ngrams)

    return {
        doc_id: (
            len(tokens) - 1,
            sum(ngram_counts[(token,)] > 0 for token in tokens[1:]),
            context_counts[()],
            score(tokens, 1),
            score(tokens, order),
        )
        for doc_id, tokens in tokens_by_id.items()
    }


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_including_edge_cases(spark, order):
    rng = random.Random(order)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(300), 6)).title())
        for n in range(40)
    ]
    rows += edge_case_rows()
    scores_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 == 0, order, SMOOTHING
    )
    expected = reference_lm_scores(deduplicate_texts_by_id(rows), order)
    actual = collect_by_id(scores_df)
    assert actual.keys() == expected.keys()
    for doc_id, row in actual.items():
        columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        assert tuple(row[name] for name in columns) == pytest.approx(
            expected[doc_id], rel=1e-10
        )
        assert row["held_out"] == (doc_id % 3 == 0)


def test_scores_match_hand_computed_example(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "A c")])
    smoothing = Smoothing(added=1, prior=1, trust=1)
    row = collect_by_id(score_documents(docs_df, F.col("doc_id") == 2, 2, smoothing))[2]
    # Unigram probability is 2/7, or 1/7 if unseen. A context seen once has interpolation weight 1/2.
    assert 10 ** row["base_score"] == pytest.approx(2 / 7 * 1 / 7 * 2 / 7)
    assert 10 ** row["score"] == pytest.approx((1 / 2 + 1 / 7) * (1 / 14) * (2 / 7))
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 2, 3)


def test_scores_are_zero_without_training_documents(spark):
    scores = collect_by_id(
        score_documents(documents(spark, [(1, "a b a"), (2, None)]), F.lit(True))
    )
    assert [(row["n_known"], row["score"]) for row in scores.values()] == [
        (0, 0),
        (0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(False), order=2).count() == 0
