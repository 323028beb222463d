"""Tests for corpus-wide n-gram aggregations, with and without an intermediate relay stage."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from pricelens.llm import word_blocks
from pricelens.llm.corpus import is_held_out
from pricelens.llm.jaccard_join import near_duplicate_groups
from pricelens.llm.lm_scoring import score_documents
from pricelens.llm.substring_dedup import remove_duplicate_spans
from pricelens.llm.word_blocks import RELAY_ABOVE_SETTING, WordBlock, unpack_responses
from pricelens.session import temporary_setting

BLOCKS = 16


def create_corpus_df(spark, texts, blocks):
    rdd = spark.sparkContext.parallelize(list(enumerate(texts, -5)), blocks)
    return spark.createDataFrame(rdd, "doc_id bigint, text string")


@pytest.fixture(scope="module")
def texts():
    """Return texts with a common prefix, including some exact and near duplicates."""
    rng = random.Random(0)
    prefix = " ".join(f"common{i}" for i in range(25))
    bodies = [" ".join(f"w{rng.randrange(600)}" for _ in range(60)) for _ in range(40)]
    return [
        f"{prefix} {text}"
        for text in (*bodies, *bodies[:4], *(f"{text} end" for text in bodies[4:8]))
    ]


@pytest.fixture(scope="module")
def blocks(spark, texts):
    return word_blocks.save_blocks(
        create_corpus_df(spark, texts, BLOCKS), lower_case=False
    )


@pytest.mark.parametrize(
    ("relay_above", "rows_per_block"), [(BLOCKS, BLOCKS), (BLOCKS - 1, 4)]
)
def test_computes_total_count_and_first_block_per_word(
    spark, blocks, relay_above, rows_per_block
):
    def count_words(block):
        return np.unique(block.keys(np.arange(len(block.words)), 1), return_counts=True)

    def tag_with_block_id(block):
        keys = count_words(block)[0]
        return keys, np.full(len(keys), block.id)

    with temporary_setting(spark, RELAY_ABOVE_SETTING, relay_above):
        sums = word_blocks.sum_over_blocks(blocks, count_words).toArrow()
        min_blocks = word_blocks.find_block_with_minimum(
            blocks, tag_with_block_id
        ).toArrow()

    block_table = blocks.toArrow().sort_by("block")
    decoded_blocks = [WordBlock.from_row(block_table, i) for i in range(BLOCKS)]
    totals, first_block = Counter(), {}
    for block in decoded_blocks:
        for key, count in zip(*count_words(block)):
            totals[key] += count
            first_block.setdefault(key, block.id)
    for block in decoded_blocks:
        for responses, expected in ((sums, totals), (min_blocks, first_block)):
            block_responses = responses.filter(pc.equal(responses["block"], block.id))
            assert unpack_responses(block_responses).tolist() == [
                expected[key] for key in count_words(block)[0]
            ]
            assert len(block_responses) <= rows_per_block
    keys_per_range = dict(
        zip(sums["key_range"].to_pylist(), sums["range_keys"].to_pylist())
    )
    assert len(keys_per_range) == rows_per_block and sum(
        keys_per_range.values()
    ) == len(totals)


def score_with_a_fold_held_out(docs):
    return score_documents(docs, is_held_out(10))


@pytest.mark.parametrize(
    "operator",
    [score_with_a_fold_held_out, near_duplicate_groups, remove_duplicate_spans],
)
def test_relayed_aggregation_matches_direct_aggregation(spark, texts, operator):
    docs = create_corpus_df(spark, [*texts, None, "", " ", "one"], blocks=5)
    direct_rows = sorted(operator(docs).collect())
    with temporary_setting(spark, RELAY_ABOVE_SETTING, 0):
        assert sorted(operator(docs).collect()) == direct_rows
    assert len(direct_rows) == len(texts) + 4


@pytest.mark.parametrize("short_texts", [[], [None, "", "too short for a window"]])
def test_relayed_aggregation_handles_corpus_without_ngrams(spark, short_texts):
    with temporary_setting(spark, RELAY_ABOVE_SETTING, 0):
        cleaned = remove_duplicate_spans(
            create_corpus_df(spark, short_texts, blocks=2)
        ).collect()
    assert [row.n_removed for row in cleaned] == [0] * len(short_texts)
