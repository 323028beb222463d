"""Score documents with an n-gram language model trained on the corpus to detect unnatural text.

The model is unpruned, so it grows with the corpus and cannot fit on a single machine. Counts are
aggregated across the cluster, and each block of documents receives only the counts for its own
n-grams. It uses them to build the part of the backoff automaton reachable from its text.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.backoff_automaton import BackoffAutomaton, Ngrams, Smoothing
from pricelens.llm.batches import lengths_to_bounds, concat_ranges, row_sums
from pricelens.llm.corpus import select_unique_texts
from pricelens.llm.steps import save
from pricelens.llm.word_blocks import (
    WordBlock,
    unpack_responses,
    distinct_keys,
    save_blocks,
    sum_over_blocks,
    map_blocks_with_responses,
)
from pricelens.sources.scratch import drop_materialized

DEFAULT_SMOOTHING = Smoothing()

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Score all documents with a model trained on those where ``held_out`` is false or null.

    Tokens are the words, with A-Z lowercased, plus one end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigrams only) and ``score`` (n-grams up to ``order``), and
    ``perplexity``. N-grams are keyed by 64-bit hashes.

    Null or empty text yields only the end token, and long text is not truncated. Rows with a null
    ID are dropped. Rows are deduplicated by ID, keeping the text that sorts last. All scores are 0
    if there are no training documents, and empty input returns no rows. Other columns are
    ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_unique_texts(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    blocks = save_blocks(texts, lower_case=True)
    ngram_counts = [
        sum_over_blocks(blocks, partial(_count_training_ngrams, n + 1))
        for n in range(order)
    ]

    train_docs = blocks.select(F.inline("documents")).filter(~F.col("held_out"))
    train_tokens = train_docs.agg(F.sum(F.col("n_words") + 1)).first()[0] or 0
    unigram_ranges = ngram_counts[0].select("key_range", "range_keys").distinct()
    distinct_tokens = unigram_ranges.agg(F.sum("range_keys")).first()[0] or 0

    replies = (
        df.withColumn("length", F.lit(n + 1)) for n, df in enumerate(ngram_counts)
    )
    score_fn = partial(_score_block, order, smoothing, train_tokens, distinct_tokens)
    scores = save(
        map_blocks_with_responses(
            blocks, reduce(DataFrame.union, replies), score_fn, _SCORE_SCHEMA
        )
    )
    drop_materialized(blocks, *ngram_counts)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _with_end_tokens(block: WordBlock) -> WordBlock:
    """Append an end token to each document, using an empty word so it cannot collide with text."""
    tokens = np.insert(block.words, block.bounds[1:], len(block.vocabulary))
    return WordBlock(block.documents, tokens, [*block.vocabulary, b""])


def _extract_ngrams(
    token_block: WordBlock, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram end positions and keys. The preceding end token acts as a start token."""
    ends = np.flatnonzero(concat_ranges(2, token_block.column("n_words") + 1) >= length)
    padded_block = WordBlock(
        token_block.documents,
        np.insert(token_block.words, 0, token_block.words[-1]),
        token_block.vocabulary,
    )
    return ends, padded_block.keys(ends + 2 - length, length)


def _count_training_ngrams(
    length: int, block: WordBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram keys in the block and their counts in its training documents."""
    ends, keys = _extract_ngrams(_with_end_tokens(block), length)
    unique_keys, counts = np.unique(keys, return_counts=True)
    is_held_out = np.repeat(block.column("held_out"), block.column("n_words") + 1)[ends]
    np.subtract.at(counts, np.searchsorted(unique_keys, np.sort(keys[is_held_out])), 1)
    return unique_keys, counts


def _score_block(
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    distinct_tokens: int,
    block: WordBlock,
    replies: pa.Table,
) -> pa.Table:
    token_block = _with_end_tokens(block)

    def build_level(length: int) -> Ngrams:
        ends, keys = _extract_ngrams(token_block, length)
        _, first_indices, ngram_ids = distinct_keys(keys)
        counts = unpack_responses(replies.filter(pc.equal(replies["length"], length)))
        return Ngrams(ends, ngram_ids, first_indices, counts)

    levels = [build_level(n + 1) for n in range(order)]
    smoothed_total = train_tokens + smoothing.added * (distinct_tokens + 1)
    automaton = BackoffAutomaton.build(
        token_block.words, levels, order, smoothed_total, smoothing
    )
    unigram_counts = levels[0].counts[levels[0].numbers]
    bounds = lengths_to_bounds(block.column("n_words") + 1)
    return pa.table(
        {
            "doc_id": block.column("doc_id"),
            "held_out": block.column("held_out"),
            "n_tokens": np.diff(bounds),
            "n_known": row_sums(unigram_counts > 0, bounds),
            "train_tokens": np.full(len(block.documents), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + smoothing.added) / smoothed_total),
                bounds[:-1],
            ),
            "score": np.add.reduceat(
                automaton.traverse(token_block.words), bounds[:-1]
            ),
        }
    )
