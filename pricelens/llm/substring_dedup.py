"""Deduplicate substrings by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel 2010).

The corpus is split into blocks and serves as its own reference. Parsing every document against
every block would be quadratic, so all blocks first add their word windows to a global index, which
maps each window to the only block that can hold its first occurrence. Each document segment is
routed to that block and greedily factored against the block's local index, comparing the actual
words. A 64-bit hash collision in the global index therefore never causes a false removal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    row_indices,
    row_sums,
    run_bounds,
    rebatch_by_text_size,
    unpack_binary,
)
from pricelens.llm.corpus import select_unique_texts
from pricelens.llm.steps import GROUP_ROWS, skew_join_groups, save, aggregate_groups
from pricelens.llm.word_blocks import (
    WordBlock,
    unpack_responses,
    find_block_with_minimum,
    distinct_keys,
    save_blocks,
    map_blocks_with_responses,
)
from pricelens.sources.scratch import drop_materialized

DEFAULT_MIN_WORDS = 20

_FACTOR_COLUMNS = ("doc_id", "start", "length", "source_doc_id", "source_start")
_SEGMENT_SCHEMA = "reference bigint, doc_id bigint, start bigint, text string"
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def duplicate_spans(docs: DataFrame, min_words: int = DEFAULT_MIN_WORDS) -> DataFrame:
    """Find spans of at least ``min_words`` words that also start earlier in the corpus.

    Earlier means in a document with a smaller ID, or at a smaller offset in the same document.
    Returns ``doc_id``, ``start`` (zero-based) and ``length``, both in words, and the earlier
    occurrence's ``source_doc_id`` and ``source_start``. Spans may overlap. Together they cover
    exactly the repeated windows of ``min_words`` words, but how they are split depends on the
    blocks. For edge cases, see ``remove_duplicate_spans``.
    """
    return _factor_corpus(select_unique_texts(docs), min_words)


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = DEFAULT_MIN_WORDS
) -> DataFrame:
    """Remove the ``duplicate_spans``, keeping only the first occurrence of each passage.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``. Words are removed
    along with their trailing whitespace; everything else is unchanged.

    Null text is returned as an empty string, and long text is searched in full. Rows with a null ID
    are dropped. Rows with the same ID are deduplicated, keeping the maximum text. Empty input
    produces no rows. Other columns are ignored.
    """
    texts = select_unique_texts(docs)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    spans = (
        _factor_corpus(texts, min_words)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_spans, rebatch_by_text_size(batches)),
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def _factor_corpus(texts: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = save_blocks(texts, lower_case=False)
    global_index = find_block_with_minimum(
        blocks, lambda block: _ReferenceBlock(block, min_words).entries()
    )
    routed = map_blocks_with_responses(
        blocks, global_index, partial(_route_segments, min_words), _SEGMENT_SCHEMA
    )
    segments = save(routed.withColumn("bytes", F.octet_length("text")))
    drop_materialized(global_index)

    # To limit skew, replicate heavily referenced blocks and salt their segments across replicas.
    n_replicas = F.ceil(F.sum("bytes") / CHUNK_BYTES).alias("shares")
    replica_counts = save(aggregate_groups(segments, ["reference"], n_replicas))
    salted_segments = skew_join_groups(segments, replica_counts, ["reference"]).select(
        "reference",
        F.pmod(F.xxhash64("doc_id", "start"), "shares").alias("share"),
        "doc_id",
        "start",
        "text",
    )
    replicas = blocks.join(
        replica_counts.drop(GROUP_ROWS).toDF("block", "shares"), "block"
    ).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))

    def factor_segments(block: pa.Table, block_segments: pa.Table) -> pa.Table:
        reference = _ReferenceBlock(WordBlock.from_row(block), min_words)
        chunks = map(
            WordBlock.from_texts, rebatch_by_text_size(block_segments.to_batches())
        )
        block_factors = [
            factor for chunk in chunks for factor in reference.factors(chunk)
        ]
        columns = np.array(block_factors, np.int64).reshape(-1, len(_FACTOR_COLUMNS)).T
        return pa.table(dict(zip(_FACTOR_COLUMNS, columns)))

    factors = save(
        replicas.groupBy("block", "share")
        .cogroup(salted_segments.groupBy("reference", "share"))
        .applyInArrow(
            factor_segments, ", ".join(f"{name} bigint" for name in _FACTOR_COLUMNS)
        )
    )
    drop_materialized(blocks, segments, replica_counts)
    return factors


def _locate_windows(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset and document index within the block."""
    window_counts = np.maximum(block.column("n_words") - width + 1, 0)
    return concat_ranges(block.bounds[:-1], window_counts), row_indices(window_counts)


class _ReferenceBlock:
    """A block with an index from each of its windows to that window's first occurrence."""

    def __init__(self, block: WordBlock, width: int):
        self.block, self.width = block, width
        self.doc_ids = block.column("doc_id")
        self.bounds = block.bounds
        self.starts, self.documents = _locate_windows(block, width)
        self.keys, self.first, self.numbers = distinct_keys(
            block.keys(self.starts, width)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct window's key and first document ID, for the global index."""
        return self.keys, self.doc_ids[self.documents[self.first]]

    def factors(self, segments: WordBlock) -> Iterator[tuple[int, ...]]:
        """Parse each segment greedily: look up its next window in this block and extend the match.

        A window that crosses the end of a factor may have a different source, so parsing resumes at
        the first such window rather than at the end of the factor.
        """
        vocabularies = (
            pa.array(side.vocabulary, pa.binary()) for side in (segments, self.block)
        )
        words = pc.index_in(*vocabularies).fill_null(-1).to_numpy()[segments.words]
        starts, _ = _locate_windows(segments, self.width)
        keys = np.zeros(len(words), np.uint64)
        keys[starts] = segments.keys(starts, self.width)

        bounds = segments.bounds
        offsets = segments.column("start") - bounds[:-1]
        for doc_id, offset, pos, end in zip(
            segments.column("doc_id"), offsets, bounds, bounds[1:]
        ):
            while pos + self.width <= end:
                length, *source = self._match(keys[pos], words[pos:end])
                if length >= self.width and source < [doc_id, pos + offset]:
                    yield doc_id, pos + offset, length, *source
                    pos += length - self.width
                pos += 1

    def _match(self, key: np.uint64, words: np.ndarray) -> tuple[int, int, int]:
        """Match ``words`` at the window for ``key``; return the length, document ID and offset."""
        window = self.first[self.keys.searchsorted(key)]
        start = self.starts[window]
        doc_index = self.documents[window]
        length = _common_prefix_length(
            words, self.block.words[start : self.bounds[doc_index + 1]]
        )
        return length, self.doc_ids[doc_index], start - self.bounds[doc_index]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Compare in exponentially growing chunks, so cost scales with the match, not the inputs."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        stop = min(2 * start + 256, limit)
        is_mismatch = left[start:stop] != right[start:stop]
        if is_mismatch[first_mismatch := is_mismatch.argmax()]:
            return start + first_mismatch
        start = stop
    return limit


def _route_segments(width: int, block: WordBlock, replies: pa.Table) -> pa.Table:
    """Emit a segment for each run of repeated windows that map to the same reference block."""
    local_index = _ReferenceBlock(block, width)
    references = unpack_responses(replies)[local_index.numbers]
    is_first_in_block = local_index.first[local_index.numbers] == np.arange(
        len(references)
    )
    windows = np.flatnonzero((references != block.id) | ~is_first_in_block)
    gaps = windows - np.arange(len(windows))
    runs = run_bounds(references[windows], local_index.documents[windows], gaps)

    first_windows = windows[runs[:-1]]
    lengths = np.diff(runs) + width - 1
    starts = local_index.starts[first_windows]
    doc_indices = local_index.documents[first_windows]
    words = pa.array(block.vocabulary, pa.binary()).take(
        block.words[concat_ranges(starts, lengths)]
    )
    return pa.table(
        {
            "reference": references[first_windows],
            "doc_id": local_index.doc_ids[doc_indices],
            "start": starts - local_index.bounds[doc_indices],
            "text": pc.binary_join(
                to_list_array(words, lengths_to_bounds(lengths)), b" "
            ).view(pa.string()),
        }
    )


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = unpack_binary(rows["text"])
    is_space = _IS_WHITESPACE[data]
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[bounds] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    word_bounds = np.searchsorted(word_starts, bounds)

    # Spans are sorted by both start and end; clip each one so it doesn't overlap the previous one.
    span_counts = pc.list_value_length(rows["spans"]).fill_null(0).to_numpy()
    spans = rows["spans"].flatten()
    span_bounds = lengths_to_bounds(span_counts)
    doc_indices = row_indices(span_counts)
    starts = word_bounds[doc_indices] + spans.field("start").to_numpy()
    stops = starts + spans.field("length").to_numpy()
    starts[1:] = np.maximum(starts[1:], stops[:-1])

    byte_starts = word_starts[starts]
    byte_stops = np.minimum(word_starts[stops], bounds[doc_indices + 1])
    edges = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    deduplicated = pack_binary(
        data[keep_mask],
        bounds - lengths_to_bounds(byte_stops - byte_starts)[span_bounds],
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(word_bounds),
            "n_removed": row_sums(stops - starts, span_bounds),
            "text": deduplicated.view(pa.string()),
        }
    )
