"""Store a corpus as blocks of dictionary-encoded words and aggregate n-grams across blocks.

One row per n-gram would be many times larger than the text. Instead, each block hashes its n-grams
to distinct 64-bit keys and sends one packed request row per key range. Responses come back in key
order, so keys are shuffled only once. An n-gram costs one entry per block regardless of its
frequency, and the size of each block and key range stays constant as the corpus grows.

With very many blocks, each request would hold a single key, and the range containing a hot key
would receive a request from every block. In that case, relays pre-aggregate the requests from
groups of blocks, limiting the rows each task sends or receives to about ``sqrt(n_blocks)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    pack_binary,
    row_sums,
    run_bounds,
    rebatch_by_text_size,
    unpack_binary,
)
from pricelens.llm.steps import save
from pricelens.sources.scratch import drop_materialized

# Relays do not affect results. They add two shuffles, so they are only enabled once requests shrink
# to about ten keys per row.
RELAY_ABOVE_SETTING = "spark.pricelens.relayAboveBlocks"
DEFAULT_RELAY_ABOVE = 65_536
_RELAY_ROUNDS = 2

_REQUEST_SCHEMA = "block bigint, key_range bigint, keys binary, values binary"
_RESPONSE_SCHEMA = "block bigint, key_range bigint, answers binary"
_RELAY_REQUEST_SCHEMA = f"{_REQUEST_SCHEMA}, senders binary, relay bigint, gaps binary"

# An odd multiplier for the rolling hash, and its inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordBlock:
    """A block of complete documents. ``words`` holds their words as indices into ``vocabulary``."""

    documents: pa.StructArray
    words: np.ndarray
    vocabulary: list[bytes]

    @classmethod
    def from_texts(cls, batch: pa.RecordBatch) -> WordBlock:
        """Split ``text`` into words, storing other columns and ``n_words`` as document metadata."""
        tokens = pc.ascii_split_whitespace(batch["text"])
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word).cast(pa.binary()).dictionary_encode()
        n_words = pa.array(row_sums(is_word, tokens.offsets.to_numpy()))
        documents = (
            batch.drop_columns("text")
            .append_column("n_words", n_words)
            .to_struct_array()
        )
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(documents, words.indices.to_numpy(), vocabulary)

    @classmethod
    def from_row(cls, blocks: pa.Table | pa.RecordBatch, row: int = 0) -> WordBlock:
        words = np.frombuffer(blocks["words"][row].as_py(), np.int32)
        vocabulary = blocks["vocabulary"][row].as_py().split()
        return cls(blocks["documents"][row].values, words, vocabulary)

    def to_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [self.id],
                "documents": to_list_array(self.documents, [0, len(self.documents)]),
                "words": [self.words.tobytes()],
                "vocabulary": [b" ".join(self.vocabulary)],
            }
        )

    @property
    def id(self) -> int:
        return int(self.column("doc_id")[0])

    @property
    def bounds(self) -> np.ndarray:
        return lengths_to_bounds(self.column("n_words"))

    def column(self, name: str) -> np.ndarray:
        return self.documents.field(name).to_numpy(zero_copy_only=False)

    def keys(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute the rolling hash of each word span. Hashes are consistent across blocks."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64
        )
        n_words = len(self.words)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes[self.words] * np.full(n_words, _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(n_words, _HASH_BASE_INVERSE, np.uint64).cumprod()
        return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]


# Returns a block's distinct keys in ascending order, and an integer value for each key.
KeyValueExtractor = Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]
# Reduces (key index, value, sender) entries to one value and one result per key. Merging partial
# outputs again, with the results as senders, must be equivalent to merging all entries at once.
_MergeFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their first-occurrence indices, and the inverse indices."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    first_indices = np.full(len(unique_keys), len(keys))
    np.minimum.at(first_indices, key_indices, np.arange(len(keys)))
    return unique_keys, first_indices, key_indices


def save_blocks(texts: DataFrame, lower_case: bool) -> DataFrame:
    """Materialize texts with distinct IDs as one row per block, each sorted by ``doc_id``."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            if lower_case:
                batch = batch.drop_columns("text").append_column(
                    "text", pc.ascii_lower(batch["text"])
                )
            yield WordBlock.from_texts(batch.sort_by("doc_id")).to_row()

    fields_ddl = "".join(
        f"{name}: {dtype}, " for name, dtype in texts.drop("text").dtypes
    )
    documents_ddl = f"documents array<struct<{fields_ddl}n_words: bigint>>"
    schema = f"block bigint, {documents_ddl}, words binary, vocabulary binary"
    return save(texts.mapInArrow(to_blocks, schema))


def sum_over_blocks(blocks: DataFrame, extractor: KeyValueExtractor) -> DataFrame:
    """Sum each key's values across all blocks and return the sums as packed responses."""

    def merge_sums(
        key_indices: np.ndarray, values: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sums = np.zeros(key_indices.max() + 1, np.int64)
        np.add.at(sums, key_indices, values)
        return sums, sums

    return _aggregate_across_blocks(blocks, extractor, merge_sums)


def find_block_with_minimum(
    blocks: DataFrame, extractor: KeyValueExtractor
) -> DataFrame:
    """Find the block with each key's minimum value and return the block IDs as packed responses."""

    def merge_argmin(
        key_indices: np.ndarray, values: np.ndarray, senders: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        min_values = np.full(key_indices.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_values, key_indices, values)
        is_min = values == min_values[key_indices]
        block_ids = np.empty_like(min_values)
        block_ids[key_indices[is_min]] = senders[is_min]
        return min_values, block_ids

    return _aggregate_across_blocks(blocks, extractor, merge_argmin)


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[WordBlock, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its responses and apply ``func``."""

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(WordBlock.from_row(block), block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Unpack a block's responses into one result per requested key, in request order."""
    return unpack_binary(responses.sort_by("key_range")["answers"], np.int64)[0]


def _aggregate_across_blocks(
    blocks: DataFrame, extractor: KeyValueExtractor, merge: _MergeFunction
) -> DataFrame:
    """Aggregate by key and materialize one response per block and key range.

    ``range_keys`` counts the keys in the range that have a non-zero result.
    """
    n_blocks = max(blocks.count(), 2)
    if n_blocks > int(
        blocks.sparkSession.conf.get(RELAY_ABOVE_SETTING, str(DEFAULT_RELAY_ABOVE))
    ):
        return _aggregate_via_relays(
            blocks, extractor, merge, fan_out=math.isqrt(n_blocks - 1) + 1
        )
    return save(
        _compute_responses(
            _build_requests(blocks, extractor, _range_width(n_blocks)), merge
        )
    )


def _aggregate_via_relays(
    blocks: DataFrame, extractor: KeyValueExtractor, merge: _MergeFunction, fan_out: int
) -> DataFrame:
    """Aggregate in two stages, using relays to pre-aggregate requests.

    Each relay handles one of ``fan_out`` block groups in one of ``fan_out`` coarse key ranges, so
    it receives about as many keys as a block contains. It then sends requests, as a block would,
    to the ``fan_out`` fine ranges within its coarse range. Relayed keys are stored on disk twice,
    so coarse ranges are processed in rounds to use no more disk space than direct aggregation.
    """
    round_responses = [
        _run_relay_round(blocks, extractor, merge, fan_out, round_index)
        for round_index in range(_RELAY_ROUNDS)
    ]
    responses = save(reduce(DataFrame.union, round_responses))
    drop_materialized(*round_responses)
    return responses


def _run_relay_round(
    blocks: DataFrame,
    extractor: KeyValueExtractor,
    merge: _MergeFunction,
    fan_out: int,
    round_index: int,
) -> DataFrame:
    """Materialize the responses for the coarse key ranges assigned to this round.

    Along with its merged requests, each relay emits one routing row per block. Its ``gaps`` column
    holds the delta-encoded indices of the block's keys among the relay's keys. These route results
    back to the blocks, so responses do not need to include keys.
    """
    fine_width = _range_width(fan_out**2)
    coarse_width = fine_width * fan_out

    def extract_for_round(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        keys, values = extractor(block)
        is_in_round = (
            keys // np.uint64(coarse_width) % np.uint64(_RELAY_ROUNDS) == round_index
        )
        return keys[is_in_round], values[is_in_round]

    def merge_requests(requests: pa.Table) -> pa.Table:
        keys, key_indices, values, senders = _unpack_requests(requests)
        values, senders = merge(key_indices, values, senders)
        relay_id = requests["relay"][0].as_py()
        merged_requests = pa.table(
            _partition_by_key_range(
                relay_id, fine_width, keys, values=values, senders=senders
            )
        )
        offsets = _entry_offsets(requests)
        deltas = np.diff(key_indices, prepend=0)
        deltas[offsets[:-1]] = key_indices[offsets[:-1]]
        routes = requests.select(["block", "key_range", "relay"])
        routes = routes.append_column(
            "gaps", pack_binary(deltas.astype(np.int32), offsets)
        )
        return pa.concat_tables([merged_requests, routes], promote_options="default")

    def route_responses(routes: pa.Table, responses: pa.Table) -> pa.Table:
        deltas, offsets = unpack_binary(routes["gaps"], np.int32)
        prefix_sums = lengths_to_bounds(deltas)
        key_indices = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        results = pack_binary(unpack_responses(responses)[key_indices], offsets)
        return routes.select(["block", "key_range"]).append_column("answers", results)

    relay_id = F.pmod(F.xxhash64("block"), F.lit(fan_out)) * fan_out + F.col(
        "key_range"
    )
    block_requests = _build_requests(
        blocks, extract_for_round, coarse_width
    ).withColumn("relay", relay_id)
    relay_output = save(
        block_requests.groupBy("relay").applyInArrow(
            merge_requests, _RELAY_REQUEST_SCHEMA
        )
    )
    is_route = F.col("relay").isNotNull()
    relay_responses = save(
        _compute_responses(relay_output.filter(~is_route).drop("relay", "gaps"), merge)
    )
    # Small enough to broadcast: one row per coarse range, or 10,000 rows for 100 million blocks.
    range_key_counts = (
        relay_responses.select("key_range", "range_keys")
        .distinct()
        .groupBy(F.floor(F.col("key_range") / fan_out).alias("key_range"))
        .agg(F.sum("range_keys").alias("range_keys"))
    )
    routes = relay_output.filter(is_route).select("block", "key_range", "relay", "gaps")
    relay_groups = routes.groupBy("relay").cogroup(relay_responses.groupBy("block"))
    block_responses = relay_groups.applyInArrow(route_responses, _RESPONSE_SCHEMA)
    responses = save(block_responses.join(F.broadcast(range_key_counts), "key_range"))
    drop_materialized(relay_output, relay_responses)
    return responses


def _build_requests(
    blocks: DataFrame, extractor: KeyValueExtractor, range_width: int
) -> DataFrame:
    def to_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = WordBlock.from_row(batch, row)
                keys, values = extractor(block)
                yield _partition_by_key_range(
                    block.id, range_width, keys, values=values.astype(np.int64)
                )

    return blocks.mapInArrow(to_requests, _REQUEST_SCHEMA)


def _compute_responses(requests: DataFrame, merge: _MergeFunction) -> DataFrame:
    def aggregate_range(range_requests: pa.Table) -> pa.Table:
        _, key_indices, values, senders = _unpack_requests(range_requests)
        _, results = merge(key_indices, values, senders)
        range_key_counts = pa.array(
            np.full(len(range_requests), np.count_nonzero(results))
        )
        return _pack_responses(range_requests, results[key_indices]).append_column(
            "range_keys", range_key_counts
        )

    return requests.groupBy("key_range").applyInArrow(
        aggregate_range, f"{_RESPONSE_SCHEMA}, range_keys bigint"
    )


def _range_width(n_ranges: int) -> int:
    return (1 << 64) // n_ranges + 1


def _partition_by_key_range(
    sender: int, range_width: int, keys: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted ``keys`` into ranges and return one packed row per non-empty range."""
    key_ranges = (keys // np.uint64(range_width)).astype(np.int64)
    offsets = run_bounds(key_ranges)
    routing_columns = {
        "block": np.full(len(offsets) - 1, sender),
        "key_range": key_ranges[offsets[:-1]],
    }
    packed_columns = {
        name: pack_binary(column, offsets)
        for name, column in {"keys": keys, **extra_columns}.items()
    }
    return pa.record_batch(routing_columns | packed_columns)


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, and each entry's key index, value and sender."""
    keys, offsets = unpack_binary(requests["keys"], np.uint64)
    if "senders" in requests.column_names:
        senders = unpack_binary(requests["senders"], np.int64)[0]
    else:
        senders = np.repeat(requests["block"].to_numpy(), np.diff(offsets))
    return (
        *np.unique(keys, return_inverse=True),
        unpack_binary(requests["values"], np.int64)[0],
        senders,
    )


def _pack_responses(requests: pa.Table, results: np.ndarray) -> pa.Table:
    """Pack per-entry results into one response row per request row."""
    packed = pack_binary(results, _entry_offsets(requests))
    return requests.select(["block", "key_range"]).append_column("answers", packed)


def _entry_offsets(requests: pa.Table) -> np.ndarray:
    return lengths_to_bounds(
        pc.binary_length(requests["keys"]).to_numpy() // np.uint64().itemsize
    )
