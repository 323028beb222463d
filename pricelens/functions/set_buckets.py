"""Generate candidate pairs for ``find_similar_sets`` from the buckets in one Spark partition.

Sets are serialized as one 16-bit hash code per element. Hash collisions only make more pairs look
similar, so the search may return false positives but never false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_BYTES = 2

_CODE_BITS = 8 * CODE_BYTES
_NO_ELEMENT = 1 << _CODE_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each element toggles one bit of a sketch. The Hamming distance between two sketches is a lower
# bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo 2020), which prunes
# most pairs in a bucket.
_SKETCH_BITS = 512
# Number of postings, pairs or elements processed per batch, which bounds a task's memory usage.
_BATCH_SIZE = 1 << 16
# Approximate cost of creating a new posting, measured in pair comparisons.
_POSTING_COST = 4


def encode_rarest_first(sets: pa.Array, frequent_elements: pa.Array) -> pa.Array:
    """Serialize each set's hash codes in ``frequent_elements`` order, unlisted elements first."""
    elements = pc.list_flatten(sets)
    sizes = pc.list_value_length(sets).fill_null(0).to_numpy()
    codes = (elements.to_numpy().astype(np.uint64) * _HASH_MULTIPLIER) >> (
        64 - _CODE_BITS
    )
    ranks = pc.index_in(elements, frequent_elements).fill_null(-1).to_numpy() + 1
    sort_keys = (
        np.repeat(np.arange(len(sets)) * (len(frequent_elements) + 1), sizes) + ranks
    )
    sorted_codes = np.sort(sort_keys << _CODE_BITS | codes.astype(np.int64)).astype(
        np.uint16
    )
    buffers = [
        None,
        pa.py_buffer(_bounds(sizes) * CODE_BYTES),
        pa.py_buffer(sorted_codes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sets), buffers).cast(
        pa.binary()
    )


class BucketSearch:
    """Finds candidate pairs of similar sets among rows with the same ``key``.

    Postings are stored in an array with four rows: bucket, table row index, position (``place``)
    and remaining element count (``rest``). They are sorted by bucket, then by set size.
    """

    def __init__(self, rows: pa.Table, threshold: float, split_threshold: int):
        self._rows = rows.sort_by([("key", "ascending"), ("size", "ascending")])
        self._threshold = threshold
        self._crowd_size = split_threshold
        self._sizes = self._rows["size"].to_numpy()
        self._starts = _bounds(self._sizes)
        codes = self._rows["codes"].combine_chunks().buffers()[2]
        self._codes = np.frombuffer(codes, np.uint16, self._starts[-1])
        self._sketches = np.concatenate(
            [self._sketch(batch) for batch in _parts(self._sizes + 16)]
        )
        self._folded = np.bitwise_xor.reduce(self._sketches, axis=1)

    def pairs(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of candidate pairs, lower ``member`` first. Duplicates are possible."""
        members, key, position, remaining = (
            self._rows[name].to_numpy() for name in ("member", "key", "place", "rest")
        )
        pending = _batch_by_bucket(
            np.stack([key, np.arange(len(key)), position, remaining])
        )
        while pending:
            unsplit_postings, child_postings = self._split_crowds(pending.pop())
            pending += _batch_by_bucket(child_postings)
            for row_pairs in self._test_pairs(unsplit_postings):
                yield pa.record_batch(
                    list(np.sort(members[row_pairs], 0)), ["member_a", "member_b"]
                )

    def _sketch(self, batch: slice) -> np.ndarray:
        sizes = self._sizes[batch]
        bits = (
            self._codes[self._starts[batch.start] : self._starts[batch.stop]]
            % _SKETCH_BITS
        )
        bit_counts = np.zeros(len(sizes) * _SKETCH_BITS, np.uint8)
        np.add.at(
            bit_counts,
            np.repeat(np.arange(len(sizes)) * _SKETCH_BITS, sizes) + bits,
            np.uint8(1),
        )
        return np.packbits(bit_counts & 1).view(np.uint64).reshape(len(sizes), -1)

    def _meetings(self, postings: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute the range of candidates to compare with each posting.

        Return the rows eligible to be a pair's smaller set, each posting's start offset into
        those rows, and each posting's candidate count.
        """
        bucket, row, _, remaining = postings
        may_be_smaller = (
            remaining / (2 * self._sizes[row] - remaining) >= self._threshold
        )
        prefix_counts = _bounds(may_be_smaller)
        bounds = _run_bounds(bucket)
        starts = np.repeat(prefix_counts[bounds[:-1]], np.diff(bounds))
        return row[may_be_smaller], starts, prefix_counts[:-1] - starts

    def _split_crowds(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split skewed buckets, returning the unsplit postings and the new sub-bucket postings."""
        counts = np.diff(_run_bounds(postings[0]))
        bucket, (_, row, position, remaining) = (
            np.repeat(np.arange(len(counts)), counts),
            postings,
        )
        cost = np.bincount(bucket, self._meetings(postings)[2])
        size = self._sizes[row]
        max_skips = np.minimum(
            remaining - (size * self._threshold).astype(int), size - position
        )
        parent, skipped = _repeat_indices(
            (max_skips + 1) * (cost > self._crowd_size * counts)[bucket]
        )
        is_feasible = (remaining[parent] - skipped) / size[parent] >= self._threshold
        parent = parent[is_feasible]
        skipped = skipped[is_feasible]

        row = row[parent]
        position = position[parent] + skipped
        size = size[parent]
        code = self._codes.take(self._starts[row] + position, mode="clip").astype(int)
        key = bucket[parent] * (_NO_ELEMENT + 1) + np.where(
            position < size, code, _NO_ELEMENT
        )
        order = np.argsort(key, kind="stable")
        child_postings = np.stack(
            [key, row, np.minimum(position + 1, size), remaining[parent] - skipped]
        )
        child_postings = child_postings.take(order, axis=1)
        parent_bucket = bucket[parent[order]]
        # Split only if it lowers the cost: near-identical sets land in the same sub-buckets, so
        # splitting would just replicate them.
        should_split = (
            np.bincount(
                parent_bucket,
                self._meetings(child_postings)[2] + _POSTING_COST,
                len(counts),
            )
            < cost
        )
        should_split &= cost > self._crowd_size * counts
        return postings.compress(
            ~should_split[bucket], axis=1
        ), child_postings.compress(should_split[parent_bucket], axis=1)

    def _test_pairs(self, postings: np.ndarray) -> Iterator[np.ndarray]:
        smaller_rows, starts, counts = self._meetings(postings)
        # Maximum symmetric difference with a similar set of equal or smaller size, rounded up.
        max_distance = (
            2 * self._sizes[postings[1]] * (1 - self._threshold) / (1 + self._threshold)
        )
        max_distance = np.ceil(max_distance).clip(max=64).astype(np.uint8)
        folded_sketches = self._folded[smaller_rows]
        for batch in _parts(counts):
            posting_idx, offset = _repeat_indices(counts[batch])
            candidate_idx = starts[batch][posting_idx] + offset
            larger_rows = postings[1, batch]
            hamming_distance = np.bitwise_count(
                folded_sketches[candidate_idx] ^ self._folded[larger_rows][posting_idx]
            )
            match_idx = np.flatnonzero(
                hamming_distance <= max_distance[batch][posting_idx]
            )
            row_pairs = np.stack(
                [
                    smaller_rows[candidate_idx[match_idx]],
                    larger_rows[posting_idx[match_idx]],
                ]
            )
            sizes = self._sizes[row_pairs].sum(0)
            sketch_xor = np.bitwise_xor(*self._sketches[row_pairs])
            max_overlap = (sizes - np.bitwise_count(sketch_xor).sum(1, dtype=int)) / 2
            if (
                meets_threshold := max_overlap / (sizes - max_overlap)
                >= self._threshold
            ).any():
                yield row_pairs[:, meets_threshold]


def _bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - _bounds(counts)[indices]


def _parts(weights: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(_run_bounds(_bounds(weights)[:-1] // _BATCH_SIZE))
    ]


def _batch_by_bucket(postings: np.ndarray) -> list[np.ndarray]:
    bounds = _run_bounds(postings[0])
    batches = _parts(np.diff(bounds) * _POSTING_COST) if postings.size else []
    return [postings[:, bounds[batch.start] : bounds[batch.stop]] for batch in batches]
