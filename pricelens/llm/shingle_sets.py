"""Word shingle sets and candidate pair filters for a set similarity join.

If two sets meet the similarity threshold, their prefixes share an element under any global ordering
of the elements. Prefix filters for several orderings can therefore be intersected without false
negatives (Rong et al. 2013). Each filter is tightened by the positional bound of Xiao et al.
(2008), which gives the minimum overlap required between the prefixes.

Every ordering here starts with the shingles that occur in only one document. These can't contribute
to an overlap, so they are never stored and only count toward the prefix length.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from pricelens.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    row_indices,
    row_sums,
    run_bounds,
    unpack_binary,
)
from pricelens.llm.word_blocks import WordBlock, unpack_responses

SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, digest binary, shared binary, "
    "prefix array<bigint>"
)
LINK_SCHEMA = "doc_id bigint, other_id bigint, similarity double"
CANDIDATE_COUNT_SCHEMA = "filters bigint, pairs bigint"
ROW, COLUMN, BOTH_SIDES = range(3)

# Multiplying by an odd number permutes 64-bit values; its powers define the additional orderings.
_HASH_MULTIPLIER = 0xD1342543DE82EF95
_SHINGLES_PER_BATCH = 4_096


def shingle_frequencies(width: int, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and their document frequencies within the block."""
    keys, _, shingle_indices = _shingles(width, block)
    return keys, np.bincount(shingle_indices, minlength=len(keys))


def describe_sets(
    width: int, threshold: Fraction, block: WordBlock, replies: pa.Table
) -> pa.Table:
    """Build one ``SET_SCHEMA`` row per document, given each shingle's document frequency.

    ``shared`` holds the shingles that also occur in other documents, rarest first, and ``prefix``
    holds those within the prefix. A set with no shared shingles in its prefix can't be linked, so
    it gets a null ``digest`` and no shingles.
    """
    keys, doc_indices, shingle_indices = _shingles(width, block)
    frequencies = unpack_responses(replies)[shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(block.documents))
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    n_prefix = np.maximum(n_shared - _ceil_multiply(threshold, sizes) + 1, 0) * (
        sizes > 0
    )
    can_link = n_prefix > 0
    n_shared *= can_link

    bounds = lengths_to_bounds(sizes)
    shingles = keys[shingle_indices]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop]) if is_linkable else None
        for is_linkable, start, stop in zip(can_link, bounds, bounds[1:])
    ]
    stored = np.flatnonzero((frequencies > 1) & can_link[doc_indices])
    shared = shingles[stored[np.lexsort((frequencies[stored], doc_indices[stored]))]]
    prefixes = shared[concat_ranges(lengths_to_bounds(n_shared)[:-1], n_prefix)]
    return pa.table(
        {
            "doc_id": block.column("doc_id"),
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "shared": pack_binary(shared, lengths_to_bounds(n_shared)),
            "prefix": to_list_array(
                prefixes.view(np.int64), lengths_to_bounds(n_prefix)
            ),
        }
    )


class Tile:
    """A join tile with up to a thousand sets per ``side``, compared if their ``label`` differs.

    The two sides may hold the same sets. Filters are vectorized: each produces a boolean matrix
    with a row per set on the first side and a column per set on the second.
    """

    def __init__(self, threshold: Fraction, n_orderings: int, sets: pa.Table):
        sets = sets.sort_by("doc_id")
        self._ids, self._sizes, self._labels, sides = (
            sets[name].to_numpy() for name in ("doc_id", "n_shingles", "label", "side")
        )
        self._rows = np.flatnonzero(sides != COLUMN)
        self._columns = np.flatnonzero(sides != ROW)
        self._is_square = sides[0] == BOTH_SIDES
        self._shingles, self._bounds = unpack_binary(sets["shared"], np.uint64)
        self._n_shared = np.diff(self._bounds)
        self._orders = n_orderings
        self._n_prefix = self._n_shared - _ceil_multiply(threshold, self._sizes) + 1
        self._needed = _min_overlap(threshold, self._pairwise(np.add, self._sizes))

    def candidates(self) -> Iterator[np.ndarray]:
        """Yield the candidate mask initially, after the length filter, and after each ordering.

        Take whichever of two prefixes ends no later in the ordering. Any element it shares with the
        other set lies in that set's prefix. The overlap of the sets is therefore at most the prefix
        overlap plus the longer suffix length, and this bound must reach the minimum overlap. It
        holds for any prefix length, so each ordering uses longer prefixes and prunes more pairs.
        """
        mask = self._pairwise(np.not_equal, self._labels)
        yield (mask := np.tril(mask) if self._is_square else mask)
        mask &= self._pairwise(np.minimum, self._n_shared) >= self._needed
        yield mask
        for ordering in range(self._orders):
            rows, columns = (np.flatnonzero(mask.any(axis)) for axis in (1, 0))
            if len(rows):
                active = np.ix_(rows, columns)
                max_overlaps = self._overlap_bounds(
                    self._rows[rows], self._columns[columns], ordering
                )
                mask[active] &= max_overlaps >= self._needed[active]
            yield mask

    def candidate_counts(self) -> pa.Table:
        counts = [np.count_nonzero(mask) for mask in self.candidates()]
        return pa.table({"filters": np.arange(len(counts)), "pairs": np.array(counts)})

    def links(self, every_link: bool) -> pa.Table:
        """Verify the pairs that pass all filters and return the matches as ``LINK_SCHEMA`` rows.

        Unless ``every_link`` is set, the labels of linked sets are merged. Each set is first
        compared with one representative per label, so a cluster of near duplicates costs one
        verification per member.
        """
        *_, is_candidate = self.candidates()
        labels = self._labels.copy()
        links = [np.zeros((3, 0), np.int64)]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            probe = self._rows[row]
            columns = np.flatnonzero(is_candidate[row])
            representatives = np.unique(
                labels[self._columns[columns]], return_index=True
            )[1]
            for batch in (
                columns[representatives],
                np.delete(columns, representatives),
            ):
                if not len(
                    batch := batch[labels[self._columns[batch]] != labels[probe]]
                ):
                    continue
                candidates = self._columns[batch]
                overlaps = self._overlaps(probe, candidates)
                is_link = overlaps >= self._needed[row, batch]
                endpoints = np.minimum(probe, candidates), np.maximum(probe, candidates)
                links.append(np.stack([*endpoints, overlaps])[:, is_link])
                if not every_link:
                    labels[np.isin(labels, labels[candidates[is_link]])] = labels[probe]
        left, right, overlaps = np.concatenate(links, axis=1)
        similarity = overlaps / (self._sizes[left] + self._sizes[right] - overlaps)
        columns = [self._ids[left], self._ids[right], similarity]
        return pa.table(columns, ["doc_id", "other_id", "similarity"])

    def _pairwise(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.outer(values[self._rows], values[self._columns])

    def _overlap_bounds(
        self, left: np.ndarray, right: np.ndarray, ordering: int
    ) -> np.ndarray:
        lengths = np.minimum((ordering + 1) * self._n_prefix, self._n_shared)
        left_prefixes = self._prefixes(left, lengths[left], ordering)
        right_prefixes = self._prefixes(right, lengths[right], ordering)
        suffix_lengths = self._n_shared - lengths
        overlaps = _intersection_sizes(
            left_prefixes, lengths[left], right_prefixes, lengths[right]
        )
        return overlaps + np.maximum.outer(suffix_lengths[left], suffix_lengths[right])

    def _prefixes(
        self, set_indices: np.ndarray, lengths: np.ndarray, ordering: int
    ) -> np.ndarray:
        """Concatenate the given sets' prefixes, ordered by frequency or pseudo-randomly."""
        if ordering == 0:
            return self._shingles[concat_ranges(self._bounds[set_indices], lengths)]
        multiplier = np.uint64(pow(_HASH_MULTIPLIER, ordering, 1 << 64))
        permuted = (
            np.sort(self._set(set_index) * multiplier) for set_index in set_indices
        )
        return np.concatenate(
            [keys[:length] for keys, length in zip(permuted, lengths)]
        )

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_keys = np.sort(self._set(probe))
        lengths = self._n_shared[candidates]
        other_keys = self._shingles[concat_ranges(self._bounds[candidates], lengths)]
        is_common = (
            probe_keys.take(probe_keys.searchsorted(other_keys), mode="clip")
            == other_keys
        )
        return row_sums(is_common, lengths_to_bounds(lengths))

    def _set(self, set_index: int) -> np.ndarray:
        return self._shingles[self._bounds[set_index] : self._bounds[set_index + 1]]


def _intersection_sizes(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets using a matrix product."""
    shingles = np.concatenate([left, right])
    n_left = len(left_lengths)
    order = np.argsort(shingles)
    runs = run_bounds(shingles[order])
    frequencies = np.diff(runs)
    left_frequencies = row_sums(order < len(left), runs)
    is_common = (left_frequencies > 0) & (left_frequencies < frequencies)
    rows = row_indices(np.concatenate([left_lengths, right_lengths]))
    rows = rows[order[np.repeat(is_common, frequencies)]]
    columns = row_indices(frequencies[is_common])

    counts = np.zeros((n_left, len(right_lengths)), np.int64)
    for start, stop in pairwise(run_bounds(columns // _SHINGLES_PER_BATCH)):
        batch_columns = columns[start:stop] % _SHINGLES_PER_BATCH
        incidence = np.zeros((sum(counts.shape), batch_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], batch_columns] = 1
        counts += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return counts


def _shingles(
    width: int, block: WordBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles and the sorted, distinct (document, shingle) index pairs."""
    n_words = block.column("n_words")
    counts = np.maximum(n_words - width + 1, n_words > 0)
    doc_indices = row_indices(counts)
    all_keys = block.keys(
        concat_ranges(block.bounds[:-1], counts),
        np.minimum(n_words, width)[doc_indices],
    )
    keys, shingle_indices = np.unique(all_keys, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | shingle_indices)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _ceil_multiply(fraction: Fraction, values: np.ndarray) -> np.ndarray:
    return -(-values * fraction.numerator // fraction.denominator)


def _min_overlap(threshold: Fraction, summed_sizes: np.ndarray) -> np.ndarray:
    numerator, denominator = threshold.as_integer_ratio()
    return -(-summed_sizes * numerator // (numerator + denominator))
