"""Count tokens per document, and attribute them to its fields or sections.

Encoding the parts separately produces different tokens from those a model sees, since a token may
cross a boundary. Each text is therefore encoded once in full, and the token spans are
interval-joined to the parts. The per-part counts and the unassigned tokens add up to the total.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    concat_ranges,
    row_indices,
    row_sums,
    run_bounds,
    rebatch_by_text_size,
    unpack_binary,
)
from pricelens.llm.corpus import text_or_empty, select_texts

# How to assign a token that overlaps several parts. With "most", ties go to the first part.
ATTRIBUTION_RULES = ("most", "first", "last")

PARAGRAPH_PATTERN = r"[^\n]+"
# From a non-whitespace character to the end of the line, or to ".", "!" or "?" before whitespace.
SENTENCE_PATTERN = r"(?=\S)(?:[^.!?\n]++|[.!?]++(?=\S))*+[.!?]*+"

# Pre-tokenization pattern for byte-level BPE. The atomic group is only an optimization.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

_COUNT_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_unassigned bigint, n_crossing bigint, "
    "parts array<struct<start: int, end: int, n_tokens: int>>"
)

# Maps a batch to the number of parts per text and their flattened start and end offsets.
_SpanFinder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BytePairVocabulary:
    """BPE merge ranks keyed by token bytes, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    split: str = BYTE_LEVEL_SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str, pattern: str = BYTE_LEVEL_SPLIT_PATTERN
    ) -> BytePairVocabulary:
        """Read a rank file with a Base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def count_by_span(
    docs: DataFrame, spans: Column, vocabulary: BytePairVocabulary, rule: str = "most"
) -> DataFrame:
    """Attribute the tokens of each ``text`` to ``spans``, structs of ``start`` and ``end``.

    Offsets are zero-based character positions with an exclusive end. Spans are clipped to the text
    and start no earlier than the end of the preceding spans. A token that crosses a span boundary
    is assigned to the span with ``most`` of its characters, or to the ``first`` or ``last`` span
    that it overlaps.

    Returns ``doc_id``, ``n_tokens``, ``n_unassigned`` (in no span), ``n_crossing`` (assigned by the
    rule) and ``parts``, with the ``start``, ``end`` and ``n_tokens`` of each span in order.

    Null or empty text has no tokens, and long text is not truncated. Special tokens are encoded as
    ordinary text. A null array has no spans, and a null offset is treated as 0. Rows with a null or
    duplicate ID are counted normally. Empty input produces no rows. Other columns are ignored.
    """

    def read_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        columns = (
            pc.list_value_length(batch["spans"]),
            *batch["spans"].flatten().flatten(),
        )
        return tuple(column.fill_null(0).to_numpy() for column in columns)

    offsets = F.transform(spans, lambda span: F.struct(span["start"], span["end"]))
    return _count_tokens(
        select_texts(docs, offsets.alias("spans")), read_spans, vocabulary, rule
    )


def count_by_section(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    section_pattern: str = SENTENCE_PATTERN,
    rule: str = "most",
) -> DataFrame:
    """Count tokens like ``count_by_span``, with one span per regex match of ``section_pattern``."""
    pattern = re.compile(section_pattern)

    def find_sections(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        matches = [
            list(map(re.Match.span, pattern.finditer(text)))
            for text in _texts_to_numpy(batch)
        ]
        spans = np.array(
            [span for doc_spans in matches for span in doc_spans], np.int64
        ).reshape(-1, 2)
        return np.array(list(map(len, matches))), *spans.T

    return _count_tokens(select_texts(docs), find_sections, vocabulary, rule)


def count_by_field(
    records: DataFrame,
    fields: Sequence[str],
    vocabulary: BytePairVocabulary,
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Concatenate ``fields`` and count tokens like ``count_by_span``, with one span per field.

    Null fields are treated as empty strings.
    """
    values = [text_or_empty(field) for field in fields]
    spans = []
    start = F.lit(0)
    for value in values:
        end = start + F.length(value)
        spans.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    docs = records.select("doc_id", text.alias("text"), F.array(*spans).alias("spans"))
    return count_by_span(docs, F.col("spans"), vocabulary, rule)


def _count_tokens(
    texts: DataFrame, find_spans: _SpanFinder, vocabulary: BytePairVocabulary, rule: str
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches):
            encoder = encoder or _Encoder(vocabulary)
            sizes = [encoder.token_sizes(text) for text in _texts_to_numpy(batch)]
            yield _attribute_tokens(batch, sizes, *find_spans(batch), rule)

    return texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_partition, _COUNT_SCHEMA
    )


def _texts_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["text"].to_numpy(zero_copy_only=False)


class _Encoder:
    def __init__(self, vocabulary: BytePairVocabulary):
        self._vocabulary = vocabulary
        self._splitting = self._encoding(vocabulary.split)
        self._merging = None
        self._sizes = np.zeros(max(vocabulary.ranks.values()) + 1, np.int32)
        self._sizes[list(vocabulary.ranks.values())] = list(map(len, vocabulary.ranks))

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in ``text``."""
        try:
            return self._sizes[
                self._splitting.encode_to_numpy(text, disallowed_special=())
            ]
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million spaces, so pre-tokenize here.
            self._merging = self._merging or self._encoding(r"(?s).+")
            pre_tokens = (
                match[0] for match in regex.finditer(self._vocabulary.split, text)
            )
            return self._sizes[
                np.concatenate(list(map(self._merging.encode_ordinary, pre_tokens)))
            ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def _attribute_tokens(
    batch: pa.RecordBatch,
    token_sizes: list[np.ndarray],
    part_counts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> pa.RecordBatch:
    """Attribute tokens to parts with a single interval join over the batch's concatenated texts."""
    data, byte_bounds = unpack_binary(batch["text"])
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
    # A token that holds only some bytes of a character spans that whole character.
    token_bounds = lengths_to_bounds(np.concatenate(token_sizes))
    token_starts = byte_to_char[token_bounds[:-1]]
    token_ends = byte_to_char[token_bounds[1:] - 1] + 1

    text_bounds = byte_to_char[byte_bounds].astype(np.int64)
    doc_indices = row_indices(part_counts)
    doc_starts = text_bounds[doc_indices]
    offsets = (
        np.clip(np.stack([starts, ends]), 0, np.diff(text_bounds)[doc_indices])
        + doc_starts
    )
    starts, ends = (
        np.maximum.accumulate(offsets.T.ravel()).astype(np.int32).reshape(-1, 2).T
    )
    n_contained, n_crossing = _interval_join(
        token_starts, token_ends, starts, ends, rule
    )

    part_bounds = lengths_to_bounds(part_counts)
    n_tokens = np.array(list(map(len, token_sizes)))
    fields = {
        "start": starts - doc_starts,
        "end": ends - doc_starts,
        "n_tokens": n_contained + n_crossing,
    }
    parts = pa.record_batch(
        {name: values.astype(np.int32) for name, values in fields.items()}
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_unassigned": n_tokens - row_sums(n_contained + n_crossing, part_bounds),
            "n_crossing": row_sums(n_crossing, part_bounds),
            "parts": to_list_array(parts.to_struct_array(), part_bounds),
        }
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each part's fully contained tokens and the crossing tokens ``rule`` assigns to it."""
    overlap_start = np.searchsorted(token_ends, starts, side="right")
    overlap_stop = np.where(
        ends > starts, np.searchsorted(token_starts, ends), overlap_start
    )
    contained_start = np.minimum(np.searchsorted(token_starts, starts), overlap_stop)
    contained_stop = np.maximum(
        np.searchsorted(token_ends, ends, side="right"), contained_start
    )

    n_before = contained_start - overlap_start
    n_after = overlap_stop - contained_stop
    tokens = np.concatenate(
        [concat_ranges(overlap_start, n_before), concat_ranges(contained_stop, n_after)]
    )
    parts = np.concatenate([row_indices(n_before), row_indices(n_after)])
    overlaps = np.minimum(token_ends[tokens], ends[parts])
    overlaps -= np.maximum(token_starts[tokens], starts[parts])
    sort_key = {"most": -overlaps, "first": parts, "last": -parts}[rule]
    order = np.lexsort((parts, sort_key, tokens))
    assigned_parts = parts[order[run_bounds(tokens[order])[:-1]]]
    return contained_stop - contained_start, np.bincount(
        assigned_parts, minlength=len(starts)
    )
