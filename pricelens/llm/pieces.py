"""SentencePiece encoding and decoding of documents, with n-best segmentations.

Training on multiple segmentations (subword regularization, Kudo 2018) makes a model robust to how
words are split. A document's alternatives differ from its best segmentation in only a word or two,
so they are stored as edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName
from pricelens.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    row_sums,
    rebatch_by_text_size,
    unpack_binary,
)
from pricelens.llm.corpus import select_texts
from pricelens.llm.piece_lattice import PieceLattice

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_SCORE_SCALE = 1_000_000

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = (
    "doc_id bigint, piece_ids array<int>, n_pieces bigint, score double, "
    "alternatives array<struct<score: double, "
    "edits: array<struct<start: int, length: int, piece_ids: array<int>>>>>, round_trip boolean"
)


@dataclass(frozen=True)
class PieceModel:
    """Piece bytes (empty for control pieces) and log probabilities in millionths, by piece ID."""

    spellings: list[bytes]
    scores: list[int]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a lossless model: one with byte fallback whose normalizer only prepends a space.

        Unigram models provide log probabilities. BPE scores are merge ranks, so BPE pieces are
        assigned Zipf probabilities in vocabulary order. The best segmentation is then the most
        probable one, which may differ from the result of applying the merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        is_byte = np.array([model.is_byte(piece_id) for piece_id in ids])
        probe = " A  ﬁ\n"
        if is_byte.sum() != 256 or model.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                f"{path} has no byte pieces, or changes texts before encoding them"
            )

        def get_piece_bytes(piece_id: int) -> bytes:
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                return b""
            piece = model.id_to_piece(piece_id)
            if is_byte[piece_id]:
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        piece_bytes = [get_piece_bytes(piece_id) for piece_id in ids]
        is_learned = ~is_byte & np.array([bool(piece) for piece in piece_bytes])
        learned_scores = np.array([model.get_score(piece_id) for piece_id in ids])[
            is_learned
        ]
        if np.array_equal(learned_scores, learned_scores.round()):
            frequencies = 1 / np.arange(1, len(learned_scores) + 1)
            learned_scores = np.log(frequencies / frequencies.sum())
        # Score byte pieces far below any learned piece, as SentencePiece does unknown characters.
        scores = np.full(len(piece_bytes), learned_scores.min() - 10)
        scores[is_learned] = learned_scores
        return cls(
            piece_bytes, (scores * _SCORE_SCALE).round().astype(np.int64).tolist()
        )


def encode(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Encode each row's full text as its most probable segmentations, up to ``n_best`` of them.

    Returns ``doc_id``; the best segmentation's ``piece_ids``, ``n_pieces`` and ``score`` (natural
    log probability); the others as ``alternatives``, best first, which ``get_segmentation``
    expands; and ``round_trip``, which is true if decoding ``piece_ids`` reproduces the text exactly.

    Null or empty text produces no pieces. Ties are ordered deterministically, based only on the
    text. Rows with a null or duplicate ID are encoded like any other. Empty input returns no rows.
    Other columns are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        piece_bytes = pa.array(model.spellings)
        for batch in rebatch_by_text_size(batches):
            lattice = lattice or PieceLattice(model.spellings, model.scores)
            yield _encode_chunk(lattice, piece_bytes, n_best, batch)

    return select_texts(docs).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def get_segmentation(rank: int) -> Column:
    """Return the piece IDs of an encoded row's segmentation at 1-based ``rank``, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    if rank == 1:
        return F.col("piece_ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 2)["edits"]), "piece_ids", apply_edit
    )


def decode(model: PieceModel, piece_ids: ColumnOrName = "piece_ids") -> Column:
    """Decode piece IDs to text, returning null for a null array.

    Control pieces, null IDs and out-of-vocabulary IDs are skipped. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_bytes = pa.array(model.spellings)
        for ids in batches:
            yield _decode_pieces(piece_bytes, ids)

    valid_ids = F.filter(
        piece_ids, lambda piece_id: piece_id.between(0, len(model.spellings) - 1)
    )
    return F.make_valid_utf8(decode_batches(valid_ids).cast("string"))


def _decode_pieces(piece_bytes: pa.Array, piece_ids: pa.ListArray) -> pa.BinaryArray:
    bounds = lengths_to_bounds(pc.list_value_length(piece_ids).fill_null(0).to_numpy())
    texts = pc.binary_join(
        to_list_array(piece_bytes.take(piece_ids.flatten()), bounds), b""
    )
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(piece_ids.is_valid(), texts, None)


def _encode_chunk(
    lattice: PieceLattice, piece_bytes: pa.Array, n_best: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Segment each distinct unit in the batch once, then assemble the documents from the results."""
    data, bounds = unpack_binary(batch["text"])
    has_text = np.diff(bounds) > 0
    data, bounds = np.insert(
        data, bounds[:-1][has_text], ord(" ")
    ), bounds + lengths_to_bounds(has_text)
    unit_bounds = lattice.unit_bounds(data, bounds)
    dict_array = pack_binary(data, unit_bounds).dictionary_encode()
    paths = lattice.best_paths(*unpack_binary(dict_array.dictionary))
    unit_ids = dict_array.indices.to_numpy()

    counts = np.diff(paths.bounds)[unit_ids]
    ids = paths.piece_ids[concat_ranges(paths.bounds[unit_ids], counts)]
    id_bounds = lengths_to_bounds(counts)
    doc_bounds = np.searchsorted(unit_bounds, bounds)
    scores = row_sums(paths.scores[unit_ids], doc_bounds)
    margins = paths.margins[unit_ids]

    def find_alternatives(score: int, first: int, stop: int) -> list[tuple]:
        # Search only the units with the smallest margins: changing any other unit cannot score
        # higher than taking the second-best path in one of these.
        count = min(n_best - 1, stop - first)
        if not count:
            return []
        candidate_units = sorted(
            (first + np.argpartition(margins[first:stop], count - 1)[:count]).tolist()
        )
        texts = [
            data[unit_bounds[unit] : unit_bounds[unit + 1]].tobytes()
            for unit in candidate_units
        ]
        best_ids = [
            ids[id_bounds[unit] : id_bounds[unit + 1]].tolist()
            for unit in candidate_units
        ]
        starts = (id_bounds[candidate_units] - id_bounds[first]).tolist()
        top_paths = lattice.n_best(texts, n_best)
        results = []
        for path_score, path in top_paths:
            changes = zip(starts, best_ids, _split_path_by_unit(lattice, texts, path))
            if edits := [
                (start, len(old), new) for start, old, new in changes if new != old
            ]:
                results.append(
                    ((score + path_score - top_paths[0][0]) / _SCORE_SCALE, edits)
                )
        return results[: n_best - 1]

    alternatives = map(
        find_alternatives, scores.tolist(), doc_bounds.tolist(), doc_bounds[1:].tolist()
    )
    piece_ids = to_list_array(ids, id_bounds[doc_bounds])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "piece_ids": piece_ids,
            "n_pieces": np.diff(id_bounds[doc_bounds]),
            "score": scores / _SCORE_SCALE,
            "alternatives": pa.array(list(alternatives), _ALTERNATIVES_TYPE),
            "round_trip": pc.equal(
                _decode_pieces(piece_bytes, piece_ids), batch["text"].cast(pa.binary())
            ),
        }
    )


def _split_path_by_unit(
    lattice: PieceLattice, units: list[bytes], path: list[int]
) -> Iterator[list[int]]:
    """Split a path through consecutive units into one list of piece IDs per unit."""
    piece_ids = iter(path)
    for unit in units:
        unit_piece_ids, remaining_bytes = [], len(unit)
        while remaining_bytes:
            unit_piece_ids.append(next(piece_ids))
            remaining_bytes -= lattice.lengths[unit_piece_ids[-1]]
        yield unit_piece_ids
