"""N-best segmentations match an exhaustive search and decode to the original text."""

import heapq

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.llm import pieces
from pricelens.llm.batches import lengths_to_bounds
from pricelens.llm.piece_lattice import PieceLattice
from pricelens.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from tests.llm.support import documents, edge_case_rows, collect_records

TEXTS = [
    "Hello world, this is an unremarkable sentence.",
    "  two  spaces\tand\na literal ▁ mark <s>",
    "1234",
    "Größenwahn çà et là",
    "a" * 300 + " " * 100 + "=" * 90,
]


@pytest.fixture(scope="module")
def lattice(piece_model) -> PieceLattice:
    return PieceLattice(piece_model.spellings, piece_model.scores)


@pytest.fixture(scope="module")
def best_scores(piece_model):
    """Return a reference n-best scorer that keeps the top n scores at every byte offset."""
    ranked = sorted(zip(piece_model.scores, piece_model.spellings))
    scores = {piece: score for score, piece in ranked}

    def search(text: bytes, n: int) -> list[int]:
        best = [[0]]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(end - 64, 0), end)
                if text[start:end] in scores
            )
            path_scores = (
                prefix_score + scores[text[start:end]]
                for start in starts
                for prefix_score in best[start]
            )
            best.append(heapq.nlargest(n, path_scores))
        return best[-1]

    return search


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("athe ing.é日\n1", min_size=1, max_size=80), min_size=1, max_size=4
    )
)
def test_batched_and_n_best_searches_match_reference(
    lattice, piece_model, best_scores, texts
):
    sequences = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(sequences), np.uint8)
    batched = lattice.best_paths(data, lengths_to_bounds(list(map(len, sequences))))
    for i, sequence in enumerate(sequences):
        expected, paths = best_scores(sequence, 6), lattice.n_best([sequence], 6)
        assert [score for score, _ in paths] == expected
        assert len({tuple(path) for _, path in paths}) == len(paths)
        batched_path = batched.piece_ids[batched.bounds[i] : batched.bounds[i + 1]]
        for score, path in [*paths, (expected[0], batched_path)]:
            assert b"".join(piece_model.spellings[piece] for piece in path) == sequence
            assert sum(piece_model.scores[piece] for piece in path) == score
        if len(expected) > 1:
            assert batched.margins[i] == expected[0] - expected[1]


def test_n_best_segmentations_match_reference_and_round_trip(
    spark, piece_model, best_scores
):
    encoded = pieces.encode(documents(spark, enumerate(TEXTS)), piece_model, n_best=5)
    segmentations = F.array_compact(
        F.array(*(pieces.get_segmentation(rank) for rank in range(1, 6)))
    )
    exploded = encoded.select("*", F.posexplode(segmentations).alias("rank", "ids"))
    rows = collect_records(
        exploded.withColumn("decoded", pieces.decode(piece_model, "ids"))
    )
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL_FILE)
    )
    for doc_id, text in enumerate(TEXTS):
        doc_rows = sorted(
            (row for row in rows if row["doc_id"] == doc_id),
            key=lambda row: row["rank"],
        )
        expected = best_scores(f" {text}".encode(), 5)
        assert [
            sum(piece_model.scores[piece] for piece in row["ids"]) for row in doc_rows
        ] == expected
        reported_scores = [
            doc_rows[0]["score"],
            *(alt["score"] for alt in doc_rows[0]["alternatives"]),
        ]
        assert reported_scores == pytest.approx([score / 1e6 for score in expected])
        assert len({tuple(row["ids"]) for row in doc_rows}) == len(doc_rows)
        assert {row["decoded"] for row in doc_rows} == {text}
        assert {processor.decode(row["ids"]) for row in doc_rows} == {text}


def test_all_edge_case_rows_round_trip(spark, piece_model):
    rows = [*edge_case_rows(), (1, "x" * 20_000)]
    encoded = collect_records(pieces.encode(documents(spark, rows), piece_model))
    assert len(encoded) == len(rows)
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"])
        for row in encoded
    )
    assert {row["doc_id"] for row in encoded if not row["piece_ids"]} == {
        10_000,
        10_001,
    }


def test_decode_skips_control_null_and_out_of_range_ids(spark, piece_model):
    hello_id = piece_model.spellings.index(b" Hello")
    invalid_utf8_id = piece_model.spellings.index(b"\xff")
    df = spark.createDataFrame(
        [(None,), ([],), ([1, hello_id, None, 10**6, -1, 2],), ([invalid_utf8_id],)],
        "piece_ids array<int>",
    )
    decoded = collect_records(
        df.coalesce(1).select(pieces.decode(piece_model).alias("text"))
    )
    assert [row["text"] for row in decoded] == [None, "", "Hello", "�"]


def test_empty_input_returns_no_rows(spark, piece_model):
    assert pieces.encode(documents(spark, []), piece_model).count() == 0
