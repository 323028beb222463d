"""Substring deduplication removes exactly the words covered by a previously seen n-gram."""

import random

import pytest

from pricelens.llm import substring_dedup
from pricelens.llm.substring_dedup import duplicate_spans, remove_duplicate_spans
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    deduplicate_texts_by_id,
    random_words,
    collect_records,
    split_words,
)


def find_repeated_positions(
    texts: dict[int, list[str]], width: int
) -> dict[int, set[int]]:
    seen, positions = set(), {}
    for doc_id, words in texts.items():
        positions[doc_id] = set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen:
                positions[doc_id].update(range(start, start + width))
            seen.add(ngram)
    return positions


def generate_overlapping_texts(seed: int, vocab_size: int) -> list[tuple]:
    """Generate texts that combine random words with spans copied from other texts."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, 700, vocab_size),
        ["again"] * 70,
        ["to", "and", "fro"] * 30,
    ]
    for _ in range(60):
        words = []
        for source in rng.choices(texts, k=rng.randrange(4)):
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.choice([19, 20, 21, 45, 600])]
            words += random_words(rng, rng.randrange(3), vocab_size)
        texts.append(words)
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice(" \n").join(words)) for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(("width", "vocabulary"), [(20, 5_000), (8, 2), (1, 300)])
def test_removal_matches_brute_force_including_edge_cases(spark, width, vocabulary):
    rows = [*generate_overlapping_texts(width, vocabulary), *edge_case_rows()]
    texts = {
        doc_id: split_words(text)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    cleaned = collect_by_id(remove_duplicate_spans(documents(spark, rows), width))
    assert cleaned.keys() == texts.keys()
    for doc_id, removed in find_repeated_positions(texts, width).items():
        row, words = cleaned[doc_id], texts[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_spans_reference_earlier_occurrence_even_with_hot_block(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 5_000)
    passage = " ".join(random_words(random.Random(9), 60))
    rows = generate_overlapping_texts(3, 5_000) + [
        (i, f"own{i} {passage}") for i in range(100, 300)
    ]
    texts = {doc_id: split_words(text) for doc_id, text in rows}
    covered = {doc_id: set() for doc_id in texts}
    for span in collect_records(duplicate_spans(documents(spark, rows))):
        doc_id, start, length, source_id, source_start = span.values()
        assert length >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            texts[doc_id][start:][:length] == texts[source_id][source_start:][:length]
        )
        covered[doc_id].update(range(start, start + length))
    assert covered == find_repeated_positions(texts, 20)


def test_removes_ngram_across_factor_boundary_and_preserves_whitespace(spark):
    rows = [(1, "a b c"), (2, "b c d"), (3, " x\n\na  b\tc d\ny\n"), (4, "A b c")]
    cleaned = collect_by_id(remove_duplicate_spans(documents(spark, rows), min_words=3))
    assert [cleaned[i]["text"] for i in (1, 2, 3, 4)] == [
        "a b c",
        "b c d",
        " x\n\ny\n",
        "A b c",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
