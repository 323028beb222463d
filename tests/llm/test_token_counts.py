"""Per-span token counts match a brute-force comparison of every token with every span."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.queries import tokenizer_path
from pricelens.llm.token_counts import (
    PARAGRAPH_PATTERN,
    ATTRIBUTION_RULES,
    count_by_field,
    count_by_section,
    count_by_span,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    collect_records,
    add_clashing_columns,
)

SPAN_SCHEMA = "doc_id bigint, text string, marks array<struct<start: int, end: int>>"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary in a Hugging Face tokenizer, which reports character offsets."""
    hf_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None
    return hf_tokenizer


def get_token_counts(row: dict) -> list[int]:
    return [part["n_tokens"] for part in row["parts"]]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_brute_force(spark, byte_pairs, tokenizer, rule):
    rng, rows = random.Random(0), []
    fragments = [" international", "ization", "é", "日本", "🙂"]
    fragments += [" ", "\n\n", "42", "'s", "<|endoftext|>"]
    for doc_id in range(200):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        bounds = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(12)))
        rows.append(
            (
                doc_id,
                text,
                [span for span in zip(bounds, bounds[1:]) if rng.random() < 0.8],
            )
        )
    df = add_clashing_columns(spark.createDataFrame(rows, SPAN_SCHEMA))
    counts = collect_by_id(count_by_span(df, F.col("marks"), byte_pairs, rule))

    for doc_id, text, spans in rows:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        expected, n_crossing = [0] * len(spans), 0
        for token_start, token_end in offsets:
            overlaps = [
                min(token_end, end) - max(token_start, start) for start, end in spans
            ]
            if overlapping := [i for i, overlap in enumerate(overlaps) if overlap > 0]:
                best_span = max(overlapping, key=overlaps.__getitem__)
                expected[
                    {
                        "most": best_span,
                        "first": overlapping[0],
                        "last": overlapping[-1],
                    }[rule]
                ] += 1
                n_crossing += overlaps[best_span] < token_end - token_start
        row = counts[doc_id]
        assert (get_token_counts(row), row["n_crossing"]) == (expected, n_crossing)
        assert (row["n_tokens"], row["n_unassigned"]) == (
            len(offsets),
            len(offsets) - sum(expected),
        )


def test_counts_by_sentence_and_paragraph(spark, byte_pairs):
    docs = documents(spark, [(1, "It costs 3.50 now. Really?!\nYes")])
    sentences = collect_by_id(count_by_section(docs, byte_pairs))[1]
    assert [tuple(part.values()) for part in sentences["parts"]] == [
        (0, 18, 7),
        (19, 27, 2),
        (28, 31, 1),
    ]
    assert (
        sentences["n_tokens"],
        sentences["n_unassigned"],
        sentences["n_crossing"],
    ) == (11, 1, 1)
    assert get_token_counts(
        collect_by_id(count_by_section(docs, byte_pairs, PARAGRAPH_PATTERN))[1]
    ) == [9, 1]


def test_token_spanning_fields_is_attributed_to_largest_overlap(spark, byte_pairs):
    docs = documents(spark, [(1, "lo world", "Hel", None)])
    row = collect_by_id(
        count_by_field(docs, ["lang", "source", "text"], byte_pairs, separator="")
    )[1]
    assert (row["n_tokens"], get_token_counts(row)) == (2, [1, 0, 1])


def test_spans_are_clipped(spark, byte_pairs):
    rows = [(1, "one two three", [(None, 7), (3, 99), None]), (2, "one", None)]
    counts = collect_by_id(
        count_by_span(
            spark.createDataFrame(rows, SPAN_SCHEMA), F.col("marks"), byte_pairs
        )
    )
    parts = [tuple(part.values()) for part in counts[1]["parts"]]
    assert parts == [(0, 7, 2), (7, 13, 1), (13, 13, 0)]
    assert (counts[2]["parts"], counts[2]["n_unassigned"]) == ([], 1)


def test_counts_all_tokens_in_edge_case_rows(spark, byte_pairs):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.split,
        mergeable_ranks=byte_pairs.ranks,
        special_tokens={},
    )
    expected = [
        len(encoding.encode_ordinary(text or "")) for _, text in edge_case_rows()
    ]
    docs = documents(spark, [*edge_case_rows(), (1, " " * 1_500_000 + "x")])
    counts = collect_records(count_by_section(docs, byte_pairs))
    assert sorted(row["n_tokens"] for row in counts) == sorted([*expected, 1_500_000])
    assert all(
        sum(get_token_counts(row)) + row["n_unassigned"] == row["n_tokens"]
        for row in counts
    )


def test_empty_input_returns_no_rows(spark, byte_pairs):
    assert count_by_section(documents(spark, []), byte_pairs).count() == 0
