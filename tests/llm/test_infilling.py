"""Tests that fill-in-the-middle examples match a slicing reference and round-trip losslessly."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.llm.infilling import Sentinels, fill_in_middle, restore_text
from pricelens.llm.skip_list import SkipLists
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_executed_plan,
    collect_records,
)
from tests.support.compare import sort_rows, collect_sorted_rows

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
# Covers partial sentinels, combining marks and code points of every UTF-8 byte length.
TEXT_FRAGMENTS = [
    "<",
    "<P",
    "S>",
    "<M",
    ">",
    "a",
    "word",
    " ",
    "\n",
    "\r\n",
    "é",
    "é",
    "語",
    "🙂",
]


def random_fragment_rows(num_rows: int = 400) -> list[tuple]:
    rng = random.Random(3)
    return [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for n in range(num_rows)
    ]


def reference_infilling(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"1:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if draws[3] % 100 < 20 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 9), max_size=120), max_size=6))
def test_skip_list_offsets_match_prefix_sums_at_every_rank(texts):
    unit_lengths = np.array([length for text in texts for length in text], int)
    unit_counts = np.array(list(map(len, texts)), int)
    skip_lists = SkipLists(unit_lengths, unit_counts)
    for rank in range(unit_counts.max(initial=0) + 1):
        offsets = skip_lists.code_points_before(np.minimum(rank, unit_counts))
        assert offsets.tolist() == [sum(text[:rank]) for text in texts]


def test_skip_list_levels_get_sparser_and_span_full_text():
    levels = SkipLists(np.full(100_000, 3), np.array([100_000])).lanes
    assert 4 <= len(levels) <= 9 and len(levels[-1].unit_widths) <= 9
    assert {
        (level.unit_widths.sum(), level.code_point_widths.sum()) for level in levels
    } == {(100_000, 300_000)}


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_slicing(spark, unit):
    rows = random_fragment_rows() + edge_case_rows()
    expected = sort_rows(
        reference_infilling(doc_id, text, unit) for doc_id, text in rows
    )
    assert collect_sorted_rows(fill_in_middle(documents(spark, rows), unit)) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "sentinels", [Sentinels(), Sentinels("<|pre|>", "語!", "[mid]")]
)
def test_restores_original_text_from_output_and_form(spark, sentinels):
    rows = random_fragment_rows() + edge_case_rows()
    examples_df = fill_in_middle(documents(spark, rows), sentinels=sentinels)
    restored_df = examples_df.select(
        "doc_id", restore_text(F.col("output"), F.col("form"), sentinels)
    )
    assert collect_sorted_rows(restored_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_respects_sampling_rates_and_seed(spark):
    docs_df = documents(spark, [(n, "some words to cut") for n in range(2000)])
    form_counts = Counter(
        row["form"] for row in collect_records(fill_in_middle(docs_df, "word", 50, 50))
    )
    assert form_counts == pytest.approx(
        {"plain": 1000, "psm": 500, "spm": 500}, rel=0.15
    )
    assert collect_sorted_rows(fill_in_middle(docs_df, seed=2)) != collect_sorted_rows(
        fill_in_middle(docs_df)
    )


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("a", "a", "c"), ("ab", "bc", "d"), ("##", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinel"):
        Sentinels(*marks)


def test_plan_evaluates_python_udf_once(spark):
    plan = get_executed_plan(fill_in_middle(documents(spark, random_fragment_rows(5))))
    assert plan.count("ArrowEvalPython") == plan.count("locate(") == 1


def test_empty_input_returns_no_rows(spark):
    assert collect_records(fill_in_middle(documents(spark, []))) == []
