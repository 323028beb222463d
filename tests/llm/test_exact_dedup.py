"""Tests that streaming deduplication keeps the smallest ID per text across batches and restarts."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.llm.exact_dedup import (
    SourceChangedError,
    StreamingDeduplicator,
    deduplicate_files,
    drop_exact_duplicates,
)
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import sort_rows, collect_sorted_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def write_batch(path, rows) -> str:
    path.parent.mkdir(exist_ok=True)
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "digest": pa.string()}
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def by_length(text):
    return F.length(text).cast("string").cast("binary")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    texts = {doc_id: re.sub(r"[ \t-\r]+", " ", text or "") for doc_id, text in rows}
    decisions = []
    for doc_id, text in sorted(texts.items()):
        group_ids = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).digest()
        decisions.append(
            (doc_id, min(group_ids), len(group_ids), doc_id == min(group_ids), digest)
        )
    return decisions


def test_full_and_incremental_decisions_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["a", "A", "é", " ", "\t", "\r\n", "\x0b", " "]
    ids = rng.sample(range(5_000), 600)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(5))) or None)
        for doc_id in ids
    ]
    write_batch(tmp_path / "in/a.parquet", rows[:500])
    deduplicator = StreamingDeduplicator(
        spark, str(tmp_path / "in"), str(tmp_path / "state")
    )
    assert deduplicator.progress() == 0
    deduplicator.catch_up()
    before = collect_sorted_rows(deduplicator.decisions())
    offset = deduplicator.progress()
    assert before == brute_force_dedup(rows[:500])

    write_batch(tmp_path / "in/b.parquet", rows[500:])
    deduplicator.catch_up()
    changed = [
        decision for decision in brute_force_dedup(rows) if decision not in before
    ]
    assert (
        collect_sorted_rows(deduplicator.decisions(since=offset)) == changed
        and len(changed) < 500
    )


def test_state_survives_restart_and_smaller_id_becomes_keep_id(spark, tmp_path):
    input_dir = tmp_path / "in box"
    state_dir = str(tmp_path / "state")
    write_batch(
        input_dir / "a.parquet", [(5, "same  text"), (6, "other"), (9, "Other")]
    )
    write_batch(input_dir / "b.parquet", [(7, "same\ttext")])
    first_run = StreamingDeduplicator(spark, str(input_dir), state_dir)
    first_run.catch_up(files_per_batch=1)

    write_batch(
        input_dir / "c.parquet",
        [(2, "same \r\n text"), (8, "same text "), (10, "other")],
    )
    second_run = StreamingDeduplicator(spark, str(input_dir), state_dir)
    second_run.catch_up()
    assert collect_sorted_rows(second_run.decisions(), *DECISION_COLUMNS) == [
        (2, 2, 3, True),
        (5, 2, 3, False),
        (6, 6, 2, True),
        (7, 2, 3, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 6, 2, False),
    ]
    assert list((tmp_path / "state/checkpoints/state/state").rglob("*.changelog"))


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "cd"),
        (3, "ab"),
        (4, "cd"),
        (5, "ef"),
        (6, "xyz"),
        (7, "xyz"),
        (8, "q"),
    ]
    source = write_batch(tmp_path / "rows.parquet", rows)
    deduplicator = StreamingDeduplicator(
        spark, source, str(tmp_path / "state"), by_length
    )
    deduplicator.catch_up()
    assert collect_sorted_rows(deduplicator.decisions(), *DECISION_COLUMNS) == [
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 1, 2, False),
        (4, 2, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
    ]


def test_incremental_verification_reads_only_new_matches_and_one_prior_row_each(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    write_batch(input_dir / "a.parquet", [(3, "one"), (4, "other")])
    write_batch(input_dir / "b.parquet", [(5, "one")])
    write_batch(input_dir / "c.parquet", [(6, "other")])
    deduplicator = StreamingDeduplicator(
        spark, str(input_dir), str(tmp_path / "state"), by_length
    )
    deduplicator.catch_up()
    deduplicator.decisions()

    # Deliberately corrupt the file so that any attempt to reread it fails.
    (input_dir / "b.parquet").write_bytes(b"no longer Parquet")
    write_batch(input_dir / "d.parquet", [(1, "one"), (2, "fifth")])
    deduplicator.catch_up()
    assert collect_sorted_rows(deduplicator.decisions(), *DECISION_COLUMNS) == [
        (1, 1, 3, True),
        (2, 2, 1, True),
        (3, 1, 3, False),
        (4, 4, 2, True),
        (5, 1, 3, False),
        (6, 4, 2, False),
    ]


def test_raises_when_matched_row_is_missing_from_source(spark, tmp_path):
    source = write_batch(tmp_path / "rows.parquet", [(1, "same"), (2, "same")])
    deduplicator = StreamingDeduplicator(spark, source, str(tmp_path / "state"))
    deduplicator.catch_up()
    write_batch(tmp_path / "rows.parquet", [(1, "same")])
    with pytest.raises(SourceChangedError):
        deduplicator.decisions()


def test_handles_edge_case_rows_and_large_duplicate_group(spark, tmp_path):
    long_text = "word " * 200_000
    rows = [(1, None), (2, ""), (3, " "), (4, "twice"), (4, "twice"), (None, "twice")]
    rows += [
        (None, "unnamed"),
        (5, long_text + "a"),
        (6, long_text + "b"),
        (7, long_text + "a"),
    ]
    rows += [(doc_id, "everywhere") for doc_id in range(100, 600)]
    decisions_df = deduplicate_files(
        spark, write_batch(tmp_path / "rows.parquet", rows)
    )
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (None, None, 1, True),
    ]
    expected += [(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)]
    expected += [(5, 5, 2, True), (6, 6, 1, True), (7, 5, 2, False)]
    expected += [(doc_id, 100, 500, doc_id == 100) for doc_id in range(100, 600)]
    assert collect_sorted_rows(decisions_df, *DECISION_COLUMNS) == sort_rows(expected)


def test_drop_exact_duplicates_preserves_columns_and_null_id_rows(spark):
    docs_df = documents(spark, [*edge_case_rows(), (1, "one"), (None, "one")])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [None, None, -5, 1, 10_000, 10_002, 10_004, 10_005, 10_010, 10_011]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
