"""Tests that slicing hot keys distributes their rows across partitions without changing results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from pricelens.operators import timeline as tl
from pricelens.operators.skew import (
    SPLIT_ABOVE_SETTING,
    salted_join,
    deduplicate_within_batches,
)
from pricelens.operators.timeline import Timeline
from tests.support.compare import sort_rows, collect_sorted_rows


def _least(values):
    return min((value for value in values if value is not None), default=None)


def _greatest(values):
    return max((value for value in values if value is not None), default=None)


# Output column -> (calculation factory, expected result at index i of a key's ordered values v).
CALCULATIONS = {
    "before": (
        lambda: tl.previous_row("value"),
        lambda v, i: {"value": v[i - 1]} if i else None,
    ),
    "after": (
        lambda: tl.next_row("value"),
        lambda v, i: {"value": v[i + 1]} if v[i + 1 :] else None,
    ),
    "place": (tl.row_number, lambda v, i: i + 1),
    "known": (
        lambda: tl.forward_fill(F.col("value")),
        lambda v, i: next((x for x in v[i::-1] if x is not None), None),
    ),
    "low": (lambda: tl.running_min("value"), lambda v, i: _least(v[: i + 1])),
    "low_ahead": (
        lambda: tl.running_min("value", ahead=True),
        lambda v, i: _least(v[i:]),
    ),
    "high": (lambda: tl.running_max("value"), lambda v, i: _greatest(v[: i + 1])),
    "lowest": (lambda: tl.overall_min("value"), lambda v, i: _least(v)),
    "highest": (lambda: tl.overall_max("value"), lambda v, i: _greatest(v)),
    "total": (
        lambda: tl.running_sum("value"),
        lambda v, i: sum(filter(None, v[: i + 1])),
    ),
    "rest": (
        lambda: tl.running_sum("value", ahead=True),
        lambda v, i: sum(filter(None, v[i:])),
    ),
}


@pytest.fixture(scope="module")
def unmerged_spark(slicing_spark):
    """Hot-key slicing session with AQE and auto-broadcast off, so shuffles can be measured."""
    session = slicing_spark.newSession()
    session.conf.set(SPLIT_ABOVE_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    "names", [list(CALCULATIONS), ["before", "known", "low"], ["after", "low_ahead"]]
)
@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_window_calculations_match_python_reference(request, session, names):
    rng = random.Random(1)
    distinct_rows = sorted(
        (
            rng.choice([0, rng.randrange(60)]),
            rng.randrange(5),
            seq,
            rng.choice([None, seq % 97]),
        )
        for seq in range(2000)
    )
    df = request.getfixturevalue(session).createDataFrame(
        distinct_rows + rng.choices(distinct_rows, k=700),
        "key int, time int, seq int, value int",
    )
    result = Timeline.of(df, ["key"], ["time", "seq"]).compute(
        **{name: CALCULATIONS[name][0]() for name in names}
    )
    expected = []
    for _, group in itertools.groupby(distinct_rows, key=lambda row: row[0]):
        group = list(group)
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            expected.append(
                (*row, *(CALCULATIONS[name][1](values, index) for name in names))
            )
    assert collect_sorted_rows(result.rows) == sort_rows(expected)


def _create_skewed_df(session):
    """Create a DataFrame where a third of the rows share the same key and time."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return session.range(60_000, numPartitions=12).select(
        key.alias("key"), F.lit(0).alias("time"), "id"
    )


def _largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_window_distributes_hot_key_across_partitions(unmerged_spark):
    timeline = Timeline.of(_create_skewed_df(unmerged_spark), ["key"], ["time", "id"])
    numbered_df = timeline.compute(place=tl.row_number()).rows
    assert _largest_task_share(numbered_df) < 0.1
    assert numbered_df.filter("key = -1 AND place <> id / 3 + 1").isEmpty()


def test_salted_join_distributes_hot_key_across_partitions(unmerged_spark):
    df = _create_skewed_df(unmerged_spark)
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"])
    assert _largest_task_share(joined_df) < 0.1
    assert joined_df.count() == 60_000


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    unmerged_spark, capsys
):
    df = _create_skewed_df(unmerged_spark).withColumn(
        "id", F.least("id", F.col("key") * 100_000)
    )
    deduplicated_df = Timeline.of(df, ["key"], ["id"]).rows
    deduplicated_df.explain()
    assert "HashAggregate" in capsys.readouterr().out
    assert deduplicated_df.filter("key = -1").count() == 1


def test_salted_join_distributes_and_preserves_duplicate_rows(unmerged_spark):
    df = _create_skewed_df(unmerged_spark).drop("id")
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"])
    assert _largest_task_share(joined_df) < 0.2
    assert joined_df.count() == 60_000


def test_batch_deduplication_reduces_duplicates_and_preserves_distinct_rows(spark):
    keys = [
        key
        for key, _ in collect_sorted_rows(
            deduplicate_within_batches(_create_skewed_df(spark).drop("id"))
        )
    ]
    assert set(keys) == set(range(-1, 5000))
    assert keys.count(-1) <= 12


def test_tied_rows_get_unique_row_numbers(slicing_spark):
    df = slicing_spark.range(300).select((F.col("id") % 3).alias("value"))
    numbered_df = tl.number_rows(df, ["value"], "place")
    assert collect_sorted_rows(numbered_df) == [
        (index // 100, index + 1) for index in range(300)
    ]
