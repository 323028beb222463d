"""Poisson resampling meets the target weights and produces a deterministic global order."""

import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from pricelens.llm.mixing import (
    mix_sources,
    poisson_quantile,
    replicate,
    compute_sampling_rates,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_executed_plan,
    collect_records,
)
from tests.support.compare import collect_sorted_rows

SOURCES = ["big"] * 9_000 + ["small"] * 500 + [None] * 400 + ["unwanted"] * 100


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, "abc", "en", source) for doc_id, source in enumerate(SOURCES)]
    )


def quantile(probability: float, mean: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def chained_hash(formats: str, *values: int) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer. Each value's hash seeds the next."""
    digest = 42
    for fmt, value in zip(formats, values):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{fmt}", value), digest)
    return digest


def test_mix_sources_matches_python_reference(spark):
    rng, sizes, copies = random.Random(6), Counter(), []
    rows = [
        (i, "x" * rng.randrange(30), None, rng.choice([*"aaaab", None]))
        for i in range(400)
    ]
    for _, text, _, source in rows:
        sizes[source] += len(text) + 1
    for doc_id, _, _, source in rows:
        target_weight = sizes[source] ** 0.5 / sum(size**0.5 for size in sizes.values())
        doc_hash = chained_hash("iq", 7, doc_id)
        n_copies = quantile(
            doc_hash / 2**64, 2 * target_weight * sizes.total() / sizes[source]
        )
        copies += [
            (chained_hash("Qi", doc_hash, copy_no), doc_id)
            for copy_no in range(n_copies)
        ]
    mixed = mix_sources(documents(spark, rows), seed=7, epochs=2).toArrow()
    assert mixed["doc_id"].to_pylist() == [doc_id for _, doc_id in sorted(copies)]


def test_duplicate_ids_share_shuffle_keys_and_break_ties_by_column_values(spark):
    docs = documents(
        spark, [(1, text, lang) for text in "qwertyuiop" for lang in ("en", "de")]
    )
    copies = collect_records(replicate(docs, compute_sampling_rates(docs, epochs=5)))
    order = [
        (row["shuffle_key"], *list(row["document"].values())[1:3]) for row in copies
    ]
    assert (
        order == sorted(order)
        and len({key for key, *_ in order}) == len(order) / 20 > 0
    )


def test_poisson_quantile_inverts_cdf(spark):
    probabilities = (1e-9, 0.3, 0.5, 0.9, 1 - 1e-9)
    cases = [(p, mean) for p in probabilities for mean in (0.01, 1.0, 7.5, 2000.0)]
    df = spark.createDataFrame([*cases, (0.999, 0.0)], "chance double, mean double")
    counts = df.withColumn("n", poisson_quantile(F.col("chance"), F.col("mean")))
    assert {*collect_sorted_rows(counts)} == {
        *((*case, quantile(*case)) for case in cases),
        (0.999, 0, 0),
    }


def test_sources_match_target_weights_and_copy_counts_are_poisson(corpus):
    rates = compute_sampling_rates(
        corpus, {"big": 1, "small": 2, None: 1, "absent": 5}, epochs=2
    )
    assert collect_sorted_rows(rates, "source", "target_weight", "rate") == [
        (None, 0.25, 12.5),
        ("big", 0.25, pytest.approx(5 / 9)),
        ("small", 0.5, 20.0),
        ("unwanted", 0.0, 0.0),
    ]
    copies = collect_records(replicate(corpus, rates))
    source_counts = Counter(row["document"]["source"] for row in copies)
    assert source_counts == pytest.approx(
        {"big": 5_000, "small": 10_000, None: 5_000}, rel=0.04
    )
    copy_counts = Counter(row["document"]["doc_id"] for row in copies)
    assert sum(not copy_counts[i] for i in range(9_000)) == pytest.approx(
        9_000 * math.exp(-5 / 9), 0.03
    )
    assert all(
        row["n_copies"] == copy_counts[row["document"]["doc_id"]] for row in copies
    )
    assert len({(row["document"]["doc_id"], row["copy_no"]) for row in copies}) == len(
        copies
    )

    keys = [row["shuffle_key"] for row in copies]
    assert keys == sorted(keys)
    prefix_counts = Counter(row["document"]["source"] for row in copies[:2_000])
    assert prefix_counts == pytest.approx(
        {"big": 500, "small": 1_000, None: 500}, rel=0.15
    )


def test_default_weight_is_proportional_to_sqrt_of_source_size(spark):
    docs = documents(spark, [(1, "x" * 8, None, "a"), (2, None, None, "b")])
    assert collect_sorted_rows(
        compute_sampling_rates(docs), "source", "target_weight"
    ) == [("a", 0.75), ("b", 0.25)]


def test_order_depends_on_seed_but_not_partitioning(corpus):
    def get_shuffled_ids(docs, seed):
        return mix_sources(docs, seed).toArrow()["doc_id"].to_pylist()

    assert (
        get_shuffled_ids(corpus.repartition(3), 1)
        == get_shuffled_ids(corpus, 1)
        != get_shuffled_ids(corpus, 2)
    )


def test_preserves_edge_case_rows_and_columns_without_python_udfs(spark):
    docs = documents(spark, edge_case_rows())
    mixed = mix_sources(docs, epochs=30)
    assert mixed.columns == docs.columns
    assert set(collect_sorted_rows(mixed)) == set(collect_sorted_rows(docs))
    assert "Python" not in get_executed_plan(
        mixed
    ) and "InArrow" not in get_executed_plan(mixed)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).count() == 0
