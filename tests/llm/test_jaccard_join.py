"""Tests that the filtered Jaccard join finds the same pairs and components as brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from pricelens.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    deduplicate_texts_by_id,
    random_words,
    split_words,
)
from tests.support.compare import collect_sorted_rows


def shingle_sets(rows, width: int) -> dict[int, frozenset]:
    words_by_id = {
        doc_id: split_words(text, True)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(
    shingles_by_id: dict[int, frozenset], threshold: Fraction
) -> list[tuple]:
    overlaps = (
        (a, b, len(shingles_by_id[a] & shingles_by_id[b]))
        for a, b in combinations(shingles_by_id, 2)
    )
    scored = (
        (a, b, Fraction(n, len(shingles_by_id[a]) + len(shingles_by_id[b]) - n))
        for a, b, n in overlaps
        if n
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= threshold
    ]


def reference_components(
    shingles_by_id: dict[int, frozenset], edges: list[tuple]
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b, _ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(components[doc_id]))
        for doc_id in shingles_by_id
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate many near-duplicates by applying small edits to randomly chosen earlier texts."""
    rng = random.Random(seed)
    texts = [random_words(rng, length) for length in (3, 8, 30, 60, 60, 120)]
    for _ in range(240):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(3), 3)
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "orders", "tile_weight"),
    [(5, "0.8", 3, 400_000), (5, "0.8", 4, 4_000), (2, "0.9", 1, 20_000)],
)
def test_pairs_and_components_match_brute_force(
    spark, width, threshold, orders, tile_weight
):
    rows = [*generate_near_duplicates(tile_weight), *edge_case_rows()]
    shingles_by_id = shingle_sets(rows, width)
    edges = brute_force_similar_pairs(shingles_by_id, Fraction(threshold))
    join = JaccardJoin(
        documents(spark, rows), width, float(threshold), orders, tile_weight
    )
    assert collect_sorted_rows(join.components()) == reference_components(
        shingles_by_id, edges
    )

    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingles_by_id.items())
        if shingles
    }
    expected = [
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingles_by_id.items()
    ]
    assert collect_sorted_rows(join.membership()) == expected
    assert collect_sorted_rows(join.pairs()) == [
        edge for edge in edges if {*edge[:2]} <= {*canonical_ids.values()}
    ]


def test_boilerplate_candidates_are_pruned_before_verification(spark):
    rng = random.Random(8)
    boilerplate = [" ".join(random_words(rng, 40)) for _ in range(16)]
    rows = [
        (doc_id, " ".join(rng.sample(boilerplate, rng.randint(5, 7))))
        for doc_id in range(700)
    ]
    shingles_by_id = shingle_sets(rows, 5)
    edges = brute_force_similar_pairs(shingles_by_id, Fraction("0.8"))
    join = JaccardJoin(documents(spark, rows))
    assert edges and collect_sorted_rows(join.components()) == reference_components(
        shingles_by_id, edges
    )

    total, *remaining = join.candidate_counts()
    assert (
        total > remaining[0] > remaining[1] > remaining[2] > remaining[3]
        and remaining[3] < 0.1 * total
    )


def test_link_counts_match_brute_force(spark):
    rows = [*generate_near_duplicates(1), *edge_case_rows()]
    shingles_by_id = shingle_sets(rows, 5)
    degrees = Counter(
        doc_id
        for edge in brute_force_similar_pairs(shingles_by_id, Fraction("0.8"))
        for doc_id in edge[:2]
    )
    expected = [
        (doc_id, len(shingles), degrees[doc_id])
        for doc_id, shingles in shingles_by_id.items()
    ]
    assert (
        collect_sorted_rows(JaccardJoin(documents(spark, rows)).link_counts())
        == expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    letters = "a b c d e f g h i j k l".split()
    # Nested sets of 4, 5, 6 and 8 shingles: consecutive Jaccard similarities are 4/5, 5/6 and 6/8.
    rows = [(n, " ".join(letters[:n])) for n in (8, 9, 10, 12)]
    rows += [
        (20, "Two WORDS"),
        (21, "two\nwords"),
        (22, "two words more"),
        (23, "É"),
        (24, "é"),
    ]
    rows += [(30, None), (31, ""), (31, ""), (None, "two words")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (None, 8, 12, 20, 22, 23, 24, 30, 31)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
