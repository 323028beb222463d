"""Matching separates spelling variants from sizes, grades and vintages. All names are synthetic."""

import pytest

from pricelens.models import matching
from pricelens.models.offers import OfferMatcher
from pricelens.operators.articles import (
    find_candidate_pairs,
    with_name_features,
    with_lexicon_entries,
)
from pricelens.operators.spelling import build_lexicon
from pricelens.plans import identity
from pricelens.sources.scratch import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.effort import measure_workload
from tests.support.tables import create_df, read_rows

MATCHING_PAIRS = [
    ("Glen Orra Whisky 750ml", "Glen Orra Whisky 75cl"),
    ("Pike's Dry Gin (1 Liter)", "DRY GIN - PIKE, 1000ML"),
    ("Moor Ale 6pk 12oz", "Moor Ale 6 x 12 fl oz"),
    ("Marsh Lager 12oz 4-pack", "Marsh Lager (4 Pack 355ml)"),
    ("Tarn Malt 12 Year Old 0.7L", "Malt by Tarn, Aged 12 Years | 70cl"),
    ("Tarn Rye 10yo 70cl", "Tarn Rye 10 Years 700 ml"),
    ("Côte Rosé Cuvée 2019 750ml", "2019 COTE ROSE CUVEE 0.75L"),
    ("Hügel Weißwein 1.5L", "HUGEL WEISSWEIN 150CL"),
    ("Lebrun Armagnac X.O. 70cl", "Lebrun Armagnac XO 0.7 l"),
    ("Larkspur Vodka 1L", "Larkspur Vdka 1L"),
    ("Skerry Single Malt 1L", "Skerry Sgl Malt 1L"),
    ("Fennel Herb Liqueur 50cl", "Fennel Herb Liq 50cl"),
    ("Brannock & Co. Stout 330ml", "Branock Stout 33cl"),
    ("Heron Old Vine Red 75cl", "Heron Old Vnie Red 75cl"),
]
HARD_NEGATIVE_PAIRS = [
    ("Holt Whiskey No 7 50ml", "Holt Whiskey No 750ml"),
    ("Birch Gin Liqueur 50cl", "Birch Ginger Liqueur 50cl"),
    ("Cairn Cherry Cask 70cl", "Cairn Sherry Cask 70cl"),
    ("Lido Vermouth Rose 1L", "Lido Vermouth Rosso 1L"),
]
NON_MATCHING_PAIRS = [
    ("Wold Gin 50cl", "Wold Gin 50ml"),
    ("Duvant Cognac VS 70cl", "Duvant Cognac XO 70cl"),
    ("Ferrand Cognac VS 70cl", "Ferrand Cognac VSOP 70cl"),
    ("Dale Ale 4 x 250ml", "Dale Ale 42 x 50ml"),
    ("Crag Malt 12 Year 70cl", "Crag Malt 21 Year 70cl"),
    ("Crag Grain 12 Year 70cl", "Crag Grain 12pk 70cl"),
    ("Sol Tinto 2018 75cl", "Sol Tinto 2019 75cl"),
    ("Sol Blanco Reserva 75cl", "Sol Blanco Gran Reserva 75cl"),
    ("Fell Pale Ale 33cl", "Fell Pale IPA 33cl"),
    ("Quay Dark Rum 1L", "Quay Park Rum 1L"),
    ("Quay Bourbon (Batch 2) 1L", "Quay Bourbon (Batch 3) 1L"),
    ("Mill Lager 33cl", "Mill Lager Zero 33cl"),
    *HARD_NEGATIVE_PAIRS,
]


def collect_matched_pairs(spark, offers: list[tuple[str, str]]) -> set[frozenset]:
    listings = [
        (name, "drinks", f"https://{shop}.example/{seq}", 20, None, "2024-01-01", seq)
        for seq, (name, shop) in enumerate(offers)
    ]
    matches_df = matching.match_products_across_shops(
        create_df(spark, "products"), create_df(spark, "listings", listings)
    )
    return set(map(frozenset, collect_sorted_rows(matches_df, "name_a", "name_b")))


def collect_offer_matches(
    spark, pairs: list[tuple], labelled_pairs: list[tuple] = ()
) -> list[tuple]:
    """Return the matches found when each pair is a catalogue product and another shop's offer."""
    products_df = create_df(
        spark, "products", [(n, a, "", None, 1) for n, (a, _) in enumerate(pairs)]
    )
    offers_df = create_df(
        spark, "shop_offers", [(n, b, None, 1) for n, (_, b) in enumerate(pairs)]
    )
    labels_df = create_df(
        spark, "name_pairs", [(n, *pair) for n, pair in enumerate(labelled_pairs)]
    )
    matched_df = OfferMatcher.learn(labels_df).match(offers_df, products_df)
    return collect_sorted_rows(matched_df.dropna(), "product_name", "name")


def test_parses_volume_and_pack_size_in_various_formats(spark):
    measures = {
        "0,7 l": (700, 1),
        "0,375L": (375, 1),
        "1,5 Liter": (1500, 1),
        "37,5cl": (375, 1),
        "1,000 ml": (1000, 1),
        "750 millilitres": (750, 1),
        "70 Centiliters": (700, 1),
        "12 fluid ounces": (355, 1),
        "330ml (Pack of 6)": (330, 6),
        "Case of 12 x 75cl": (750, 12),
        "330ml x 24": (330, 24),
        "6x0,33l": (330, 6),
    }
    expected = [
        (f"Ale {text}", *measure, [], ["ale"]) for text, measure in measures.items()
    ]
    expected += [
        ("Red 2018,75cl", 750, 1, ["2018"], ["red"]),
        ("Red 2018,5l", 5000, 1, ["2018"], ["red"]),
        ("Red Box of 3 l", 3000, 1, [], ["box", "red"]),
    ]
    names_df = spark.createDataFrame([row[:1] for row in expected], "name string")
    features_df = (
        with_name_features(names_df).select("name", "variant.*", "words").drop("age")
    )
    assert collect_sorted_rows(features_df) == sorted(expected)


def test_hand_labelled_pairs_are_matched_with_full_precision_and_recall(slicing_spark):
    offers = [
        offer
        for pair in MATCHING_PAIRS + NON_MATCHING_PAIRS
        for offer in zip(pair, ("one", "two"))
    ]
    assert collect_matched_pairs(slicing_spark, offers) == set(
        map(frozenset, MATCHING_PAIRS)
    )


@pytest.mark.parametrize("same", [[], MATCHING_PAIRS], ids=["alone", "among others"])
def test_offers_for_similarly_named_products_are_not_matched(spark, same):
    assert collect_offer_matches(
        spark, same + (NON_MATCHING_PAIRS if same else HARD_NEGATIVE_PAIRS)
    ) == sorted(same)


def test_word_frequency_distinguishes_typos_from_distinct_words(spark):
    pairs = [
        ("Weir Bitter 1L", "Weir Bitters 1L"),
        ("Weir Honey Mead", "Weir Honwy Mead"),
    ]
    offers = [offer for pair in pairs for offer in zip(pair, ("one", "two"))]
    assert collect_matched_pairs(spark, offers) == {frozenset(pairs[0])}

    brands = ("Ash", "Elm", "Fir", "Oak", "Yew")
    for word in ("Bitter", "Bitters", "Honey"):
        offers += [(f"{brand} {word}", "one") for brand in brands]
    assert collect_matched_pairs(spark, offers) == {frozenset(pairs[1])}


def test_labels_take_precedence_over_word_frequency(spark):
    brands = ("Ash", "Elm", "Fir")
    abbreviated = [(f"{brand} Pilsner", f"{brand} Pils") for brand in brands]
    transposed = [("Weir Angel Red", "Weir Angle Red")]
    assert collect_offer_matches(spark, abbreviated + transposed) == transposed

    labelled_pairs = [(f"Oak Pilsner {n}", f"Oak Pils {n}", True) for n in range(4)]
    labelled_pairs += [(f"Yew Angle {n}", f"Yew Angel {n}", False) for n in range(4)]
    assert (
        collect_offer_matches(spark, abbreviated + transposed, labelled_pairs)
        == abbreviated
    )


def test_matches_spelling_variants_but_not_other_sizes_or_vintages(spark):
    original = "Harbour Lane Old Vine Reserve Red 2018 750ml"
    spelling_variants = [
        original.upper(),
        original.replace("Vine", "Vnie"),
        original.replace(" 20", "2 0"),
    ]
    other_products = [
        original.replace("2018", "2019"),
        original.replace("750ml", "375ml"),
        original.replace(" 2018", ""),
        original.replace("Red", "White"),
    ]
    offers = [(original, "one"), (f"{original} ", "one"), ("", "two")]
    offers += [(name, "two") for name in spelling_variants + other_products]
    assert collect_matched_pairs(spark, offers) == {
        frozenset((name, variant))
        for name in (original, f"{original} ")
        for variant in spelling_variants
    }


def test_catalogue_matches_agree_with_manual_labels(spark, medium_dir):
    matches = identity.match_products_across_shops(spark, medium_dir).collect()
    assert len(matches) >= 20
    assert all(match.shop_a != match.shop_b for match in matches)
    matched_pairs = {frozenset((match.name_a, match.name_b)) for match in matches}
    labelled_pairs = read_rows(medium_dir, "name_pairs")
    labels = [
        pair["same"]
        for pair in labelled_pairs
        if {pair["name_a"], pair["name_b"]} in matched_pairs
    ]
    assert labels.count(True) > 20 * labels.count(False)


def test_label_noise_does_not_make_grade_optional(spark):
    suffixes = [("XO", i % 5 == 0) for i in range(50)] + [("(Clearance)", True)] * 10
    labelled_pairs = [
        (n, f"Rum {n}", f"Rum {n} {suffix}", is_match)
        for n, (suffix, is_match) in enumerate(suffixes)
    ]
    matcher = OfferMatcher.learn(create_df(spark, "name_pairs", labelled_pairs))
    assert collect_sorted_rows(matcher.optional_words) == [("clearance",)]


def test_offer_matching_meets_precision_and_recall_on_held_out_pairs(
    spark, medium_dir, tmp_path
):
    matched_df = identity.match_shop_offers(spark, medium_dir, str(tmp_path))
    offer_ids = sorted(
        (offer["offer_id"],) for offer in read_rows(medium_dir, "shop_offers")
    )
    assert collect_sorted_rows(matched_df, "offer_id") == offer_ids
    assert matched_df.filter("product_id IS NOT NULL").count() > len(offer_ids) / 3
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.test_pairs > 200 and report.precision >= 0.97 and report.recall >= 0.9


def test_candidate_generation_does_not_shuffle_every_fuzzy_key(spark):
    pairs = [
        (
            f"Brandskolm Schnapps Twelfthnight {year}",
            f"Brandsklm Schnapps Twelfthnight {year}",
        )
        for year in range(1_700, 2_000)
    ]
    names_df = spark.createDataFrame(
        [(name,) for pair in pairs for name in pair], "name string"
    )
    features_df = materialize(with_name_features(names_df))
    enriched_df = with_lexicon_entries(features_df, build_lexicon(features_df))
    candidates = []
    left_df, right_df = (
        enriched_df.filter(f"name LIKE '{word} %'")
        for word in ("Brandskolm", "Brandsklm")
    )
    workload = measure_workload(
        spark,
        lambda: candidates.extend(
            collect_sorted_rows(
                find_candidate_pairs(left_df, right_df), "name_a", "name_b"
            )
        ),
    )
    assert candidates == pairs
    assert workload.rows_moved < 15 * names_df.count()
