"""Tests for training the byte-level language classifier and running it on full texts."""

import dataclasses
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricelens.llm import queries
from pricelens.llm.byte_network import ByteNetwork, NetworkConfig
from pricelens.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
    sample_training_windows,
)
from tests.llm.support import collect_by_id, documents, edge_case_rows, collect_records
from tests.support.compare import collect_sorted_rows

# Synthetic languages. The first two differ only in letter order.
SYLLABLES = {
    "xa": ["ka", "to", "mi"],
    "xb": ["akk", "ott", "imm"],
    "xc": ["да", "не", "мы"],
}
SMALL_NETWORK_SHAPE = NetworkConfig(steps=150)


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def reference_language_shares(network: ByteNetwork, text: str) -> list[float]:
    """Compute each language's share of a text with an unvectorized forward pass."""
    config, data, votes = (
        network.shape,
        text.encode().lower(),
        [0.0] * len(network.dense_bias),
    )
    widths = [width for width in config.widths for _ in range(config.filters_per_width)]
    embeddings = [
        network.embedding[byte].tolist() for byte in data + b" " * 2 * config.window
    ]

    def dot(left, right) -> float:
        return sum(float(a) * float(b) for a, b in zip(left, right))

    for start in range(0, len(data), config.window):
        features = []
        for width, weights, bias in zip(
            widths, network.filters.T.tolist(), network.filter_bias
        ):
            positions = range(start, start + config.window)
            pooled = max(
                dot(sum(embeddings[pos : pos + width], []), weights)
                for pos in positions
            )
            features.append(max(pooled + bias, 0))
        exp_logits = [
            math.exp(dot(features, w) + b)
            for w, b in zip(network.dense.T, network.dense_bias)
        ]
        num_letters = sum(
            byte > 127 or chr(byte).isalpha() for byte in data[start:][: config.window]
        )
        votes = [
            vote + num_letters * exp_logit / sum(exp_logits)
            for vote, exp_logit in zip(votes, exp_logits)
        ]
    return [vote / sum(votes) for vote in votes]


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*SYLLABLES] * 30 + ["xa"] * 200
    rows = [
        (n, generate_text(language, 60, n), language)
        for n, language in enumerate(languages)
    ]
    return documents(
        spark, [*rows, *edge_case_rows(), (900, None, "xa"), (901, "123", "xd")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_documents=100, shape=SMALL_NETWORK_SHAPE)


def test_gradients_match_finite_differences():
    config = NetworkConfig(window=12, filters_per_width=2, embedding_size=3, steps=1)
    data = np.random.default_rng(0).permutation(256).astype(np.uint8)
    offsets = np.array([0, 60, 120, 256])
    labels = np.arange(3)
    trained = ByteNetwork.train(data, offsets, labels, config)
    weights = [values.astype(float) for values in dataclasses.astuple(trained)[1:]]
    network = ByteNetwork(config, *weights)

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(data, offsets[:-1], offsets[1:]).diagonal()
        ).mean()

    gradients = network.gradients(config.cut(data, offsets[:-1], offsets[1:]), labels)
    for values, gradient in zip(weights, gradients):
        delta = np.random.default_rng(1).normal(0, 1e-7, values.shape)
        base_loss = compute_loss()
        values += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predictions_match_reference_forward_pass(spark, model):
    mixed_text = f"{generate_text('xa', 30)} 12 + 30 {generate_text('xb', 25)}"
    texts = ["k", "Да", mixed_text, "0 " * 90 + generate_text("xc", 9)]
    predictions = collect_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        score, language = max(
            zip(reference_language_shares(model.network, text), model.languages)
        )
        assert predictions[doc_id]["lang_pred"] == language
        assert predictions[doc_id]["score"] == pytest.approx(score, abs=1e-4)


def test_learns_from_mostly_numeric_documents(spark):
    def generate_report(language: str, seed: int) -> str:
        numbers = " ".join(map(str, random.Random(seed).choices(range(1000), k=5_000)))
        sentence = generate_text(language, 12, seed)
        return f"{sentence} {numbers}" if seed % 3 else f"{numbers} {sentence}"

    rows = [
        (n, generate_report(language, n), language)
        for n, language in enumerate(["xa", "xb"] * 15)
    ]
    trained_model = train_language_model(
        documents(spark, rows[:20]), shape=SMALL_NETWORK_SHAPE
    )
    predictions_df = identify_languages(documents(spark, rows[20:]), trained_model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in rows[20:]
    ]


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    duplicated_texts = [generate_text("xb", 20, seed) for seed in range(3)]
    rows = [(n, generate_text("xa", 20, n), "xa") for n in range(100)]
    train_df = documents(
        spark, rows + [(n, duplicated_texts[n % 3], "xb") for n in range(100, 60_100)]
    )
    trained_model = train_language_model(train_df, shape=SMALL_NETWORK_SHAPE)
    test_df = documents(
        spark, [(1, generate_text("xa", 20, -1)), (2, generate_text("xb", 20, 7))]
    )
    predictions_df = identify_languages(test_df, trained_model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (1, "xa"),
        (2, "xb"),
    ]


def test_training_sample_is_balanced_across_languages(spark):
    doc_counts = {"xa": 900, "xb": 21, "xc": 4}
    rows = [
        (0, f"{lang} {n}", lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ] * 2
    windows = collect_sorted_rows(
        sample_training_windows(documents(spark, rows), 62, SMALL_NETWORK_SHAPE)
    )
    assert Counter(lang for lang, _ in set(windows)) == {"xa": 20, "xb": 20, "xc": 4}
    assert Counter(lang for lang, _ in windows) == dict.fromkeys(
        doc_counts, 150 * 64 // 3
    )
    with pytest.raises(ValueError, match="3 languages"):
        sample_training_windows(documents(spark, rows), 2, SMALL_NETWORK_SHAPE)


def test_windows_are_sampled_across_entire_long_text(spark):
    text = " ".join(f"part{n // 1000:02d}" for n in range(100_000))
    windows = collect_sorted_rows(
        sample_training_windows(
            documents(spark, [(1, text, "xa")]), 10, SMALL_NETWORK_SHAPE
        ),
        "window",
    )
    assert len({window.split()[1] for (window,) in windows}) == 100


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    ground_truth = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    predictions = collect_by_id(queries.languages(spark, medium_dir))
    held_out = [row for row in ground_truth if predictions[row["doc_id"]]["held_out"]]
    num_correct = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert len(predictions) == len(ground_truth)
    assert num_correct >= 0.97 * len(held_out) > 100


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    mixed_text = f"{generate_text('xa', 2_000)} {generate_text('xb', 20_000)}"
    rows = [
        (1, mixed_text, "xa"),
        (2, generate_text("xc", 3), "xa"),
        (3, generate_text("xa", 30).upper(), "xc"),
    ]
    predictions = collect_by_id(identify_languages(documents(spark, rows), model))
    assert [predictions[n]["lang_pred"] for n in (1, 2, 3)] == ["xb", "xc", "xa"]
    assert predictions[1]["score"] == pytest.approx(14 / 15, abs=0.02)


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(2), max_documents=100, shape=SMALL_NETWORK_SHAPE
    )
    assert retrained_model.languages == model.languages == [*SYLLABLES]
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 30 = 42 🙂")]
    predictions = collect_records(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    undetermined = {
        row["doc_id"]: row["score"] for row in predictions if row["lang_pred"] == "und"
    }
    assert undetermined == {1: 0, 10_000: 0, 10_001: 0, 10_002: 0}


def test_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(
        [generate_text("xa", 180), generate_text("xb", 130), generate_text("xc", 100)]
    )
    monolingual_text = generate_text("xb", 40)
    rows = [
        (1, monolingual_text),
        (1, monolingual_text),
        (None, monolingual_text),
        (2, mixed_text),
        (3, None),
        (4, "7"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (1,)]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    untrained_model = train_language_model(docs_df)
    assert collect_sorted_rows(identify_languages(docs_df, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(
        drop_unidentified(docs_df, untrained_model), "doc_id"
    ) == [(1,)]


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(documents(spark, []), model).toArrow().num_rows == 0
