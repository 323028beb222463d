"""Every text operator handles documents larger than the chunk size without truncation."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricelens.llm import queries
from pricelens.llm.batches import CHUNK_BYTES
from pricelens.llm.byte_network import NetworkConfig
from pricelens.llm.infilling import fill_in_middle, restore_text
from pricelens.llm.jaccard_join import near_duplicate_groups
from pricelens.llm.language_id import identify_languages, train_language_model
from pricelens.llm.licenses import scan_licenses
from pricelens.llm.lm_scoring import score_documents
from pricelens.llm.steps import save
from pricelens.llm.substring_dedup import remove_duplicate_spans
from pricelens.llm.token_counts import count_by_section
from pricelens.llm.token_encoder import TokenEncoder
from pricelens.llm.token_store import TokenStore
from tests.llm.support import documents, split_words
from tests.support.compare import collect_sorted_rows

_RANDOM = random.Random(4)
_VOCABULARY = ["".join(_RANDOM.choices("aeiklmnorst", k=9)) for _ in range(3_000)]
BODY = " ".join(_RANDOM.choices(_VOCABULARY, k=CHUNK_BYTES // 10 + 1_000))
# The two long texts differ only after the first chunk.
ENDING = " ".join(f"слово{n}" for n in range(40)) + ". Released under the MIT License."
TEXTS = {1: ENDING, 2: f"{BODY} {ENDING}", 3: BODY}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, text, "xb" if text == ENDING else "xa")
        for doc_id, text in TEXTS.items()
    ]
    return save(documents(spark, rows))


def test_language_model_scores(docs):
    scored = score_documents(docs, held_out=F.col("doc_id") != 3)
    n_body = len(split_words(BODY))
    n_ending = len(split_words(ENDING))
    assert collect_sorted_rows(scored, "doc_id", "n_tokens", "n_known") == [
        (1, n_ending + 1, 1),
        (2, n_body + n_ending + 1, n_body + 1),
        (3, n_body + 1, n_body + 1),
    ]


def test_pipeline_including_exact_dedup_mixing_and_piece_encoding(
    spark, docs, small_dir
):
    df, ids_by_stage = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 3)), {}
    for name, stage in corpus_pipeline.STAGES:
        df = save(stage(spark, df, small_dir))
        ids_by_stage[name] = {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}
        assert name == "encode" or (2, TEXTS[2]) in collect_sorted_rows(
            df, "doc_id", "text"
        )
    assert list(ids_by_stage.values())[:3] == [{1, 2, 3, 4, 5, 6}, {1, 2, 3}, {1, 2}]
    assert (2, True) in collect_sorted_rows(df, "doc_id", "round_trip")


def test_near_duplicate_groups(docs):
    assert collect_sorted_rows(near_duplicate_groups(docs)) == [
        (doc_id, len(split_words(text)) - 4, min(doc_id, 2))
        for doc_id, text in TEXTS.items()
    ]


def test_language_identification(docs):
    model = train_language_model(docs, shape=NetworkConfig(steps=100))
    predicted = identify_languages(docs, model)
    assert collect_sorted_rows(predicted, "doc_id", "lang_pred") == [
        (1, "xb"),
        (2, "xa"),
        (3, "xa"),
    ]


def test_substring_deduplication(docs):
    deduplicated = collect_sorted_rows(remove_duplicate_spans(docs), "doc_id", "text")
    assert [text.strip() for _, text in deduplicated] == [ENDING, BODY, ""]


def test_license_detection(docs):
    actual = collect_sorted_rows(scan_licenses(docs), "doc_id", "licenses")
    assert actual == [(1, ["MIT"]), (2, ["MIT"]), (3, [])]


def test_token_counts(docs, byte_pairs):
    counts = dict(
        collect_sorted_rows(count_by_section(docs, byte_pairs), "doc_id", "n_tokens")
    )
    assert (
        counts[3] > len(split_words(BODY))
        and abs(counts[2] - counts[3] - counts[1]) <= 1
    )


def test_infilling(docs):
    examples = fill_in_middle(docs, percent=100)
    restored = examples.select(
        "doc_id", "n_units", restore_text(F.col("output"), F.col("form"))
    )
    assert collect_sorted_rows(restored) == [
        (doc_id, len(text), text) for doc_id, text in TEXTS.items()
    ]


def test_token_store(docs, tmp_path):
    path = queries.tokenizer_path(queries.WORD_BPE_FILE)
    store = TokenStore.write(
        docs, TokenEncoder.load(path, 1, by_word=True), str(tmp_path)
    )
    expected = Tokenizer.from_file(path).encode(TEXTS[2], add_special_tokens=False).ids
    assert collect_sorted_rows(store.look_up([2]), "token_ids") == [([*expected, 1],)]
