"""The token store preserves the tokenizer's IDs in order and uses metadata for data skipping."""

import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import queries, token_encoder
from pricelens.llm.token_encoder import TokenEncoder
from pricelens.llm.token_store import OrcLayout, TokenStore
from pricelens.session import temporary_setting
from tests.llm.support import (
    documents,
    edge_case_rows,
    deduplicate_texts_by_id,
    random_words,
)
from tests.support.compare import collect_sorted_rows

TOKENIZER_FILE = queries.tokenizer_path(queries.WORD_BPE_FILE)
END_TOKEN_ID = 7
# Leave wide gaps between IDs, so only a Bloom filter can rule out a missing in-range ID.
ID_STEP = 1_000


def encode_in_order(rows: list[tuple], end_id: int = END_TOKEN_ID) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    offset = 0
    encoded = []
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        encoded.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return encoded


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows output by the token file scan."""
    with temporary_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder.load(TOKENIZER_FILE, END_TOKEN_ID, by_word=True)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(5)
    return [
        (i * ID_STEP, " ".join(random_words(rng, rng.randrange(25))))
        for i in range(12_000)
    ]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    return encode_in_order(corpus)


@pytest.fixture(scope="module")
def location(spark, encoder, corpus, tmp_path_factory) -> str:
    store_path = str(tmp_path_factory.mktemp("tokens") / "store")
    layout = OrcLayout(stripe_bytes=1 << 16, false_positive_rate=1e-6)
    TokenStore.write(documents(spark, corpus), encoder, store_path, 2, layout)
    return store_path


@pytest.mark.parametrize("memory_bytes", [token_encoder.MEMORY_BYTES, 500])
def test_per_word_encoding_matches_full_text_encoding(
    encoder, monkeypatch, memory_bytes
):
    monkeypatch.setattr(token_encoder, "MEMORY_BYTES", memory_bytes)
    encode_by_word = encoder.start()
    encode_full_text = TokenEncoder.load(TOKENIZER_FILE, END_TOKEN_ID).start()
    edge_cases = [*" \t\n\x0b\x0c\r\x01\x1c\x85\xa0\u0301'sAΣİ7.", "<|endoftext|>"]
    fragments = st.lists(st.sampled_from(edge_cases) | st.text(max_size=3), max_size=30)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(fragments.map("".join), min_size=1, max_size=4))
    def assert_encodings_match(texts):
        for actual, reference in zip(
            encode_by_word(pa.array(texts)), encode_full_text(pa.array(texts))
        ):
            assert actual.tolist() == reference.tolist()

    assert_encodings_match()


def test_word_is_encoded_once_regardless_of_trailing_punctuation(encoder, monkeypatch):
    encode_by_word = encoder.start()
    encode_full_text = TokenEncoder.load(TOKENIZER_FILE, END_TOKEN_ID).start()
    texts = pa.array(
        ["x.", "quince, quince. quince", ". a.'s İ. b,,7 İz", "", "pear plum"]
    )[1:]
    reference = encode_full_text(texts)
    calls = []
    original_ids = token_encoder._ids
    monkeypatch.setattr(
        token_encoder,
        "_ids",
        lambda tokenizer, text: calls.append(text) or original_ids(tokenizer, text),
    )
    assert [part.tolist() for part in encode_by_word(texts)] == [
        part.tolist() for part in reference
    ]
    calls.clear()
    encode_by_word(pa.array(["medlar, medlar. medlar"]))
    assert calls == ["medlar"]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TokenEncoder.load(
            queries.tokenizer_path("byte_bpe_50k.json"), END_TOKEN_ID, by_word=True
        )


def test_documents_round_trip_with_offsets(spark, location, expected):
    store = TokenStore(spark, location)
    assert collect_sorted_rows(store.documents()) == expected
    assert store.total_tokens() == sum(row[2] for row in expected)


def test_pyarrow_reads_documents_in_id_order(location, expected):
    tables = map(orc.read_table, sorted(Path(location, "tokens").glob("*.orc")))
    actual = [
        (row["doc_id"], row["token_ids"])
        for table in tables
        for row in table.to_pylist()
    ]
    assert actual == [(doc_id, ids) for doc_id, _, _, ids in expected]


def test_orc_files_are_split_across_tasks_by_stripe(spark, location, expected):
    assert (
        min(
            orc.ORCFile(path).nstripes
            for path in Path(location, "tokens").glob("*.orc")
        )
        > 2
    )
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", 1 << 16):
        stored = TokenStore(spark, location).documents()
        partition_counts = collect_sorted_rows(
            stored.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert len(partition_counts) > 4 and sum(
        count for (count,) in partition_counts
    ) == len(expected)


def test_lookup_scans_single_row_group(spark, location, expected):
    result = TokenStore(spark, location).look_up([7_500 * ID_STEP])
    assert 0 < count_scanned_rows(result) <= 1_000
    assert collect_sorted_rows(result) == [expected[7_500]]


def test_bloom_filters_prune_scan_for_missing_in_range_id(spark, location):
    assert (
        count_scanned_rows(TokenStore(spark, location).look_up([7_500 * ID_STEP + 1]))
        == 0
    )


def test_read_range_slices_token_stream(spark, location, expected):
    store = TokenStore(spark, location)
    stream = [token for row in expected for token in row[3]]
    size = len(stream)
    for start, stop in [
        (0, 1),
        (95, 2_000),
        (size // 3, size - 9),
        (size - 3, size + 5),
        (8, 8),
    ]:
        slices = collect_sorted_rows(
            store.read_range(start, stop), "start", "n_tokens", "token_ids"
        )
        assert [token for *_, ids in slices for token in ids] == stream[start:stop]
        assert all(
            stream[offset : offset + count] == ids for offset, count, ids in slices
        )
    assert count_scanned_rows(store.read_range(size // 3, size // 3 + 100)) <= 2_000


def test_repeated_token_ids_are_run_length_encoded(spark, encoder, tmp_path):
    docs = documents(spark, [(1, "the " * 100_000)])
    layout = OrcLayout(compression="none")
    TokenStore.write(docs, encoder, str(tmp_path), 1, layout)
    assert (
        sum(path.stat().st_size for path in (tmp_path / "tokens").glob("*.orc"))
        < 10_000
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_and_empty_input_round_trip(spark, encoder, tmp_path, rows):
    store = TokenStore.write(documents(spark, rows), encoder, str(tmp_path))
    assert collect_sorted_rows(store.documents()) == encode_in_order(rows)
    assert collect_sorted_rows(
        store.read_range(0, store.total_tokens())
    ) == encode_in_order(rows)


def test_rejects_overwrite_and_incomplete_store(spark, encoder, location, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(documents(spark, []), encoder, location)
    (tmp_path / "tokens").mkdir()
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))


def test_stored_tokens_query_returns_token_id_checksums(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    assert collect_sorted_rows(queries.stored_tokens(spark, small_dir)) == [
        (doc_id, start, count, zlib.crc32(struct.pack(f"<{count}I", *ids)))
        for doc_id, start, count, ids in encode_in_order(
            collect_sorted_rows(table), end_id=1
        )
    ]
