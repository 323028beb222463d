"""Queries that run each operator with its production parameters on a full table in a data directory.

``sql/`` contains DuckDB reference implementations of some of them, written for clarity over scale.
"""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import infilling, mixing, neighbours, pieces, vector_codes
from pricelens.llm.corpus import is_held_out, read_documents, collapse_whitespace
from pricelens.llm.exact_dedup import deduplicate_files
from pricelens.llm.jaccard_join import near_duplicate_groups
from pricelens.llm.language_id import identify_languages, train_language_model
from pricelens.llm.licenses import scan_licenses
from pricelens.llm.lm_scoring import score_documents
from pricelens.llm.substring_dedup import remove_duplicate_spans
from pricelens.llm.token_counts import BytePairVocabulary, count_by_section
from pricelens.llm.token_encoder import TokenEncoder
from pricelens.llm.token_store import TokenStore, ids_checksum
from pricelens.llm.vectors import read_embeddings
from pricelens.sources.scratch import new_scratch_path
from pricelens.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_sql(name: str) -> str:
    return (resources.files("pricelens.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents."""
    return score_documents(read_documents(spark, data_dir), held_out=is_held_out(10))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's four best segmentations and check that the best one round-trips."""
    model = pieces.PieceModel.load(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return pieces.encode(read_documents(spark, data_dir), model)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    dedup_results = deduplicate_files(spark, table_path(data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    sampled_df = mixing.replicate(docs, mixing.compute_sampling_rates(docs))
    return sampled_df.select("document.*", *sampled_df.drop("document").columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each vector with an ID divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of 20 or more words and hash the remaining text."""
    deduplicated_df = remove_duplicate_spans(read_documents(spark, data_dir))
    digest = F.sha2(F.trim(collapse_whitespace("text")), 256)
    return deduplicated_df.withColumn("kept_sha256", digest).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and attribute them to its sentences."""
    vocabulary = BytePairVocabulary.load(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return count_by_section(read_documents(spark, data_dir), vocabulary)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of the documents and hash the output and the restored text."""
    examples = infilling.fill_in_middle(read_documents(spark, data_dir))
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all token IDs to ORC files and return each document's stored location and checksum."""
    path = tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    encoder = TokenEncoder.load(path, END_OF_DOCUMENT_ID, by_word=True)
    output_path = output or new_scratch_path(spark, "tokens")
    stored_docs = TokenStore.write(
        read_documents(spark, data_dir), encoder, output_path
    ).documents()
    return stored_docs.withColumn("ids_crc32", ids_checksum(F.col("token_ids"))).drop(
        "token_ids"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 codebook indices and aggregate the errors by label."""
    compression = vector_codes.compress(
        read_embeddings(spark, data_dir), carry=["label"]
    )
    return vector_codes.with_group_errors(compression.codes).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(compression.codebooks.sha256()).alias("codebooks_sha256"),
    )
