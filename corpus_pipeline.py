"""Build a shuffled, tokenized training mix from raw documents.

Each stage takes a Spark session, the previous stage's output, and the table directory. All stages
except the last preserve their input columns, regardless of name. Null text is treated as empty,
long text is never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import pieces
from pricelens.llm.corpus import read_documents
from pricelens.llm.exact_dedup import drop_exact_duplicates
from pricelens.llm.jaccard_join import drop_near_duplicates
from pricelens.llm.language_id import drop_unidentified, train_language_model
from pricelens.llm.mixing import mix_sources
from pricelens.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from pricelens.llm.steps import save
from pricelens.session import build_session
from pricelens.sources.scratch import drop_materialized, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no majority language.

    Documents with no letters are also dropped; if no row is labeled, only those are dropped. Rows
    with a null label or a null or duplicate ID are classified as usual. Training texts are
    deduplicated, and any part of a long text may be used for training.
    """
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest ID.

    For duplicate IDs, only one row with the maximum text value is considered. Rows with a null ID
    are kept.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (0.8 Jaccard on five-word shingles).

    For duplicate IDs, only one row with the maximum text value is considered. Rows with a null ID
    or no words are kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes.

    A document may be sampled zero or more times. Null is treated as a separate source. Rows with
    the same ID are sampled identically and sorted by their columns in ascending order. Rows with
    a null ID use their text as the sampling key.
    """
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, even duplicates and null IDs, with the model in ``TOKENIZER_DIR``."""
    return pieces.encode(docs, pieces.PieceModel.load(tokenizer_path(PIECE_MODEL_FILE)))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
