"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score count digest locator block words label rate row group_rows _salt _metadata spans "
    "document n_words n_tokens pos col identity kept component_id licenses size a.b "
    "form cuts output shard first stop code error bounds carried list_id draw"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER_CASE) if lower_case else text
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 5
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus clashing columns."""
    columns = ("doc_id", "text", "lang", "source")
    schema = pa.schema({name: pa.string() for name in columns} | {"doc_id": pa.int64()})
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return add_clashing_columns(
        spark.createDataFrame(table).repartition(num_partitions, "doc_id", "text")
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 5
) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding[, topic])`` rows, plus clashing columns."""
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float32()),
            "topic": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_clashing_columns(
        spark.createDataFrame(table).repartition(num_partitions, "vec_id")
    )


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering text and ID edge cases.

    Includes null, empty, blank, non-ASCII and very long texts, a duplicate row, and duplicate,
    null and negative IDs.
    """
    long_text = " ".join(random_words(random.Random(1), 30_000))
    non_ascii_text = "Ünï ÇÖDE\u00a0x 日本語 🙂\x0b\x0cend\x1f\x00 "
    texts = [None, "", " \t\r\n", "one", non_ascii_text, long_text]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 10, "a row that comes twice")
    duplicate_id_rows = [
        (first_id + 11, "the lesser text"),
        (first_id + 11, "the more recent text"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, "a text without an ID"),
        (-5, "negative ID"),
    ]


def deduplicate_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Keep the text that sorts last per non-null ID, as ID-keyed operators do, ordered by ID."""
    id_text_pairs = (
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted(id_text_pairs))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
