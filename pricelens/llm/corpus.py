"""Shared document conventions and helpers for all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. A word
is a sequence of characters other than ASCII whitespace.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName
from pricelens.llm.steps import MAX_BROADCAST_KEYS, save
from pricelens.operators.skew import use_all_cores
from pricelens.sources.tables import table_path

# Matches any ASCII whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``folds`` equal hash splits."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, partitioned for CPU-intensive work."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )
    return use_all_cores(texts, "doc_id")


def select_unique_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like ``select_texts``, but with one row per non-null ID, for operators keyed by ID."""
    return deduplicate_by_id(
        select_texts(docs, *extra_cols).filter(F.col("doc_id").isNotNull())
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Keep one row per ``key``, choosing the maximum ``content``. Null-key rows are all kept.

    Duplicates are detected by reading only the key column. Only rows with duplicate keys are
    shuffled, unless there are too many such keys to broadcast.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        keyed_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    n_duplicate_keys = duplicate_keys.count()
    if not n_duplicate_keys:
        return df
    candidates = keyed_df
    passthrough = df.filter(F.col(key).isNull())
    if n_duplicate_keys <= MAX_BROADCAST_KEYS:
        broadcast_keys = F.broadcast(save(duplicate_keys))
        join_condition = df[key] == broadcast_keys[key]
        candidates, passthrough = (
            df.join(broadcast_keys, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
    row = F.struct("*")
    deduplicated = candidates.groupBy(key).agg(
        F.max_by(row, F.struct(content, F.to_json(row)))
    )
    return passthrough.union(deduplicated.toDF("id", "row").select("row.*"))
