"""Shared conventions and helpers for embedding operators.

A vector is a row with an integer ``vec_id`` and an array ``embedding``. Shorter vectors are treated
as zero-padded.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.batches import pack_binary, concat_ranges, row_indices, unpack_binary
from pricelens.llm.corpus import deduplicate_by_id
from pricelens.sources.tables import table_path


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def select_finite_vectors(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_columns`` from valid rows.

    A valid row has a non-null ID and only finite components. Rows are deduplicated by ID, keeping
    one with the greatest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding", *extra_columns)
    df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return deduplicate_by_id(df, "vec_id", "embedding")


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncating or zero-padding to ``dimensions``."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    if np.all(sizes == dimensions):
        return values.astype(np.float64).reshape(len(sizes), dimensions)
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[row_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix[:, :dimensions]


def pack_rows(values: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of an array with two or more axes into one binary value."""
    return pack_binary(
        values.ravel(), np.arange(len(values) + 1) * math.prod(values.shape[1:])
    )


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype: type, *shape: int
) -> np.ndarray:
    return unpack_binary(packed, dtype)[0].reshape(len(packed), *shape)


def split_batches(
    max_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero vectors are unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
