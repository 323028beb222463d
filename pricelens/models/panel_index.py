"""Compute a weekly list-price index from a regression with product and week fixed effects.

Product effects are removed on the executors by demeaning within each product. This leaves one
equation per week regardless of the number of products, and that system is solved exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import week_start

_SUM_COLUMNS = ("overlap", "excess", "observations")


def panel_price_index(history: DataFrame) -> DataFrame:
    """Return each week's observation count and price index, with the first week as base 100.

    The index is null for weeks not connected to the first by a chain of shared products.
    """
    equations = _build_week_equations(history).toArrow()
    weeks, row_idx = np.unique(equations["week"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(weeks, equations["other_week"].to_numpy())
    overlap = np.zeros((len(weeks), len(weeks)))
    overlap[row_idx, col_idx] = equations["overlap"].to_numpy()
    demeaned_sums, observations = (
        np.bincount(row_idx, equations[name].to_numpy()) for name in _SUM_COLUMNS[1:]
    )

    index = pa.table(
        {
            "week_start": pa.array(weeks, pa.int32()).cast(pa.date32()),
            "observations": pa.array(observations.astype("int64")),
            "price_index": pa.array(
                100 * np.exp(_solve_week_effects(overlap, demeaned_sums)),
                from_pandas=True,
            ),
        }
    )
    return history.sparkSession.createDataFrame(index)


def _build_week_equations(history: DataFrame) -> DataFrame:
    """Build the normal equations, with the shared-product ``overlap`` of each pair of weeks.

    Diagonal entries also hold the week's number of ``observations`` and the sum of their log prices
    after subtracting each product's mean (``excess``).
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product_idx = batch["weeks"].value_parent_indices().to_numpy()
            week, n_rows, log_sum = (
                field.to_numpy() for field in batch["weeks"].flatten().flatten()
            )
            weeks, week_idx = np.unique(week, return_inverse=True)
            counts = np.zeros((batch.num_rows, len(weeks)))
            counts[product_idx, week_idx] = n_rows
            product_totals = counts.sum(axis=1)
            overlap = (counts / product_totals[:, None]).T @ counts
            product_means = np.bincount(product_idx, log_sum) / product_totals
            demeaned_sums = np.bincount(
                week_idx, log_sum - n_rows * product_means[product_idx]
            )
            row_idx, col_idx = overlap.nonzero()
            yield pa.record_batch(
                {
                    "week": weeks[row_idx],
                    "other_week": weeks[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "excess": demeaned_sums[row_idx] * (row_idx == col_idx),
                    "observations": counts.sum(axis=0)[row_idx] * (row_idx == col_idx),
                }
            )

    return (
        history.filter(F.col("price") > 0)
        .select(
            "product_id",
            F.unix_date(week_start()).alias("week"),
            "run_id",
            "seq",
            "price",
        )
        .distinct()
        .groupBy("product_id", "week")
        .agg(F.count("*").alias("rows"), F.sum(F.log("price")).alias("log_sum"))
        .groupBy("product_id")
        # The collected list is bounded: at most one element per calendar week.
        .agg(F.collect_list(F.struct("week", "rows", "log_sum")).alias("weeks"))
        .select("weeks")
        .mapInArrow(
            compute_partial_sums,
            "week int, other_week int, overlap double, excess double, observations double",
        )
        .groupBy("week", "other_week")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def _solve_week_effects(overlap: np.ndarray, demeaned_sums: np.ndarray) -> np.ndarray:
    """Solve for week effects with the first fixed at 0. Weeks not connected to it get NaN."""
    is_connected = np.arange(len(demeaned_sums)) == 0
    while (reachable := overlap[is_connected].any(axis=0)).sum() > is_connected.sum():
        is_connected = reachable
    effects = np.where(is_connected, 0.0, np.nan)
    free_idx = np.flatnonzero(is_connected)[1:]
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], demeaned_sums[free_idx]
    )
    return effects
