"""Cluster products by pricing behaviour using k-means.

Standard random initialisation depends on how rows are partitioned. Instead, products are binned
into a coarse grid whose cells give good initial centroids, which are then refined on all products.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import float_discount
from pricelens.sources.scratch import materialize

# Grid cells per standard deviation, and how many deviations the grid spans on each side.
_GRID_STEPS = 5
_GRID_RADIUS = 5
_RESTARTS = 10
_MAX_ITERATIONS = 50
# Convergence threshold: stop when no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.005


def pricing_segments(
    history: DataFrame, n_segments: int = 5, max_passes: int = _MAX_ITERATIONS
) -> DataFrame:
    """Return each product's row count, share of rows on sale, mean discount and ``segment``.

    Warns if the centroids have not converged after ``max_passes`` passes over the products.
    """
    is_valid_sale = (F.col("sale_price") > 0) & (F.col("sale_price") < F.col("price"))
    # Cast to decimal so that the sum does not depend on row order.
    discount = F.when(is_valid_sale, float_discount()).cast("decimal(15,12)")
    profiles = materialize(
        history.drop("observed_at")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count("*").alias("history_rows"),
            (F.count("sale_price") / F.count("*")).alias("sale_share"),
            F.coalesce(F.avg(discount).cast("double"), F.lit(0.0)).alias(
                "mean_discount"
            ),
        )
    )
    features = _standardize_features(
        profiles, F.log("history_rows"), F.col("sale_share"), F.col("mean_discount")
    )
    clamped = (
        F.least(F.greatest(col, F.lit(-_GRID_RADIUS)), F.lit(_GRID_RADIUS))
        for col in features
    )
    cell = F.array(*(F.round(col * _GRID_STEPS) for col in clamped))
    cell_sizes, cell_means = _compute_group_means(profiles, features, cell)
    if not len(cell_sizes):
        return profiles.withColumn("segment", F.lit(0))

    centroids = _initialize_centroids(cell_means, cell_sizes, n_segments)
    for _ in range(max_passes):
        previous, (_, centroids) = centroids, _compute_group_means(
            profiles, features, _nearest_centroid(features, centroids)
        )
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() <= _TOLERANCE
        ):
            break
    else:
        message = (
            f"The segments have not settled after {max_passes} passes; raise max_passes"
        )
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return profiles.withColumn("segment", _nearest_centroid(features, centroids))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each segment's product count and feature means."""
    means = (
        F.avg(name).alias(name)
        for name in ("history_rows", "sale_share", "mean_discount")
    )
    return segmented.groupBy("segment").agg(F.count("*").alias("products"), *means)


def _standardize_features(df: DataFrame, *features: Column) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _compute_group_means(
    df: DataFrame, features: list[Column], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's size and mean vector, sorted by key. The group count must be bounded."""
    means = F.array(*map(F.avg, features))
    groups = sorted(
        df.groupBy(group_key.alias("group")).agg(F.count("*"), means).collect()
    )
    return np.array([row[1] for row in groups]), np.array(
        [row[2] for row in groups]
    ).round(9)


def _nearest_centroid(features: list[Column], centroids: np.ndarray) -> Column:
    # Omit the point's squared norm, which is the same in the squared distance to every centroid.
    distances = F.array(
        *(
            sum(
                feature * (-2 * coord)
                for feature, coord in zip(features, centroid.tolist())
            )
            + float(centroid @ centroid)
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialize_centroids(
    cells: np.ndarray, sizes: np.ndarray, n_segments: int
) -> np.ndarray:
    """Return the centroids from the best of several seeded k-means++ runs on the grid cells.

    Centroids are sorted by the first feature (history row count), least active first.
    """
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, weights = cells[:0], sizes
        while len(centroids) < n_segments and weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(cells, p=weights / weights.sum())]
            )
            weights = sizes * squared_distances(centroids).min(axis=1)
        labels = None
        for _ in range(_MAX_ITERATIONS):
            previous = labels
            labels = squared_distances(centroids).argmin(axis=1)
            if np.array_equal(previous, labels):
                break
            for label in np.unique(labels):
                centroids[label] = np.average(
                    cells[labels == label], 0, sizes[labels == label]
                )
        return centroids

    runs = (run_kmeans() for _ in range(_RESTARTS))
    best = min(
        runs, key=lambda centroids: sizes @ squared_distances(centroids).min(axis=1)
    )
    return best[best[:, 0].argsort()]
