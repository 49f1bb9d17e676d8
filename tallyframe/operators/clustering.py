"""K-means refinement of a caller-supplied initial cluster assignment.

`pyspark.ml.clustering.KMeans` uses random initialization, so its result depends on the input
partitioning and may be worse than a simple heuristic. Running Lloyd's algorithm from a given
assignment avoids both problems. Each iteration is one aggregation that returns a row per cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, count, expr, lit

from tallyframe.functions.columns import quoted

Point = tuple[float, ...]

# Squared distances up to this value are treated as rounding error in the centroid.
_SQUARED_DISTANCE_EPSILON = 1e-20


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.005,
) -> Column:
    """Return an expression that assigns each row of `points_df` to one of `k` clusters.

    `features` must be finite and on comparable scales, and `initial_assignment` must produce at
    most `k` integer labels. Iteration stops when the fraction of rows that would change cluster is
    at most `tolerance`. Clusters are numbered from 0 by ascending mean of the first feature; all
    `k` are used if there are at least `k` distinct points.

    Every iteration reduces the sum of squared distances, so no iteration limit is needed.
    `points_df` is scanned once per iteration and should be cached.
    """
    assignment = initial_assignment
    means, _ = _cluster_means(points_df, features, assignment, assignment)
    if not means:
        return lit(None).cast("int")
    if not all(
        coord is not None and math.isfinite(coord)
        for mean in means.values()
        for coord in mean
    ):
        raise ValueError(f"the features {list(features)} must be finite numbers")
    while True:
        centroids = _reseed_empty_clusters(points_df, features, list(means.values()), k)
        labels = [*means, *(label for label in range(k) if label not in means)]
        next_assignment = _nearest_centroid(features, dict(zip(labels, centroids)))[
            "label"
        ]
        next_means, reassigned_fraction = _cluster_means(
            points_df, features, next_assignment, assignment
        )
        if reassigned_fraction <= tolerance and len(centroids) == len(means):
            break
        assignment, means = next_assignment, next_means
    sorted_labels = lit(sorted(means, key=means.get))
    return (array_position(sorted_labels, assignment) - 1).cast("int")


def _cluster_means(
    points_df: DataFrame,
    features: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> tuple[dict[int, Point], float]:
    """Return the centroid of each non-empty cluster and the fraction of rows reassigned."""
    labelled_df = points_df.select(
        assignment.alias("_label"), prev_assignment.alias("_previous"), "*"
    )
    rows = (
        labelled_df.groupBy("_label")
        .agg(
            count("*"),
            expr("count_if(_label != _previous)"),
            *(avg(quoted(feature)) for feature in features),
        )
        .collect()
    )
    means = {label: tuple(mean) for label, _, _, *mean in sorted(rows)}
    total_rows = sum(size for _, size, *_ in rows)
    return means, sum(reassigned for _, _, reassigned, *_ in rows) / max(total_rows, 1)


def _reseed_empty_clusters(
    points_df: DataFrame, features: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while len(centroids) < k:
        distance = _nearest_centroid(features, dict(enumerate(centroids)))["distance"]
        candidates_df = points_df.select(*map(quoted, features)).filter(
            distance > _SQUARED_DISTANCE_EPSILON
        )
        farthest = candidates_df.orderBy(
            distance.desc(), *map(quoted, features)
        ).first()
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest)]
    return centroids


def _nearest_centroid(features: Sequence[str], centroids: dict[int, Point]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `label`."""
    candidates = []
    for label, centroid in centroids.items():
        diffs = [
            f"({quoted(feature)} - double('{coord!r}'))"
            for feature, coord in zip(features, centroid)
        ]
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(f"named_struct('distance', {distance}, 'label', {label})")
    return expr(
        f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]
    )
