"""Cluster geohash cells into climate types by their monthly temperature profiles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from stayweave.workspace import materialize

_MONTHS = 12
# MLlib only provides the initial centres, so it does not need to converge.
_INIT_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class _AssignmentResult:
    """The cost, updated centres and convergence flag from one k-means iteration."""

    cost: float
    centres: np.ndarray
    settled: bool


def cluster_climates(daily_weather: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return `mean_c` and `cluster` for each cell with data for all twelve months.

    Runs k-means on the twelve monthly means and numbers the clusters from coldest to warmest.
    Two initializations are compared: MLlib's solution and quantile bands of mean temperature.
    The one with the lower cost is refined until assignments converge, so the result is never
    worse than the bands and has no empty clusters.
    """
    profiles = materialize(build_monthly_profiles(daily_weather))
    if profiles.isEmpty():
        return profiles.select("geohash", "mean_c", F.lit(0).alias("cluster"))
    initializations = (
        _fit_kmeans_centres(profiles, num_clusters),
        _compute_band_centres(profiles, num_clusters),
    )
    result = min(
        (_refine(profiles, init, num_clusters) for init in initializations),
        key=lambda r: r.cost,
    )
    # Each iteration lowers the cost, so a cycle can only be caused by rounding error.
    seen_centres = set()
    while not result.settled:
        if (centres_key := result.centres.tobytes()) in seen_centres:
            raise ArithmeticError(
                "the clusters go round in a circle instead of settling"
            )
        seen_centres.add(centres_key)
        result = _refine(profiles, result.centres, num_clusters)
    sorted_centres = result.centres[
        np.argsort(result.centres.mean(axis=1), kind="stable")
    ]
    return profiles.select(
        "geohash",
        snap_to_zero(F.col("mean_c")).alias("mean_c"),
        _nearest_centre(sorted_centres)["cluster"].alias("cluster"),
    )


def build_monthly_profiles(daily_weather: DataFrame) -> DataFrame:
    """Return the monthly means (`profile`) and their average (`mean_c`) for each cell.

    Cells without data for all twelve calendar months are dropped.
    """
    month_exprs = [
        f"avg(IF(month = {month}, avg_tmpr_c, NULL))" for month in range(1, _MONTHS + 1)
    ]
    return (
        daily_weather.withColumn("month", F.month("wthr_date"))
        .groupBy("geohash")
        .agg(
            F.expr(f"array({', '.join(month_exprs)})").alias("profile"),
            F.expr(f"({' + '.join(month_exprs)}) / {_MONTHS}").alias("mean_c"),
        )
        .where(F.col("mean_c").isNotNull())
    )


def _fit_kmeans_centres(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    model = KMeans(k=num_clusters, maxIter=_INIT_MAX_ITERATIONS, seed=0).fit(features)
    return np.array(model.clusterCenters())


def _compute_band_centres(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    quantiles = profiles.approxQuantile(
        "mean_c", [n / num_clusters for n in range(1, num_clusters)], 1e-4
    )
    band = sum((F.col("mean_c") > quantile).cast("int") for quantile in quantiles)
    bands = profiles.groupBy(band.alias("band")).agg(_mean_profile()).collect()
    return np.array([row.centre for row in sorted(bands)])


def _refine(
    profiles: DataFrame, centres: np.ndarray, num_clusters: int
) -> _AssignmentResult:
    """Run one iteration of Lloyd's algorithm.

    An empty cluster is reseeded with the profile farthest from its nearest centre.
    """
    cluster_stats = (
        profiles.withColumn("nearest", _nearest_centre(centres))
        .groupBy("nearest.cluster")
        .agg(
            _mean_profile(),
            F.sum("nearest.distance").alias("cost"),
            F.max(F.struct("nearest.distance", "profile")).alias("worst"),
        )
        .collect()
    )
    new_centres = [row.centre for row in sorted(cluster_stats)]
    farthest = max(row.worst for row in cluster_stats)
    if len(new_centres) < num_clusters and farthest.distance > ZERO_TOLERANCE:
        new_centres.append(farthest.profile)
    converged = len(new_centres) == len(centres) and np.allclose(
        new_centres, centres, 0, ZERO_TOLERANCE
    )
    return _AssignmentResult(
        sum(row.cost for row in cluster_stats), np.array(new_centres), converged
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its `cluster` index."""
    distances = (
        " + ".join(
            f"pow(profile[{month}] - {value!r}D, 2)"
            for month, value in enumerate(centre)
        )
        for centre in centres.tolist()
    )
    candidates = (
        f"struct({d} AS distance, {n} AS cluster)" for n, d in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _mean_profile() -> Column:
    means = ", ".join(f"avg(profile[{month}])" for month in range(_MONTHS))
    return F.expr(f"array({means})").alias("centre")
