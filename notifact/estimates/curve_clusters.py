"""Cluster municipalities by the shape of their monthly curves, normalized for size."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from notifact.model import CALENDAR
from notifact.session import materialize
from notifact.surveillance.curves import period_totals
from notifact.warehouse.star import Star, is_dated

_SEEDS = range(1, 21)
_MAX_ITERATIONS = 1000
_CURVES_PER_TASK = 20_000


def cluster_curves(
    star: Star, num_clusters: int = 5, min_facts: int = 100
) -> DataFrame:
    """Return (municipality, facts, cluster_id, distance) for municipalities with at least `min_facts` facts.

    A curve holds the fraction of a municipality's facts in each month. K-means runs to convergence, so each
    centroid is the mean of its cluster and each curve belongs to its nearest centroid. No cluster is empty.
    """
    curves = materialize(_build_monthly_curves(star, min_facts))
    centroids = from_json(
        lit(json.dumps(_fit_centroids(curves, num_clusters))), "array<array<double>>"
    )
    nearest = array_min(
        transform(
            centroids,
            lambda centroid, index: struct(
                _euclidean_distance(col("curve"), centroid).alias("distance"),
                index.alias("cluster_id"),
            ),
        )
    )
    return curves.withColumn("nearest", nearest).select(
        "municipality", "facts", "nearest.cluster_id", "nearest.distance"
    )


def _build_monthly_curves(star: Star, min_facts: int) -> DataFrame:
    """Build a normalized curve per municipality, with one element per month in the calendar dimension."""
    all_months = (
        star.members(CALENDAR)
        .filter(is_dated())
        .agg(array_sort(collect_set("year_month")))
        .scalar()
    )
    fractions = transform(
        "axis", lambda month: coalesce(col("months")[month], lit(0)) / col("facts")
    )
    return (
        period_totals(star, "year_month", "facts")
        .groupBy("municipality")
        .agg(
            F.sum("facts").alias("facts"),
            map_from_entries(collect_list(struct("year_month", "facts"))).alias(
                "months"
            ),
        )
        .filter(col("facts") >= min_facts)
        .withColumn("axis", all_months)
        .select("municipality", "facts", fractions.alias("curve"))
    )


def _fit_centroids(curves: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_curves = curves.groupBy("curve").count()
    distinct_count = distinct_curves.count()
    if distinct_count <= num_clusters:
        return sorted(row.curve for row in distinct_curves.collect())
    # K-means samples its initial centroids per partition, so partition and sort deterministically for reproducibility.
    points = materialize(
        distinct_curves.repartition(
            1 + distinct_count // _CURVES_PER_TASK, xxhash64("curve")
        )
        .sortWithinPartitions("curve")
        .select(array_to_vector(col("curve")).alias("features"), "count")
    )
    for seed in _SEEDS:
        # The default k-means|| init spreads centroids out but may find too few; random init always yields enough.
        init_mode = "k-means||" if seed == _SEEDS[0] else "random"
        estimator = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed,
            initMode=init_mode,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        )
        model = estimator.fit(points)
        if all(model.summary.clusterSizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"K-means left one of {num_clusters} clusters empty from each of {len(_SEEDS)} starts."
    )


def _euclidean_distance(curve: Column, centroid: Column) -> Column:
    squared_diffs = zip_with(curve, centroid, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
