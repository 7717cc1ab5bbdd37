"""Cluster airports by their seasonal traffic profile."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.totals import explode_route_endpoints
from skyledger.schema import AIRPORT, MONTH, PASSENGERS, TOTAL_PASSENGERS
from skyledger.workspace import checkpoint

CLUSTER = "cluster_no"

_NUM_CLUSTERS = 4

Centroids = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class SeasonalClusters:
    """Cluster assignments per airport, and each cluster's size (``airports``) and mean monthly ``share``."""

    airports: DataFrame
    profiles: DataFrame


def cluster_airports(stages: DataFrame, tolerance: float = 0.005) -> SeasonalClusters:
    """Group the airports that have passengers in all twelve months into four clusters using k-means.

    Clusters are initialised from the quarter of each airport's peak month, so the result is deterministic and
    no worse than that baseline. Iteration stops when the fraction of airports that would be reassigned is at
    most ``tolerance``. Each iteration reduces the sum of squared distances, which guarantees convergence.
    """
    airport_profiles = checkpoint(_build_monthly_profiles(stages))
    airports = airport_profiles.rows
    cluster = F.expr("CAST((peak_month - 1) DIV 3 AS int)")
    centroids, _ = _compute_centroids(airports, cluster, cluster)
    while airport_profiles.count:
        max_reassigned = (
            tolerance * airport_profiles.count if len(centroids) == _NUM_CLUSTERS else 0
        )
        nearest_cluster = _nearest(_reseed_empty_cluster(airports, centroids))[CLUSTER]
        centroids, num_reassigned = _compute_centroids(
            airports, nearest_cluster, previous=cluster
        )
        if num_reassigned <= max_reassigned:
            break
        cluster = nearest_cluster

    clustered = airports.withColumn(CLUSTER, cluster)
    cluster_profiles = (
        clustered.select(CLUSTER, F.posexplode("profile").alias("index", "share"))
        .groupBy(CLUSTER, (F.col("index") + 1).alias(MONTH))
        .agg(F.count("*").alias("airports"), F.avg("share").alias("share"))
    )
    return SeasonalClusters(clustered.drop("profile"), cluster_profiles)


def _build_monthly_profiles(stages: DataFrame) -> DataFrame:
    endpoints = explode_route_endpoints(
        stages.filter(F.col(MONTH).between(1, 12))
    ).filter(F.isnotnull(AIRPORT))
    monthly_sums = ", ".join(
        f"sum(IF({MONTH} = {month}, {PASSENGERS}, 0))" for month in range(1, 13)
    )
    return (
        endpoints.groupBy(AIRPORT)
        .agg(
            F.expr(f"array({monthly_sums}) AS months"),
            F.sum(PASSENGERS).alias(TOTAL_PASSENGERS),
        )
        .filter("array_min(months) > 0")
        .selectExpr(
            AIRPORT,
            TOTAL_PASSENGERS,
            "CAST(array_position(months, array_max(months)) AS int) AS peak_month",
            f"transform(months, passengers -> passengers / {TOTAL_PASSENGERS}) AS profile",
        )
    )


def _nearest(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its cluster ID."""

    def build_distance_sql(cluster_id: int) -> str:
        centroid = ", ".join(f"{share!r}D" for share in centroids[cluster_id])
        squared_diffs = (
            f"zip_with(profile, array({centroid}), (a, b) -> (a - b) * (a - b))"
        )
        return f"struct(aggregate({squared_diffs}, 0D, (a, b) -> a + b) AS distance, {cluster_id} AS {CLUSTER})"

    return F.expr(
        f"array_min(array({', '.join(map(build_distance_sql, sorted(centroids)))}))"
    )


def _compute_centroids(
    airports: DataFrame, cluster: Column, previous: Column
) -> tuple[Centroids, int]:
    """Return each cluster's mean profile and the number of airports reassigned from their ``previous`` cluster."""
    means = ", ".join(f"avg(profile[{index}])" for index in range(12))
    clusters = (
        airports.select(cluster.alias(CLUSTER), previous.alias("previous"), "profile")
        .groupBy(CLUSTER)
        .agg(
            F.expr(f"array({means}) AS centre"),
            F.expr(f"count_if({CLUSTER} != previous) AS moved"),
        )
        .collect()
    )
    return {row[CLUSTER]: row.centre for row in clusters}, sum(
        row.moved for row in clusters
    )


def _reseed_empty_cluster(airports: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster with the airport that is farthest from its nearest centroid."""
    empty_clusters = set(range(_NUM_CLUSTERS)) - set(centroids)
    if not empty_clusters:
        return centroids
    distances = airports.select(
        _nearest(centroids)["distance"].alias("distance"), "profile"
    )
    farthest = distances.orderBy(F.desc("distance"), "profile").first()
    return (
        {**centroids, min(empty_clusters): farthest.profile}
        if farthest.distance > 1e-18
        else centroids
    )
