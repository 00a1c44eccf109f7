"""Cluster tickers into investment styles using k-means on their factor loadings.

MLlib's k-means uses a random initialization that depends on input partitioning. This implementation initializes
from equal-sized market beta buckets, so the result is deterministic and never worse than that initial split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.numbering import add_row_numbers
from tickloom.plans.models.factor_models import BETAS
from tickloom.scratch import checkpoint

Centres = list[tuple[float, ...]]


def cluster_by_style(
    loadings: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Assign each ticker with non-null betas a ``cluster_no`` and its ``distance`` from that cluster's centroid.

    Produces ``num_clusters`` non-empty clusters, or one per distinct point if there are fewer. Iteration stops
    once the fraction of tickers that would be reassigned is at most ``tolerance``. Each iteration is a single
    aggregation that returns one row per cluster.
    """
    points = checkpoint(loadings.select("ticker", *BETAS).dropna())
    point_count, distinct_count = points.agg(
        F.count("*"), F.count_distinct(*BETAS)
    ).first()
    if point_count == 0:
        return points.withColumns({"cluster_no": F.lit(1), "distance": F.lit(0.0)})
    if distinct_count <= num_clusters:
        centroids = sorted(points.select(*BETAS).distinct().collect())
    else:
        ranked = add_row_numbers(points, ["beta_mkt", "ticker"], "place")
        centroids, _ = _update_centres(
            ranked, F.floor((F.col("place") - 1) * num_clusters / point_count)
        )

    # Invariant: when an assignment is set, the centroids are the means of its clusters. Every iteration that
    # reassigns a ticker lowers the sum of squared distances, so no assignment repeats and the loop terminates.
    assignment = None
    while True:
        new_assignment = _nearest_centre(centroids)
        new_centroids, reassigned_count = _update_centres(
            points, new_assignment, assignment
        )
        if assignment is not None and reassigned_count <= tolerance * point_count:
            distance = _centre_distances(centroids)[F.col("cluster_no") - 1]
            return points.withColumn("cluster_no", assignment).withColumn(
                "distance", distance
            )
        if len(new_centroids) == len(centroids):
            assignment = new_assignment
            centroids = new_centroids
        else:
            assignment = None
            centroids = _reseed_empty_clusters(points, new_centroids, len(centroids))


def _centre_distances(centroids: Centres) -> Column:
    sum_exprs = [
        " + ".join(
            f"pow({beta} - {value!r}D, 2)" for beta, value in zip(BETAS, centroid)
        )
        for centroid in centroids
    ]
    return F.array(*[F.expr(f"sqrt({sum_expr})") for sum_expr in sum_exprs])


def _nearest_centre(centroids: Centres) -> Column:
    """Return the 1-based index of the centroid nearest to a ticker's loadings."""
    distances = _centre_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _update_centres(
    points: DataFrame, assignment: Column, previous: Column | None = None
) -> tuple[Centres, int]:
    """Return the centroids of non-empty clusters, and how many points moved since the ``previous`` assignment."""
    is_reassigned = F.lit(False) if previous is None else F.col("cluster") != previous
    stats = (
        points.withColumn("cluster", assignment)
        .groupBy("cluster")
        .agg(F.count_if(is_reassigned), *map(F.avg, BETAS))
    )
    rows = sorted(stats.collect())
    return [row[2:] for row in rows], sum(row[1] for row in rows)


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centres, num_clusters: int
) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest remaining centroid."""
    while len(centroids) < num_clusters:
        farthest = (
            points.orderBy(F.array_min(_centre_distances(centroids)).desc(), "ticker")
            .select(*BETAS)
            .first()
        )
        centroids = [*centroids, farthest]
    return centroids
