"""Customer segmentation using k-means clustering instead of fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, greatest, lit, log1p, stddev_pop

from tallymill.analytics.customers import customer_activity
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.workspace import materialize

_MEASURES = ("order_count", "spend", "recency_days")
_POINTS_PER_TASK = 500_000
_MIN_TASKS = 4


def cluster_customers(
    transactions: DataFrame, num_clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a ``cluster_id`` based on order count, spend and recency.

    Features are log-transformed and standardized so that a few very large customers do not
    dominate the clusters. Clusters are numbered from 0 in ascending order of spend. There are
    fewer than ``num_clusters`` only if there are fewer distinct feature vectors than that.
    """
    customers = materialize(customer_activity(transactions), "customers")
    points = customers.withColumn("point", _standardize_features(customers))
    centroids = sorted(_centres(points, num_clusters, seed), key=lambda c: (c[1], *c))

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{i}] - {coord!r}D, 2)" for i, coord in enumerate(centroid)
        )

    distances = expr(
        f"cast(array({', '.join(map(squared_distance_sql, centroids))}) AS array<double>)"
    )
    return points.withColumn("distances", distances).selectExpr(
        "customer_name",
        *_MEASURES,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
    )


def _standardize_features(customers: DataFrame) -> Column:
    """Return an array of the three log features as z-scores, using 0 for a constant feature."""
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _MEASURES
    ]
    # Round for reproducibility: floating-point summation order varies between runs.
    stats = customers.agg(
        *(array(F.round(avg(col), 9), F.round(stddev_pop(col), 9)) for col in log_cols)
    ).first()
    return array(
        *(
            (col - mean) / stddev if stddev else lit(0.0)
            for col, (mean, stddev) in zip(log_cols, stats)
        )
    )


def _centres(points: DataFrame, num_clusters: int, seed: int) -> list[list[float]]:
    # K-means initialization depends on partitioning and row order, so make both deterministic.
    num_partitions = max(_MIN_TASKS, points.count() // _POINTS_PER_TASK)
    weighted_points = (
        points.groupBy("point")
        .count()
        .repartition(num_partitions, "point")
        .sortWithinPartitions("point")
    )
    if len(first_rows := weighted_points.take(num_clusters + 1)) <= num_clusters:
        return [row.point for row in first_rows]
    kmeans = KMeans(k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=1e-2)
    model = kmeans.fit(weighted_points.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]
