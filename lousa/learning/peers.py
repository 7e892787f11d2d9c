"""Cluster schools into peer groups by enrolment and facilities."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import ACTIVE_STATUS, FACILITY_COLUMNS
from lousa.operators.records import get_current_records
from lousa.session import checkpoint


def cluster_schools(
    schools: DataFrame, year: int, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Group a year's active schools into at most ``n_clusters`` clusters using k-means.

    The features are log10 enrolment and a binary indicator for each facility. Return each school's
    ``group_id``, ``group_size`` and Euclidean ``distance`` from its cluster centroid.
    """
    feature_exprs = [
        "log10(qt_mat_total)",
        *(f"IF({name} = 1, 1D, 0D)" for name in FACILITY_COLUMNS),
    ]
    features = checkpoint(
        get_current_records(schools, year)
        .filter(f"tp_situacao = {ACTIVE_STATUS} AND qt_mat_total > 0")
        .selectExpr("co_entidade", f"array({', '.join(feature_exprs)}) AS point")
    ).withColumn("features", array_to_vector("point"))
    if features.isEmpty():
        clustered = features.withColumn("group_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=12, tol=0.01, predictionCol="group_id"
        )
        clustered = kmeans.fit(features).transform(features)

    dimensions = range(len(feature_exprs))
    centroids = clustered.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.array(*(F.expr(f"avg(point[{dim}])") for dim in dimensions)).alias("mean"),
    )
    squared_distance = " + ".join(
        f"power(point[{dim}] - mean[{dim}], 2)" for dim in dimensions
    )
    # The centroids are safe to broadcast: there are at most n_clusters rows.
    return clustered.join(F.broadcast(centroids), "group_id").selectExpr(
        "co_entidade", "group_id", "group_size", f"sqrt({squared_distance}) AS distance"
    )
