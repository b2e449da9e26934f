"""Cluster goods by their monthly demand profile over a year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, broadcast, col, lit

from shelfcast.operators.demand import sum_by_period
from shelfcast.periods import Months
from shelfcast.sources.workspace import materialize

_ATTEMPTS = 10


def demand_shapes(sales: DataFrame, year: Months) -> DataFrame:
    """Return ``goods_id, year_units, shape`` for goods with sales.

    ``shape`` holds each month's share of annual units.
    """
    periods = {f"month{index}": period for index, period in enumerate(year.periods)}
    unit_exprs = [f"greatest({month}, 0)" for month in periods]
    shares_sql = ", ".join(f"{expr} / year_units" for expr in unit_exprs)
    return (
        sum_by_period(sales, periods, "goods_id", "goods_num")
        .selectExpr("*", f"{' + '.join(unit_exprs)} AS year_units")
        .filter(col("year_units") > 0)
        .selectExpr("goods_id", "year_units", f"array({shares_sql}) AS shape")
    )


def _assign_clusters(shapes: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Assign ``cluster_id`` by k-means, or by distinct shape if at most ``n_clusters`` exist."""
    distinct_shapes = [
        row.shape for row in shapes.select("shape").distinct().take(n_clusters + 1)
    ]
    if len(distinct_shapes) <= n_clusters:
        shape_lookup = lit(sorted(distinct_shapes)).cast("array<array<double>>")
        position = array_position(shape_lookup, col("shape"))
        return shapes.withColumn("cluster_id", (position - 1).cast("int"))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=n_clusters, predictionCol="cluster_id", initSteps=4, maxIter=300, tol=2e-3
    )
    # Retry with a new seed if k-means produces an empty cluster or fails to converge.
    for attempt in range(_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if (
            all(model.summary.clusterSizes)
            and model.summary.numIter < kmeans.getMaxIter()
        ):
            return model.transform(features_df)
    raise RuntimeError(
        f"found no settled split into {n_clusters} groups in {_ATTEMPTS} attempts"
    )


def cluster_demand_shapes(
    sales: DataFrame, year: Months, n_clusters: int, seed: int
) -> DataFrame:
    """Return ``goods_id, year_units, cluster_id`` and the ``centre_distance`` to the centroid."""
    assigned = _assign_clusters(
        materialize(demand_shapes(sales, year), "shapes"), n_clusters, seed
    )
    means = (avg(col("shape")[month]) for month in range(year.count))
    centroids = assigned.groupBy("cluster_id").agg(array(*means).alias("centre"))
    squared_distance = " + ".join(
        f"pow(shape[{month}] - centre[{month}], 2)" for month in range(year.count)
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return assigned.join(broadcast(centroids), "cluster_id").selectExpr(
        "goods_id",
        "year_units",
        "cluster_id",
        f"sqrt({squared_distance}) AS centre_distance",
    )
