"""Cluster countries by the share of a tourist's budget spent in each of the four cost categories."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import CATEGORIES, COST_COLUMNS
from viatica.reports.daily_cost import COST, read_country_totals
from viatica.scratch import materialize

SHARE_COLUMNS = tuple(f"share_{category}" for category in CATEGORIES)


def cluster_rows(
    df: DataFrame,
    feature_columns: Sequence[str],
    k: int,
    seed: int = 0,
    max_passes: int = 300,
) -> DataFrame:
    """Add a zero-based k-means ``cluster`` label and each row's ``distance`` to its cluster centroid.

    Raises ArithmeticError if k-means does not converge in fewer than ``max_passes`` iterations.
    """
    points = materialize(df).withColumn(
        "features", array_to_vector(F.array(*feature_columns))
    )
    variance = points.selectExpr(
        " + ".join(f"var_pop({column})" for column in feature_columns)
    ).first()[0]
    if not variance:
        return points.selectExpr(*df.columns, "0 AS cluster", "0D AS distance")

    # Scale the convergence tolerance on centroid movement by the data's standard deviation.
    kmeans = KMeans(
        k=k,
        seed=seed,
        tol=0.002 * math.sqrt(variance),
        maxIter=max_passes,
        predictionCol="cluster",
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= max_passes:
        raise ArithmeticError(
            f"The clusters did not settle within {max_passes} passes."
        )
    clustered = model.transform(points)
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(column).alias(f"mean_{column}") for column in feature_columns)
    )
    squared_distance = " + ".join(
        f"pow({column} - mean_{column}, 2)" for column in feature_columns
    )
    # Safe to broadcast: there are at most k centroids.
    with_centroids = clustered.join(F.broadcast(centroids), "cluster")
    return with_centroids.selectExpr(
        *df.columns, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def cost_profile_clusters(spark: SparkSession, warehouse: str, k: int = 5) -> DataFrame:
    """Return each country's budget shares and cluster assignment."""
    totals = read_country_totals(
        spark,
        warehouse,
        " AND ".join(f"{column} > 0" for column in COST_COLUMNS),
        *(
            f"sum({column}) AS {category}"
            for category, column in zip(CATEGORIES, COST_COLUMNS)
        ),
        f"sum({COST}) AS total",
    )
    share_exprs = (
        F.expr(f"double(sum({category})) / double(sum(total)) AS {share_column}")
        for category, share_column in zip(CATEGORIES, SHARE_COLUMNS)
    )
    return cluster_rows(
        totals.filter("nombre_pais IS NOT NULL")
        .groupBy("nombre_pais")
        .agg(*share_exprs),
        SHARE_COLUMNS,
        k,
    )
