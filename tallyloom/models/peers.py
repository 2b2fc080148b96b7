"""Cluster companies by category mix, so that each can be compared with its peers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total
from tallyloom.functions.names import is_named_company
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_sequential_ids
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.catalog import overwrite
from tallyloom.sinks.scratch import stage

_SEED = 7
_MAX_ITERATIONS = 50
# Shares lie between 0 and 1, so a centroid that moves by less than this rarely changes a cluster assignment.
_CONVERGENCE_TOLERANCE = 1e-3


def cluster_companies(
    posted: DataFrame,
    centroids_table: str,
    n_clusters: int = 6,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Return each company's gross amount, k-means cluster and distance from the cluster centroid.

    A company's profile is each category's share of its gross amount. The centroids are written to
    `centroids_table` as cluster_id, gl_category and mean_share.
    """
    amounts = stage(
        posted.filter(is_named_company(consolidated) & F.isnotnull("gl_category"))
        .groupBy("company_name", "gl_category")
        .agg(total(F.abs(cents())).alias("amount"))
        .filter("amount > 0")
    )
    category_index = with_sequential_ids(
        amounts.select("gl_category").distinct(), ["gl_category"], "axis"
    )
    assignments = _assign_clusters(
        _build_company_profiles(amounts, category_index), n_clusters
    )
    centroids = stage(
        assignments.groupBy("cluster_id").agg(
            vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
        )
    )

    shares = centroids.selectExpr(
        "cluster_id", "posexplode(mean) AS (place, mean_share)"
    )
    category_shares = lookup(
        shares.withColumn("axis", F.expr("bigint(place + 1)")), category_index, ["axis"]
    )
    overwrite(
        category_shares.select("cluster_id", "gl_category", "mean_share"),
        centroids_table,
    )

    squared_diffs = (
        "zip_with(profile, mean, (own, usual) -> (own - usual) * (own - usual))"
    )
    return lookup(assignments, centroids, ["cluster_id"]).selectExpr(
        "company_name",
        "gross",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )


def _build_company_profiles(amounts: DataFrame, category_index: DataFrame) -> DataFrame:
    # Divide whole cents so that equal proportions produce identical doubles and get the same cluster.
    share = "double(coalesce(amounts[axis], 0) * 100) / double(gross * 100)"
    return stage(
        lookup(amounts, category_index, ["gl_category"])
        .groupBy("company_name")
        .agg(
            total("amount").alias("gross"),
            F.expr("map_from_entries(collect_list(struct(axis, amount))) AS amounts"),
        )
        .selectExpr(
            "company_name",
            "gross",
            f"transform(sequence(1L, {category_index.count()}L), axis -> {share}) AS profile",
        )
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    features = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        return features.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        k=n_clusters,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="cluster_id",
    )
    return kmeans.fit(features).transform(features)
