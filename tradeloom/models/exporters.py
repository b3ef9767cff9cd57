"""Cluster countries by their export product mix."""

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.trades import product_chapter
from tradeloom.operators.edges import drop_nulls
from tradeloom.operators.lineage import checkpoint, save_with_metrics
from tradeloom.operators.windows import number_rows

_COMPARED_RUNS = 3
_MAX_RUNS = 20
_MAX_ITERATIONS = 200
_KMEANS_PARTITIONS = 2


def build_export_profiles(trades: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the `trade_count` and `profile` (share of trades per chapter) of each exporter in `countries`."""
    chapter_counts = checkpoint(
        drop_nulls(trades, "product_category")
        .groupBy(F.col("origin").alias("code"), product_chapter())
        .count()
        .join(countries, "code", "left_semi")
    )
    chapters = sorted(
        row["chapter"] for row in chapter_counts.select("chapter").distinct().collect()
    )
    exporters = chapter_counts.groupBy(F.col("code").alias("country")).agg(
        F.sum("count").alias("trade_count"),
        F.map_from_entries(F.collect_list(F.struct("chapter", "count"))).alias(
            "counts"
        ),
    )
    shares = F.transform(
        F.lit(chapters).cast("array<string>"),
        lambda chapter: F.zeroifnull(F.col("counts")[chapter]) / F.col("trade_count"),
    )
    return exporters.select("country", "trade_count", shares.alias("profile"))


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Replace `profile` with a 0-based k-means `cluster_no`. Clusters are non-empty; equal profiles share a cluster."""
    profiles = checkpoint(profiles)
    # K-means initialization depends on partitioning and row order, so fix both for reproducibility.
    profile_counts = profiles.groupBy("profile").count()
    partitioned = profile_counts.repartition(
        _KMEANS_PARTITIONS, "profile"
    ).sortWithinPartitions("profile")
    distinct_profiles, metrics = save_with_metrics(partitioned, profiles="count(*)")
    if metrics["profiles"] <= clusters:
        assignments = number_rows(distinct_profiles, ["profile"], "cluster_no", first=0)
    else:
        assignments = _run_kmeans(
            distinct_profiles.withColumn("features", array_to_vector("profile")),
            clusters,
            seed,
        )
    return profiles.join(
        assignments.selectExpr("profile", "int(cluster_no) AS cluster_no"), "profile"
    ).drop("profile")


def _run_kmeans(points: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign clusters using the lowest-cost model among the first `_COMPARED_RUNS` with no empty cluster."""
    estimator = KMeans(
        k=clusters,
        weightCol="count",
        predictionCol="cluster_no",
        tol=0.0,
        maxIter=_MAX_ITERATIONS,
    )
    models = (
        estimator.setSeed(seed + run).setInitSteps(2 + run).fit(points)
        for run in range(_MAX_RUNS)
    )
    valid_models = list(
        itertools.islice(
            (model for model in models if all(model.summary.clusterSizes)),
            _COMPARED_RUNS,
        )
    )
    if not valid_models:
        raise RuntimeError(
            f"{_MAX_RUNS} runs of k-means all left one of the {clusters} clusters empty."
        )
    return min(
        valid_models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(points)
