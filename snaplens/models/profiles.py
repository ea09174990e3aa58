"""Cluster systems by size, speed and power."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.numbers import parse_positive_number
from snaplens.models.common import ModelResult, features
from snaplens.panel import Panel
from snaplens.sources.scratch import as_table, materialize

PROFILE_COLUMNS = ("total_cores", "rmax", "power_kw")

_SCALED_COLUMNS = tuple(f"{column}_axis" for column in PROFILE_COLUMNS)
_SEED = 7


def cluster_profiles(panel: Panel, num_clusters: int = 8) -> ModelResult:
    """Cluster the systems of all editions using k-means on the standardised logarithms of their `PROFILE_COLUMNS`.

    The report gives each cluster's size and centroid, as geometric means in the columns' original units.
    """
    log_panel = panel.with_columns(
        **{column: F.log(parse_positive_number(column)) for column in PROFILE_COLUMNS}
    )
    systems = as_table(
        log_panel.systems(*PROFILE_COLUMNS).rows.dropna(subset=PROFILE_COLUMNS)
    )
    scaled_df = _standardise_features(systems)

    # A system's metrics rarely change between editions, so there are far fewer distinct feature vectors than rows.
    weighted_df = materialize(
        scaled_df.groupBy(*_SCALED_COLUMNS)
        .count()
        .select(features(_SCALED_COLUMNS), "count")
    )
    centroids = [[0.0] * len(_SCALED_COLUMNS)]
    if len(weighted_df.take(2)) == 2:
        centroids = (
            KMeans(k=num_clusters, seed=_SEED, weightCol="count", maxIter=30, tol=0.02)
            .fit(weighted_df)
            .clusterCenters()
        )

    clustered_df = scaled_df.withColumn("cluster_id", _nearest_cluster(centroids))
    report = clustered_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS server_count"),
        *[F.expr(f"exp(avg({column})) AS {column}") for column in PROFILE_COLUMNS],
    )
    return ModelResult(
        panel.by_edition(clustered_df, "server_key", "cluster_id").drop("list_edition"),
        report,
    )


def _standardise_features(systems: DataFrame) -> DataFrame:
    """Add the `_SCALED_COLUMNS`: each feature scaled to mean 0 and variance 1, or set to 0 if it is constant."""
    stats = systems.selectExpr(
        *[f"(avg({column}), stddev_pop({column}))" for column in PROFILE_COLUMNS]
    ).first()
    scaled_columns = {
        scaled_name: (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        for scaled_name, column, (mean, stddev) in zip(
            _SCALED_COLUMNS, PROFILE_COLUMNS, stats, strict=True
        )
    }
    return systems.withColumns(scaled_columns)


def _nearest_cluster(centroids: Sequence[Sequence[float]]) -> Column:
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squared_diffs = [
            f"pow({column} - {float(value)!r}D, 2)"
            for column, value in zip(_SCALED_COLUMNS, centroid, strict=True)
        ]
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster_id} AS number)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")
