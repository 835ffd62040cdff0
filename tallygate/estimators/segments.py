"""Cluster regions into four peer segments using k-means on margin and revenue per order.

Clusters are initialized from the four quadrants around the feature means rather than from random
centroids. Within-cluster variance never increases between iterations, so the result is
deterministic and at least as good as the initial quadrants.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallygate.functions.amounts import metric_totals
from tallygate.storage import checkpoint

NUM_SEGMENTS = 4
# Stop when at most this fraction of regions would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.01


def assign_peer_segments(staged_df: DataFrame) -> DataFrame:
    """Assign a ``segment`` (0-3) to regions with positive revenue, orders and non-null profit."""
    revenue = F.col("revenue").cast("double")
    regions_df = checkpoint(
        staged_df.dropna(subset="region")
        .groupBy("region")
        .agg(*metric_totals())
        .filter("revenue > 0 AND order_count > 0 AND profit IS NOT NULL")
        .select(
            "region",
            (F.col("profit") / revenue).alias("profit_margin"),
            (revenue / F.col("order_count")).alias("revenue_per_order"),
        )
    )
    points_df = _standardize_features(
        regions_df, x=F.col("profit_margin"), y=F.log("revenue_per_order")
    )
    return points_df.select(
        *regions_df.columns, _fit_kmeans(points_df).alias("segment")
    )


def _standardize_features(df: DataFrame, **features: Column) -> DataFrame:
    """Add the features scaled to zero mean and unit variance. Constant features become 0."""
    moments = [
        F.struct(F.avg(value), F.stddev_pop(value)) for value in features.values()
    ]
    scaled_features = {
        name: (value - mean) / stddev if stddev else F.lit(0.0)
        for (name, value), (mean, stddev) in zip(
            features.items(), df.agg(*moments).first()
        )
    }
    return df.withColumns(scaled_features)


def _fit_kmeans(points_df: DataFrame) -> Column:
    """Run Lloyd's algorithm with one aggregation per iteration and return the final assignment."""
    segment = (F.col("x") > 0).cast("int") * 2 + (F.col("y") > 0).cast("int")
    clusters = _collect_cluster_stats(
        points_df, segment, previous=F.lit(None), distance=F.lit(1.0)
    )
    while clusters:
        centroids = [(cluster.x, cluster.y) for cluster in clusters]
        distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        needs_centroid = len(centroids) < NUM_SEGMENTS and distance > 0
        if needs_centroid:
            centroids.append(tuple(farthest_point))
        nearest = _nearest_centroid(centroids)
        clusters = _collect_cluster_stats(
            points_df, nearest["segment"], segment, nearest["distance"]
        )
        num_reassigned, num_points = (
            sum(cluster[stat] for cluster in clusters) for stat in ("moved", "size")
        )
        if num_reassigned <= _CONVERGENCE_THRESHOLD * num_points and not needs_centroid:
            break
        segment = nearest["segment"]
    return segment


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    candidates = [
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, (x, y) in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _collect_cluster_stats(
    points_df: DataFrame, segment: Column, previous: Column, distance: Column
) -> list[Row]:
    """Collect centroid, size, reassignment count and farthest point per cluster (at most four)."""
    stats_df = points_df.groupBy(segment.alias("segment")).agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.count("*").alias("size"),
        F.count_if(segment != previous).alias("moved"),
        F.max(F.struct(distance, "x", "y")).alias("farthest"),
    )
    return sorted(stats_df.collect())
