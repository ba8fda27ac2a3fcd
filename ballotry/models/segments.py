"""Segments of cities that voted alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from ballotry.operators.lookup import dimension_join
from ballotry.operators.numbering import number_rows
from ballotry.reports.electorate import (
    get_first_ballots,
    join_by_voter,
    get_voter_profiles,
)
from ballotry.schemas import build_schema
from ballotry.storage.scratch import materialize, scratch_folder

_MAX_KMEANS_ATTEMPTS = 20


def cluster_cities(
    votes: DataFrame, voters: DataFrame, segments: int = 4, min_ballots: int = 10
) -> DataFrame:
    """Cluster the cities with enough ballots by k-means on each candidate's fraction of them.

    No segment is empty, and there are fewer only if there are fewer different results.
    ``distance`` is Euclidean, from a city to the mean of its segment.
    """
    ballots = join_by_voter(
        get_first_ballots(votes), get_voter_profiles(voters, "state", "city").dropna()
    )
    counts = materialize(
        ballots.groupBy("state", "city", "candidate_id").count(), "city-ballots"
    )
    segmented = materialize(
        _assign_segments(_build_feature_vectors(counts, min_ballots), segments).drop(
            "features"
        ),
        "segments",
    )
    return _with_centroid_distances(segmented)


def _build_feature_vectors(counts: DataFrame, min_ballots: int) -> DataFrame:
    """Each large city's ``point`` as its coordinates that are not 0, and the same as the sparse vector ``features``."""
    axes, dimensions = number_rows(
        counts.select("candidate_id").distinct().orderBy("candidate_id"), "axis"
    )
    numbered = dimension_join(counts, axes, ["candidate_id"]).withColumn(
        "axis", col("axis").cast("int")
    )
    cities = numbered.groupBy("state", "city").agg(
        F.sum("count").alias("ballots"),
        sort_array(collect_list(struct("axis", "count"))).alias("counts"),
    )
    point = expr(
        "transform(counts, own -> named_struct('axis', own.axis, 'fraction', own.count / ballots))"
    )
    points = cities.where(col("ballots") >= min_ballots).select(
        "state", "city", "ballots", point.alias("point")
    )
    # No SQL function makes a sparse vector, but this is how Parquet stores one.
    stored = f"named_struct('type', 0Y, 'size', {dimensions}, 'indices', point.axis, 'values', point.fraction)"
    path = scratch_folder(counts.sparkSession, "city-points").path
    points.withColumn("features", expr(stored)).write.parquet(path)
    return counts.sparkSession.read.schema(
        build_schema(points.schema, features=VectorUDT())
    ).parquet(path)


def _with_centroid_distances(segmented: DataFrame) -> DataFrame:
    coordinates = segmented.select(
        "state", "city", "ballots", "segment", inline("point")
    )
    sums = coordinates.groupBy("segment", "axis").agg(F.sum("fraction").alias("total"))
    means = sums.join(broadcast(segmented.groupBy("segment").count()), "segment")
    means = materialize(
        means.select("segment", "axis", (col("total") / col("count")).alias("mean")),
        "means",
    )
    square = col("mean") ** 2
    wholes = means.groupBy("segment").agg(
        count("*").alias("all_axes"), F.sum(square).alias("all_squares")
    )
    cities = (
        dimension_join(coordinates, means, ["segment", "axis"])
        .groupBy("state", "city", "ballots", "segment")
        .agg(
            count("*").alias("axes"),
            F.sum(square).alias("squares"),
            F.sum((col("fraction") - col("mean")) ** 2).alias("apart"),
        )
    )
    # On the axes where a city has no ballot, it is as far from the mean as the mean is from 0.
    elsewhere = when(col("axes") < col("all_axes"), col("all_squares") - col("squares"))
    distance = sqrt(col("apart") + greatest(elsewhere, lit(0.0))).alias("distance")
    return cities.join(broadcast(wholes), "segment").select(
        "state", "city", "ballots", "segment", distance
    )


def _assign_segments(points: DataFrame, segments: int) -> DataFrame:
    wanted = points.select("point").distinct().limit(segments).count()
    if wanted < 2:
        return points.withColumn("segment", lit(0))
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=wanted, seed=seed, maxIter=100, tol=1e-4, predictionCol="segment"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            return model.transform(points)
    raise RuntimeError(
        f"k-means left one of {wanted} segments empty in each of {_MAX_KMEANS_ATTEMPTS} starts"
    )
