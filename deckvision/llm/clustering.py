"""Lloyd's k-means on integer vectors, implemented in pure Spark SQL.

Centroids are inlined as a literal in each iteration's query. An iteration is a single scan with
partial aggregation per cluster, so only k rows per task are shuffled and k rows are collected,
regardless of cluster size. Integer sums are order-independent, so the result is deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    concat,
    count,
    expr,
    floor,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    zip_with,
)

from deckvision.llm.staging import store, workspace
from deckvision.llm.vectors import select_finite_vectors
from deckvision.runtime import create_local_table, repartition_small_scan

# Maximum total components across all centroids. Bounds the query plan and the data collected.
MAX_CENTROID_VALUES = 2**18

# Maximum vector norm. Squared distances between vectors within this limit fit in 64 bits.
MAX_LENGTH = 1.5e9

Centroids = list[list[int]]


@dataclass(frozen=True)
class ClusteringResult:
    """``members`` has one (vec_id, cluster, distance) row per vector, where distance is squared.
    ``clusters`` has one (cluster, centroid, n_vectors, inertia) row per centroid, at most k.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster (vec_id, embedding) rows, quantizing each component x to floor(scale * x).

    Centroids 0, 1, ... are initialized to the ``k`` vectors with the smallest SHA-256 of
    '<seed>:<vec_id>', or to all vectors if there are fewer. Each round assigns every vector to its
    nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the floor of
    its cluster's mean. Empty clusters keep their centroid. Vectors are reassigned after the last
    round.

    Vectors are dropped if they are null, do not have exactly ``dimensions`` components, or contain
    a null or non-finite value. Duplicate rows are each counted and returned. So are rows with null
    ids, which sort last during initialization. Other columns are ignored, regardless of name. Empty
    input returns no rows. A scaled vector with a norm above ``MAX_LENGTH`` raises an error, and
    inertia is null if it overflows 64 bits.
    """
    if (
        min(k, dimensions, scale) < 1
        or rounds < 0
        or k * dimensions > MAX_CENTROID_VALUES
    ):
        raise ValueError(
            f"sizes must be positive, and k * dimensions up to {MAX_CENTROID_VALUES}"
        )
    valid_vectors = select_finite_vectors(embeddings).filter(
        size("vector") == dimensions
    )
    quantized = transform("vector", lambda value: floor(value.cast("double") * scale))
    with workspace(embeddings, "clustering") as stage:
        points = stage(
            repartition_small_scan(
                valid_vectors.withColumn("vector", quantized), "vec_id"
            )
        )
        _validate_vector_norms(points)
        centroids = _init_centroids(points, k, seed)
        for _ in range(rounds):
            prev_centroids, centroids = centroids, _update_centroids(
                points, centroids, dimensions
            )
            if centroids == prev_centroids:
                break
        assigned = points.select("vec_id", inline(array(nearest_centroid(centroids))))
        members = store(assigned.select("vec_id", "cluster", "distance"))
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def nearest_centroid(centroids: Centroids, vector_col: str = "vector") -> Column:
    """Return a (distance, cluster) struct for the centroid nearest to each integer vector."""
    array_exprs = (
        f"array({', '.join(f'{value}L' for value in centroid)})"
        for centroid in centroids
    )
    centroids_lit = expr(f"array({', '.join(array_exprs)})").cast("array<array<long>>")

    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        diffs = zip_with(vector_col, centroid, lambda x, y: x - y)
        distance = aggregate(
            diffs, lit(0).cast("long"), lambda acc, diff: acc + diff * diff
        )
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    return array_min(transform(centroids_lit, score_centroid))


def cluster_sums(points: DataFrame, centroids: Centroids, dimensions: int) -> DataFrame:
    """Return the vector count and one sum column per dimension for each non-empty cluster."""
    assigned = points.select(
        nearest_centroid(centroids)["cluster"].alias("cluster"), "vector"
    )
    sums = [expr(f"sum(vector[{dim}])") for dim in range(dimensions)]
    return assigned.groupBy("cluster").agg(count("*"), *sums)


def _update_centroids(
    points: DataFrame, centroids: Centroids, dimensions: int
) -> Centroids:
    updated = list(centroids)
    for cluster, n_vectors, *sums in cluster_sums(
        points, centroids, dimensions
    ).collect():
        updated[cluster] = [total // n_vectors for total in sums]
    return updated


def _validate_vector_norms(points: DataFrame) -> None:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    if (
        invalid_row := points.filter(squared_norm > MAX_LENGTH**2)
        .select("vec_id")
        .first()
    ):
        raise ValueError(
            f"vector {invalid_row.vec_id} is too long for exact distances at this scale"
        )


def _init_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    return [
        row.vector for row in points.orderBy(id_hash.asc_nulls_last(), "vector").take(k)
    ]


def _summarize_clusters(members: DataFrame, centroids: Centroids) -> DataFrame:
    stats_rows = (
        members.groupBy("cluster").agg(count("*"), try_sum("distance")).collect()
    )
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_rows}
    rows = [
        (i, centroid, *stats_by_cluster.get(i, (0, 0)))
        for i, centroid in enumerate(centroids)
    ]
    schema = "cluster int, centroid array<long>, n_vectors long, inertia long"
    return create_local_table(members.sparkSession, rows, schema)
