"""Test k-means against a NumPy reference implementation, on synthetic vectors and test tables."""

from hashlib import sha256

import numpy as np
import pytest

from deckvision.llm import queries
from deckvision.llm.clustering import cluster_sums, cluster_vectors
from tests.llm.corpus import (
    embeddings,
    saved,
    count_row_occurrences,
    invalid_vector_rows,
)
from tests.support.tables import get_executed_plan, read_rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_clusters(
    rows: list[tuple], k: int, rounds: int, seed: int
) -> tuple[list, list]:
    ids, vectors = zip(*rows)
    points = np.floor(np.array(vectors) * 256).astype(int)
    candidates = sorted(
        (i is None, digest(f"{seed}:{i}"), p) for i, p in zip(ids, points.tolist())
    )
    centroids = np.array([point for *_, point in candidates[:k]])
    for iteration in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(assignments) if iteration < rounds else ():
            centroids[cluster] = points[assignments == cluster].sum(axis=0) // sum(
                assignments == cluster
            )
    clusters = [
        (
            cluster_id,
            centroid,
            sum(assignments == cluster_id),
            sum(min_distances[assignments == cluster_id]),
        )
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    return list(zip(ids, assignments, min_distances)), clusters


@pytest.mark.parametrize(("n", "k", "rounds"), [(300, 9, 3), (300, 4, 0), (3, 9, 5)])
def test_clusters_match_reference(spark, n, k, rounds):
    # A coarse grid produces many ties, and duplicate initial centroids leave clusters empty.
    values = np.random.default_rng(0).integers(-9, 6, (n, 3)) / 512
    values[::3] = values[0]
    rows = list(enumerate(values.tolist(), -5))
    rows += [
        rows[1],
        (rows[2][0], [0.5] * 3),
        (None, [0.0] * 3),
        (2**63 - 1, [-900.0, 0.0, 1.0]),
    ]
    invalid_rows = invalid_vector_rows(3) + [(7000, [1.0] * 2), (7001, [1.0] * 4)]
    result = cluster_vectors(
        embeddings(spark, rows + invalid_rows), k, 3, rounds, seed=7
    )
    members, clusters = reference_clusters(rows, k, rounds, 7)
    assert count_row_occurrences(result.members) == count_row_occurrences(members)
    assert list(map(tuple, result.clusters.collect())) == clusters


def test_ties_go_to_lowest_cluster_id_and_empty_cluster_is_kept(spark):
    result = cluster_vectors(embeddings(spark, [(i, [-0.001]) for i in range(5)]), 2, 1)
    assert result.clusters.collect() == [(0, [-1], 5, 0), (1, [-1], 0, 0)]


def test_query_returns_assignment_and_cluster_stats_per_vector(spark, small_data):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(small_data, "embeddings")
    ]
    members, clusters = reference_clusters(rows, 40, 5, 2)
    inertia = sum(distance for *_, distance in members)
    cluster_stats = [
        (cluster_inertia, inertia, digest(",".join(map(str, c))))
        for _, c, _, cluster_inertia in clusters
    ]
    expected = [(*member, *cluster_stats[member[1]]) for member in members]
    assert count_row_occurrences(
        queries.embedding_clusters(spark, small_data)
    ) == count_row_occurrences(expected)


def test_cluster_sums_use_codegen_partial_aggregation(spark):
    points_df = spark.range(100).selectExpr("array_repeat(id, 64) AS vector")
    plan_lines = get_executed_plan(
        cluster_sums(points_df, [[0] * 64, [9] * 64], 64)
    ).splitlines()
    (partial_agg,) = (line for line in plan_lines if "partial_sum" in line)
    assert "*(" in partial_agg and not any(
        "Python" in line or "Arrow" in line for line in plan_lines
    )


@pytest.mark.parametrize(
    "rows", [[], invalid_vector_rows(64)], ids=["empty", "unusable"]
)
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    data_dir = saved(tmp_path, embeddings=embeddings(spark, rows))
    assert queries.embedding_clusters(spark, data_dir).collect() == []


def test_distance_overflow_raises_error(spark):
    with pytest.raises(ValueError, match="vector 2 is too long"):
        cluster_vectors(embeddings(spark, [(1, [1.0]), (2, [1e30])]), 1, 1)
