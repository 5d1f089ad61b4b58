"""Test nearest neighbour search against a brute-force reference on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from deckvision.llm import neighbours, queries
from deckvision.llm.neighbours import Coded, find_nearest_neighbours
from deckvision.llm.queries_sql import SIMILAR_EMBEDDINGS
from tests.llm.corpus import embeddings, saved, query_duckdb, invalid_vector_rows


def reference_neighbours(
    query_vectors: dict, candidate_vectors: dict, k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (
                -math.sumprod(query, candidate)
                / (math.hypot(*query) * math.hypot(*candidate)),
                vec_id,
            )
            for vec_id, candidate in candidate_vectors.items()
            if vec_id != query_id and len(candidate) == len(query)
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def assert_same_neighbours(actual, expected) -> None:
    actual, expected = sorted(actual), sorted(expected)
    assert expected and [tuple(row[:3]) for row in actual] == [
        row[:3] for row in expected
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def near_duplicate_vectors(n: int) -> dict[int, list[float]]:
    """Return random vectors by ID, including exact and near duplicates.

    A third are copies of one vector, and a third are within one quantization step of another.
    """
    rng = np.random.default_rng(0)
    values = rng.normal(size=(n, 12))
    values[::3], values[1::3] = values[0], values[1] + values[1::3] / 1000
    return dict(
        zip((rng.permutation(n) - 50).tolist(), values.astype(np.float32).tolist())
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    arrays(
        float,
        st.tuples(st.just(6), st.integers(1, 9)),
        elements=st.floats(-1e300, 1e300),
    )
)
def test_cosine_estimates_are_within_error_bounds(values):
    values[~values.any(axis=1)] = 1
    quantized = Coded.of(np.arange(6), values)
    estimates, error_bounds = quantized.estimates(quantized)
    query_idx, candidate_idx = np.indices((6, 6)).reshape(2, -1)
    assert quantized.codes.dtype == np.int8
    assert (
        abs(quantized.cosines(query_idx, quantized, candidate_idx) - estimates.ravel())
        < error_bounds.ravel()
    ).all()


@pytest.mark.parametrize("length", [64, 1100])
def test_error_bounds_prune_most_pairs(length):
    values = np.random.default_rng(1).uniform(-1, 1, (4000, length))
    quantized = Coded.of(np.arange(4000), values)
    query_idx, candidate_idx = neighbours.prune_candidates(
        quantized[:50], quantized, np.full(50, -np.inf), 5
    )
    cosines = values[:50] @ values.T / np.linalg.norm(values, axis=1)
    top_k_pairs = {
        (row, col) for row in range(50) for col in np.argsort(-cosines[row])[1:6]
    }
    assert (
        top_k_pairs <= set(zip(query_idx, candidate_idx))
        and len(query_idx) < 50 * 4000 / 100
    )


@pytest.mark.parametrize("k", [1, 5, 30])
def test_small_tiles_match_reference(monkeypatch, k):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 13)
    monkeypatch.setattr(neighbours, "_SCORED_VALUES", 100)
    vectors = near_duplicate_vectors(150)
    columns = {"vec_id": [*vectors] * 2, "vector": [*vectors.values()] * 2}
    actual = neighbours._search_block_pair(
        pa.table(columns | {"is_query": np.arange(300) < 150}), k
    )
    query_ids, *neighbour_columns = actual.to_pydict().values()
    rows = zip(query_ids, [*range(1, k + 1)] * 150, *neighbour_columns, strict=True)
    assert_same_neighbours(rows, reference_neighbours(vectors, vectors, k))


@pytest.mark.parametrize("block_values", [2**21, 700])
def test_full_recall_with_duplicates_and_invalid_rows(spark, block_values):
    candidate_vectors = near_duplicate_vectors(600) | {
        2**63 - 1: [1.0, 2.0],
        -(2**63): [-2.0, -4.0],
        999: [3.0],
    }
    query_vectors = {
        i: vector
        for i, vector in candidate_vectors.items()
        if i % 4 == 0 or len(vector) < 3
    }
    edge_cases = invalid_vector_rows(12) + [
        (None, candidate_vectors[0]),
        (7000, [0.0] * 12),
    ]
    edge_cases += [(0, candidate_vectors[0]), (4, [9.0] * 12), (8, None)]
    input_dfs = (
        embeddings(spark, [*vectors.items(), *edge_cases])
        for vectors in (query_vectors, candidate_vectors)
    )
    actual = find_nearest_neighbours(*input_dfs, 5, block_values).collect()
    assert_same_neighbours(
        actual, reference_neighbours(query_vectors, candidate_vectors, 5)
    )


def test_parallel_vectors_tie_at_extreme_magnitudes(spark):
    rows = [
        (3, [3.0, 4.0]),
        (2, [3 * 2.0**1000, 4 * 2.0**1000]),
        (1, [3 * 5e-324, 4 * 5e-324]),
    ]
    query_df = embeddings(spark, [(9, [1, 0])], "int")
    actual = find_nearest_neighbours(query_df, embeddings(spark, rows, "double"))
    assert sorted(actual.collect()) == [(9, rank, rank, 0.6) for rank in (1, 2, 3)]


def test_duplicate_vectors_are_distributed_across_blocks(spark):
    vectors_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1f) AS vector", "1 AS length"
    )
    pairs = neighbours._replicate_to_block_pairs(
        vectors_df.filter("vec_id < 2000"), vectors_df, 500
    )
    n_pairs, max_pair_size = (
        pairs.groupBy("pair").count().agg(count("*"), F.max("count")).first()
    )
    assert n_pairs >= 4 * 40 and max_pair_size < 1200


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0])])
    for query_df, candidate_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(query_df, candidate_df).collect() == []


def test_similar_embeddings_has_full_recall(spark, small_data, tmp_path):
    rows = [*near_duplicate_vectors(900).items(), *invalid_vector_rows(12)]
    for data_dir in (small_data, saved(tmp_path, embeddings=embeddings(spark, rows))):
        expected = query_duckdb(data_dir, SIMILAR_EMBEDDINGS, "embeddings")
        assert_same_neighbours(
            queries.similar_embeddings(spark, data_dir).collect(), expected
        )
