"""Exact cosine nearest neighbour search using a block matrix join over int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each block pair is processed by one
task, which estimates all cosines tile by tile from the dot products of the int8 codes. A vector's
quantization error bounds the error of its estimates, so a pair whose upper bound is below k other
scores can be safely pruned. The few remaining pairs are rescored on the original vectors, and each
query's top k is merged across blocks with a heap. Nothing is broadcast or sampled, and no true
neighbour can be missed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, explode, lit, pmod, sequence, xxhash64

from deckvision.llm.arrays import concat_ranges, run_offsets
from deckvision.llm.staging import estimate_num_partitions, store, workspace
from deckvision.llm.vectors import select_finite_vectors
from deckvision.runtime import map_batches

CODE_LIMIT = 127

# Approximate number of vector components per block, and rows per matrix multiplication tile.
MAX_BLOCK_VALUES = 2**21
TILE_QUERIES, TILE_CANDIDATES = 256, 4096

# With more block pairs than this, each task processes several.
MAX_TASKS = 2**17

# Number of vector components per chunk during exact rescoring.
_SCORED_VALUES = 2**20

# Allows for rounding error in the bounds themselves, which are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = MAX_BLOCK_VALUES,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` nearest candidates per query.

    Both inputs need vec_id and embedding columns. score is the double-precision cosine similarity
    of the original vectors. Ranks start at 1, with ties broken by the smaller vec_id. A query never
    matches its own id or a vector of a different dimension.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite component. Duplicate ids are deduplicated by keeping the valid vector that
    sorts first. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    if k < 1 or block_values < 1:
        raise ValueError("k and block_values must be positive")
    with workspace(queries, "neighbours") as stage:
        query_df = stage(_distinct_nonzero_vectors(queries))
        candidate_df = stage(_distinct_nonzero_vectors(candidates))
        by_pair = _replicate_to_block_pairs(
            query_df, candidate_df, block_values
        ).groupBy("pair", "length")
        return store(
            _merge(
                by_pair.applyInArrow(
                    lambda pair: _search_block_pair(pair, k), _NEIGHBOURS_SCHEMA
                ),
                k,
            )
        )


def _distinct_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & exists("vector", lambda value: value != 0)
    by_id = select_finite_vectors(embeddings).filter(is_valid).groupBy("vec_id")
    return by_id.agg(F.min("vector").alias("vector")).withColumn(
        "length", F.size("vector")
    )


def _replicate_to_block_pairs(
    query_df: DataFrame, candidate_df: DataFrame, block_values: int
) -> DataFrame:
    """Replicate each row once per block of the other side and repartition by block ``pair``.

    Blocks are assigned by id hash, so duplicate vectors do not cause skew.
    """
    n_query_values, n_candidate_values = (
        df.agg(F.sum("length")).first()[0] or 1 for df in (query_df, candidate_df)
    )
    n_grid_rows = -(-n_query_values // block_values)
    n_grid_cols = estimate_num_partitions(query_df, n_candidate_values, block_values)

    def assign_block(n_blocks: int):
        return pmod(xxhash64("vec_id"), lit(n_blocks))

    n_pairs = n_grid_rows * n_grid_cols
    first_pair = assign_block(n_grid_rows) * n_grid_cols
    query_pairs = sequence(first_pair, first_pair + (n_grid_cols - 1))
    candidate_pairs = sequence(
        assign_block(n_grid_cols), lit(n_pairs - 1), lit(n_grid_cols)
    )
    replicated_queries, replicated_candidates = (
        df.select(
            "*", lit(df is query_df).alias("is_query"), explode(pairs).alias("pair")
        )
        for df, pairs in ((query_df, query_pairs), (candidate_df, candidate_pairs))
    )
    return replicated_queries.union(replicated_candidates).repartition(
        min(n_pairs, MAX_TASKS), "pair"
    )


@dataclass(frozen=True)
class Coded:
    """Vectors and their quantized int8 ``codes``.

    ``errors`` is the L2 distance between code * scale and the unit vector.
    """

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Coded":
        # Scaling by a power of two preserves cosines and keeps the squares in floating-point range.
        max_mantissas, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        values = np.ldexp(values, -exponents)
        norms = np.linalg.norm(values, axis=1, keepdims=True)
        scales = (max_mantissas / norms / CODE_LIMIT).astype(np.float32)
        codes = np.rint(values / norms / scales).astype(np.int8)
        errors = np.linalg.norm(values / norms - codes * scales, axis=1).astype(
            np.float32
        )
        return cls(ids, values, norms.ravel(), codes, scales.ravel(), errors)

    def __getitem__(self, index) -> "Coded":
        return Coded(*(field[index] for field in vars(self).values()))

    def tiles(self, size: int) -> Iterator["Coded"]:
        return (self[start : start + size] for start in range(0, len(self.ids), size))

    def estimates(self, other: "Coded") -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated pairwise cosines with ``other`` and their error bounds."""
        # NumPy has no fast integer matmul. Floats give the same sums if they can represent them exactly.
        fits_float32 = self.codes.shape[1] * CODE_LIMIT**2 < 2**24
        dtype = np.float32 if fits_float32 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        products *= self.scales[:, None]
        products *= other.scales
        return products, np.multiply.outer(1 + self.errors, 1 + other.errors) - (
            1 - _ROUNDING_TOLERANCE
        )

    def cosines(
        self, self_idx: np.ndarray, other: "Coded", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact cosine of each index pair, bit-identical regardless of its position."""
        dots = np.empty(len(self_idx))
        chunk_size = max(_SCORED_VALUES // self.values.shape[1], 1)
        for start in range(0, len(self_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            dots[chunk] = (
                self.values[self_idx[chunk]] * other.values[other_idx[chunk]]
            ).sum(axis=1)
        return dots / (self.norms[self_idx] * other.norms[other_idx])


def _positions_in_runs(keys: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(run_offsets(keys)))


def _drop_excess_duplicates(candidates: Coded, k: int) -> Coded:
    """Keep the k + 1 smallest ids in each group of identical vectors.

    Identical vectors tie, so only the k smallest ids can be returned. One more is needed in case
    the query is one of them.
    """
    as_bytes = candidates.values.view(f"V{candidates.values.strides[0]}").ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((candidates.ids, group_ids))
    return candidates[order[_positions_in_runs(group_ids[order]) <= k]]


def prune_candidates(
    queries: Coded, tile: Coded, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the (query, candidate) indices in a tile that could be in a query's top k.

    ``thresholds`` holds a lower bound on each query's k-th best score.
    """
    estimates, error_bounds = queries.estimates(tile)
    _, query_idx, self_match_idx = np.intersect1d(
        queries.ids, tile.ids, assume_unique=True, return_indices=True
    )
    estimates[query_idx, self_match_idx] = -np.inf
    if len(tile.ids) >= k and np.isinf(thresholds).any():
        thresholds = np.maximum(
            thresholds, np.partition(estimates - error_bounds, -k, axis=1)[:, -k]
        )
    estimates += error_bounds
    return np.nonzero(estimates > thresholds.astype(estimates.dtype)[:, None])


def _block_top_k(queries: Coded, candidates: Coded, k: int) -> pa.RecordBatch:
    query_idx, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in candidates.tiles(TILE_CANDIDATES):
        new_query_idx, candidate_idx = prune_candidates(queries, tile, thresholds, k)
        scores = np.append(scores, queries.cosines(new_query_idx, tile, candidate_idx))
        query_idx, ids = np.append(query_idx, new_query_idx), np.append(
            ids, tile.ids[candidate_idx]
        )
        eligible = np.flatnonzero(scores >= thresholds[query_idx])
        order = eligible[
            np.lexsort([key[eligible] for key in (ids, -scores, query_idx)])
        ]
        ranks = _positions_in_runs(query_idx[order])
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_idx[kth_best]] = scores[kth_best]
        query_idx, ids, scores = query_idx[top_k], ids[top_k], scores[top_k]
    return pa.record_batch(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
    )


def _search_block_pair(pair: pa.Table, k: int) -> pa.Table:
    """Return each query's top k candidates within one block pair."""
    values = pair["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    quantized = Coded.of(pair["vec_id"].to_numpy(), values.reshape(len(pair), -1))
    is_query = pair["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return _RANKED_SCHEMA.empty_table().drop_columns("rank")
    candidates = _drop_excess_duplicates(quantized[~is_query], k)
    query_tiles = quantized[is_query].tiles(TILE_QUERIES)
    return pa.Table.from_batches(
        _block_top_k(queries, candidates, k) for queries in query_tiles
    )


def _merge(matches_df: DataFrame, k: int) -> DataFrame:
    """Merge per-block matches into each query's global top ``k`` using a bounded heap."""

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (row for batch in batches for row in batch.to_pylist())
        ranked = (
            row | {"rank": rank}
            for _, query_matches in groupby(matches, itemgetter("query_id"))
            for rank, row in enumerate(
                heapq.nsmallest(k, query_matches, _neighbour_sort_key), 1
            )
        )
        return (
            pa.RecordBatch.from_pylist(rows, _RANKED_SCHEMA)
            for rows in batched(ranked, 10_000)
        )

    sorted_df = matches_df.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        sorted_df, merge_top_k, "query_id long, rank int, vec_id long, score double"
    )


def _neighbour_sort_key(row: dict) -> tuple[float, int]:
    return -row["score"], row["vec_id"]
