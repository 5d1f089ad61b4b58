"""Benchmark decontamination by greedy string tiling with running Karp-Rabin (Wise 1993).

Documents and benchmark items are joined on seeds: shared n-grams of ``min_match`` terms. Pairs
whose seeds could cover enough of the item are then tiled: the longest matches are marked first,
and no term is used twice. Tiles may appear in any order, so an item is still detected when its
sentences are reordered or interleaved with other text.

An item's most frequent seeds, such as those from a question template, are excluded from the join
as long as their combined coverage is below the threshold. A contaminated document must then share
one of the remaining seeds, so this filter introduces no false negatives.
"""

import logging
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from deckvision.llm import rows
from deckvision.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rolling_hashes,
    sums,
)
from deckvision.llm.batches import rebatch_by_bytes, make_text_udf
from deckvision.llm.staging import Stage, store, workspace
from deckvision.llm.terms import hash_terms
from deckvision.operators.joins import salt_join_inputs
from deckvision.runtime import broadcasting, map_batches

log = logging.getLogger(__name__)


class Tile(NamedTuple):
    """A span shared by a document and an item, measured in terms with zero-based offsets."""

    doc_start: int
    item_start: int
    length: int


_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
_MATCHES_SCHEMA = (
    "doc_id long, variant int, digest string, coverage double, "
    "tiles array<struct<doc_start: int, item_start: int, length: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.6,
    broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return (doc_id, variant, item_id, coverage, tiles) for each pair of document and
    ``benchmark`` item (item_id, text) whose tiles cover at least ``min_coverage`` of the item's terms.

    Case and punctuation are ignored. If the items total at most ``broadcast_bytes``, they are
    broadcast and the corpus is scanned once. Otherwise they are shuffle-joined with the corpus
    seeds, and a second scan fetches the texts to tile. Both strategies give the same result.

    Null and empty texts match nothing, and long texts are searched in full. Items shorter than
    ``min_match`` terms cannot contain a tile; ``find_short_items`` lists them, and their count is
    logged as a warning. Among matches of equal length, the earliest is marked first. Duplicate
    document rows are each reported, duplicate item rows are reported once, and null ids are treated
    like any other id. Other columns are ignored, regardless of name. If either input is empty, no
    rows are returned.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    if n_short := find_short_items(benchmark, min_match).count():
        log.warning(
            "%d benchmark items have under %d terms and are not sought",
            n_short,
            min_match,
        )
    items = benchmark.select("item_id", rows.body().alias("text"))
    items = items.withColumn("digest", sha2("text", 256))
    texts = rows.select_keyed_texts(docs)
    rule = _MatchRule(min_match, min_coverage)
    with workspace(docs, "tiling") as stage:
        unique_items = stage(items.select("digest", "text").distinct())
        n_bytes = unique_items.agg(
            F.sum(octet_length("text") + F.length("digest"))
        ).first()[0]
        if (n_bytes or 0) <= broadcast_bytes:
            with broadcasting(
                docs.sparkSession, _SeedIndex(unique_items.toArrow(), rule)
            ) as index:
                matches = stage(_match_by_broadcast(texts, index))
        else:
            matches = stage(_match_by_shuffle(texts, unique_items, rule, stage))
        with_item_ids = matches.join(items.drop("text").distinct(), "digest")
        return store(
            with_item_ids.select(*rows.KEY_COLUMNS, "item_id", "coverage", "tiles")
        )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.6
) -> DataFrame:
    """Remove the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return rows.anti_join_keys(
        docs, find_contamination(docs, benchmark, min_match, min_coverage)
    )


def find_short_items(benchmark: DataFrame, min_match: int = 4) -> DataFrame:
    """Return (item_id, n_terms) for items too short to distinguish contamination from chance."""
    count_terms = make_text_udf(
        lambda texts: pa.array(np.diff(hash_terms(texts)[1])), "long"
    )
    term_counts = benchmark.select("item_id", count_terms(rows.body()).alias("n_terms"))
    return term_counts.where(col("n_terms") < min_match)


class _MatchRule(NamedTuple):
    min_match: int
    min_coverage: float

    def judge(
        self, text: np.ndarray, pattern: np.ndarray
    ) -> tuple[float, list[Tile]] | None:
        """Return (coverage, tiles) if the pair meets ``min_coverage``, otherwise None."""
        tiles = greedy_string_tiling(text, pattern, self.min_match)
        coverage = sum(tile.length for tile in tiles) / len(pattern)
        return (coverage, tiles) if coverage >= self.min_coverage else None

    def rare_seeds(
        self, lengths: np.ndarray, seed_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given item lengths and each seed's frequency across all items, return a mask of the seeds
        to use as join keys and, per item, the number of terms covered by the excluded seeds.
        """
        offsets, (seed_items, positions) = lengths_to_offsets(lengths), _seed_positions(
            lengths, self.min_match
        )
        max_counts = np.zeros(offsets[-1], np.int64)
        for shift in range(self.min_match):
            max_counts[positions + shift] = np.maximum(
                max_counts[positions + shift], seed_counts
            )
        term_items = owners(lengths)
        is_below_coverage = (
            concat_ranges(1, lengths) / lengths[term_items] < self.min_coverage
        )
        counts_desc = np.append(max_counts[np.lexsort((-max_counts, term_items))], 0)
        cutoffs = counts_desc[offsets[:-1] + sums(is_below_coverage, offsets)]
        return seed_counts <= cutoffs[seed_items], sums(
            max_counts > cutoffs[term_items], offsets
        )


def _seed_positions(
    lengths: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's text index and its start position in the concatenated texts."""
    n_seeds = np.maximum(lengths - min_match + 1, 0)
    return owners(n_seeds), concat_ranges(lengths_to_offsets(lengths)[:-1], n_seeds)


class _SeededBatch:
    """A batch of texts as hashed terms. ``seeds`` holds the n-gram hashes, ``places`` their start
    positions and ``owners`` their row indices."""

    def __init__(self, texts: pa.Array, min_match: int):
        terms, self.offsets = hash_terms(texts)
        self.terms, self.lengths = terms[:, 1].copy(), np.diff(self.offsets)
        self.owners, self.places = _seed_positions(self.lengths, min_match)
        self.seeds = rolling_hashes(self.terms, min_match)[self.places].view(np.int64)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.terms[self.offsets[row] : self.offsets[row + 1]]


def _to_match_batch(batch: pa.RecordBatch, matches: list[tuple]) -> pa.RecordBatch:
    """Build a ``_MATCHES_SCHEMA`` batch from (row index, digest, coverage, tiles) tuples."""
    row_indices, digests, coverages, tiles = map(list, zip(*matches, strict=True))
    key_cols = {name: batch[name].take(row_indices) for name in rows.KEY_COLUMNS}
    match_cols = {
        "digest": pa.array(digests, batch["text"].type),
        "coverage": coverages,
    }
    return pa.record_batch(
        key_cols | match_cols | {"tiles": pa.array(tiles, _TILES_TYPE)}
    )


def _match_by_broadcast(texts: DataFrame, index: Broadcast) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            if matches := list(index.value.matches(batch["text"])):
                yield _to_match_batch(batch, matches)

    return map_batches(texts, match_batches, _MATCHES_SCHEMA)


class _SeedIndex:
    """All benchmark items, with an inverted index from each rare seed to its positions in them."""

    def __init__(self, items: pa.Table, rule: _MatchRule):
        self.rule = rule
        self.digests = items["digest"].to_pylist()
        self.items = _SeededBatch(items["text"].combine_chunks(), rule.min_match)
        _, inverse, counts = np.unique(
            self.items.seeds, return_inverse=True, return_counts=True
        )
        is_rare, self.n_common = rule.rare_seeds(self.items.lengths, counts[inverse])
        self.entries = np.flatnonzero(is_rare)[np.argsort(self.items.seeds[is_rare])]
        unique_seeds, first_indices = np.unique(
            self.items.seeds[self.entries], return_index=True
        )
        self.seeds, self.postings = pd.Index(unique_seeds), np.append(
            first_indices, len(self.entries)
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, str, float, list[Tile]]]:
        docs = _SeededBatch(texts, self.rule.min_match)
        seed_ids = self.seeds.get_indexer(docs.seeds)
        hit_rows, first_indices = np.unique(
            docs.owners[seed_ids >= 0], return_index=True
        )
        for row, doc_seed_ids in zip(
            hit_rows.tolist(), np.split(seed_ids[seed_ids >= 0], first_indices[1:])
        ):
            for item in self._promising(np.unique(doc_seed_ids)):
                if result := self.rule.judge(docs[row], self.items[item]):
                    yield row, self.digests[item], *result

    def _promising(self, seed_ids: np.ndarray) -> list[int]:
        """Return candidate items that reach ``min_coverage`` with these seeds, assuming all their
        common seeds also match. Seed coverage is an upper bound on tile coverage."""
        posting_sizes = self.postings[seed_ids + 1] - self.postings[seed_ids]
        hits = self.entries[concat_ranges(self.postings[seed_ids], posting_sizes)]
        item_indices = self.items.owners[hits]
        positions = self.items.places[hits]
        item_indices, starts, stops = merge_spans(
            item_indices, positions, positions + self.rule.min_match
        )
        items, first_indices = np.unique(item_indices, return_index=True)
        n_covered = (
            np.add.reduceat(stops - starts, first_indices) + self.n_common[items]
        )
        return items[
            n_covered / self.items.lengths[items] >= self.rule.min_coverage
        ].tolist()


def _match_by_shuffle(
    texts: DataFrame, items: DataFrame, rule: _MatchRule, stage: Stage
) -> DataFrame:
    """Find the same matches as ``_SeedIndex`` using shuffle joins. Seeds and items shared by many
    documents are salted to mitigate skew."""

    def salted_join(skewed_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        skewed_df, lookup_df = salt_join_inputs(skewed_df, lookup_df, [key])
        return skewed_df.join(lookup_df, [key, "_salt"]).drop("_salt")

    def select_rare_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_seeds = batch["seeds"].value_lengths().to_numpy().astype(np.int64)
            _, seeds, counts = (
                field.to_numpy() for field in batch["seeds"].flatten().flatten()
            )
            is_rare, n_common = rule.rare_seeds(
                lengths := n_seeds + rule.min_match - 1, counts
            )
            item_indices = owners(n_seeds)[is_rare]
            seed_cols = {
                "digest": batch["digest"].take(item_indices),
                "seed": seeds[is_rare],
            }
            yield pa.record_batch(
                seed_cols
                | {"n_terms": lengths[item_indices], "n_common": n_common[item_indices]}
            )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(rebatch_by_bytes(batches), "item"):
            docs, patterns = (
                _SeededBatch(batch[name], rule.min_match) for name in ("text", "item")
            )
            results = (
                (row, rule.judge(docs[row], patterns[row])) for row in range(len(batch))
            )
            if matches := [
                (row, batch["digest"][row].as_py(), *result)
                for row, result in results
                if result
            ]:
                yield _to_match_batch(batch, matches)

    item_seeds = stage(_explode_seeds(items, rule.min_match))
    with_counts = salted_join(item_seeds, item_seeds.groupBy("seed").count(), "seed")
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "count"))).alias(
        "seeds"
    )
    schema = "digest string, seed long, n_terms long, n_common long"
    rare_seeds = map_batches(
        with_counts.groupBy("digest").agg(sorted_seeds), select_rare_seeds, schema
    )

    shared_seeds = salted_join(
        stage(_explode_seeds(texts, rule.min_match).drop("place")),
        stage(rare_seeds),
        "seed",
    )
    hits = shared_seeds.groupBy(
        struct(*rows.KEY_COLUMNS).alias("key"), "digest", "n_terms", "n_common"
    ).count()
    max_coverage = (col("n_common") + col("count") * rule.min_match) / col("n_terms")
    candidates = stage(
        hits.where(max_coverage >= rule.min_coverage).select("key", "digest")
    )
    pairs = stage(
        salted_join(candidates, items.withColumnRenamed("text", "item"), "digest")
    )
    return map_batches(
        texts.join(pairs, struct(*rows.KEY_COLUMNS) == col("key")),
        match_batches,
        _MATCHES_SCHEMA,
    )


def _explode_seeds(texts: DataFrame, min_match: int) -> DataFrame:
    """Explode each text into one row per ``seed``, with its position (``place``) and the non-text
    columns."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            seeded = _SeededBatch(batch["text"], min_match)
            positions = seeded.places - seeded.offsets[seeded.owners]
            keys = batch.drop_columns("text").take(seeded.owners)
            yield keys.append_column("seed", seeded.seeds).append_column(
                "place", positions
            )

    key_schema = texts.drop("text").schema.toDDL()
    return map_batches(texts, explode_batches, f"{key_schema}, seed long, place long")


def greedy_string_tiling(
    text: np.ndarray, pattern: np.ndarray, min_match: int
) -> list[Tile]:
    """Compute the greedy tiling of two hash sequences, longest tile first.

    Binary search finds the length of the longest unmarked match. All matches of that length are
    marked, and the search continues with shorter lengths. Equal windows are never enumerated
    pairwise, so each scan stays near linear even when both sequences are highly repetitive.
    """
    item = _MarkedSequence(pattern)
    positions, is_seeded = _find_seeded_spans(text, pattern, min_match)
    document = _MarkedSequence(text[positions])
    document.is_free &= is_seeded

    def has_no_match(length: int) -> bool:
        return not np.isin(item.windows(length)[1], document.windows(length)[1]).any()

    tiles = []
    lengths = range(min_match, min(len(pattern), len(positions)) + 1)
    while lengths and not has_no_match(min_match):
        length = lengths[bisect_left(lengths, True, lo=1, key=has_no_match) - 1]
        for doc_start, item_start in _mark_matches(document, item, length):
            tiles.append(Tile(int(positions[doc_start]), item_start, length))
        lengths = range(min_match, length)
    return tiles


def _find_seeded_spans(
    text: np.ndarray, pattern: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text positions covered by a shared seed, plus a separator position after each
    span, and a mask of which are covered. Tiles can only occur within these spans."""
    is_shared_seed = pd.Index(rolling_hashes(text, min_match)).isin(
        rolling_hashes(pattern, min_match)
    )
    is_seeded = np.zeros(len(text), bool)
    is_seeded[np.flatnonzero(is_shared_seed)[:, None] + np.arange(min_match)] = True
    positions = np.flatnonzero(is_seeded | np.roll(is_seeded, 1))
    return positions, is_seeded[positions]


class _MarkedSequence:
    """A sequence of terms with a mask of those not yet covered by a tile."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.is_free = np.ones(len(terms), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin rolling hashes of fully unmarked windows."""
        marked_cumsum = np.append(0, np.cumsum(~self.is_free))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, rolling_hashes(self.terms, length)[starts]


def _mark_matches(
    document: _MarkedSequence, item: _MarkedSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Mark matches of ``length`` terms, earliest first, and yield (doc_start, item_start) for each."""
    item_starts_by_hash = defaultdict(deque)
    starts, hashes = item.windows(length)
    for start, window_hash in zip(starts.tolist(), hashes.tolist(), strict=True):
        item_starts_by_hash[window_hash].append(start)
    starts, hashes = document.windows(length)
    for doc_start, window_hash in zip(starts.tolist(), hashes.tolist(), strict=True):
        candidates = item_starts_by_hash.get(window_hash)
        doc_slice = slice(doc_start, doc_start + length)
        if not candidates or not document.is_free[doc_start]:
            continue
        while (
            candidates
            and not item.is_free[candidates[0] : candidates[0] + length].all()
        ):
            candidates.popleft()
        for item_start in candidates:
            item_slice = slice(item_start, item_start + length)
            if (
                item.is_free[item_slice]
                & (document.terms[doc_slice] == item.terms[item_slice])
            ).all():
                document.is_free[doc_slice] = item.is_free[item_slice] = False
                yield doc_start, item_start
                break
