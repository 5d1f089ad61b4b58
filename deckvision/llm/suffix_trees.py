"""Substring deduplication using prefix-partitioned suffix trees (Mansour et al. 2011).

The word-level suffix tree of the corpus is never materialized in full:

1. Anchors filter out suffixes that cannot share enough words with another document. The remaining
   passages (``stretches``) are deduplicated, keeping the first document's copy.
2. Prefixes are counted, and those shared by too many suffixes (hot prefixes) are extended.
3. Suffixes are partitioned by prefix into groups that fit in memory; each builds its own subtrees.
4. Sufficiently deep internal nodes that cannot be extended to the left are the maximal repeats.

Suffixes are truncated to ``min_words + LOOKAHEAD`` words to bound their size. A longer repeat
appears as a chain of nodes at the truncation depth and is reassembled within its document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sha2,
    struct,
    unhex,
)

from deckvision.llm import rows
from deckvision.llm.anchors import RUN_COLUMNS, find_anchor_runs
from deckvision.llm.arrays import (
    common_prefix_lengths,
    merge_spans,
    owners,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    mix64,
    span_hashes,
    sums,
)
from deckvision.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    byte_view,
    extract_byte_spans,
    lists,
    to_struct_array,
    make_text_udf,
    word_spans,
)
from deckvision.llm.staging import Stage, estimate_num_partitions, store, workspace
from deckvision.runtime import broadcasting, map_batches

LOOKAHEAD = 3

# Maximum number of hot prefixes per length, which bounds the size of the broadcast partitioner.
MAX_CROWDED_PREFIXES = 2**21

# Groups are processed in waves, each shuffling at most this multiple of the corpus word count.
WAVE_CORPUS_RATIO = 2.5

# Join shared anchors with a shuffle hash join, not sort-merge, up to this many runs per partition.
MAX_HASHED_RUNS = 2**22

# Repeated windows are stored in 64-bit masks, each for repeats starting in a block of this many words.
_MASK_WORDS = 63 - LOOKAHEAD

_ORIGIN_DTYPE = np.dtype(
    [("doc_id", np.int64), ("variant", np.int32), ("start", np.int32)]
)
_REPEATS_SCHEMA = "doc_id long, variant int, start int, n_words int"
_REMOVAL_SCHEMA = (
    "struct<n_words: long, n_removed: long, removed_spans: array<struct<start: long, stop: long>>, "
    "kept_text: string>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, group_suffixes: int = 100_000
) -> DataFrame:
    """Return (doc_id, n_words, n_removed, removed_spans, kept_text) for each row of ``docs``.

    Text is split into words on ASCII whitespace. A word is removed if it lies in a sequence of
    ``min_words`` words that also occurs in a document with a smaller doc_id, so the first copy of a
    passage is kept. Spans are zero-based, half-open word ranges; kept_text joins the remaining
    words with spaces. Each task builds subtrees for about ``group_suffixes`` suffixes at a time.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id are
    not deduplicated against each other, and each gets its own result. Rows with a null id neither
    lose words nor cause removals from other rows. Other columns are ignored, regardless of name.
    Empty input returns no rows.
    """
    if min_words < 1 or group_suffixes < 1:
        raise ValueError("min_words and group_suffixes must be positive")
    texts = rows.select_keyed_texts(docs)
    with workspace(docs, "suffix-trees") as stage:
        texts_with_id = texts.where(col("doc_id").isNotNull())
        masks = _merge_masks(
            _compute_repeat_masks(texts_with_id, min_words, group_suffixes, stage)
        )
        masks_agg = collect_list(struct("block", "mask")).alias("marks")
        masks_by_doc = store(masks.groupBy(*rows.KEY_COLUMNS).agg(masks_agg))
    remove_repeats_udf = make_text_udf(
        lambda text, block_masks: _remove_repeats(text, block_masks, min_words),
        _REMOVAL_SCHEMA,
    )
    result = remove_repeats_udf(col("text").cast("binary"), "marks").alias("result")
    joined = texts.join(masks_by_doc, rows.KEY_COLUMNS, "left")
    return joined.select("doc_id", result).select("doc_id", "result.*")


def _compute_repeat_masks(
    texts: DataFrame, min_words: int, group_suffixes: int, stage: Stage
) -> DataFrame:
    with workspace(texts, "anchors") as temp_stage:
        runs = temp_stage(_find_word_runs(texts, min_words))
        shared_runs = stage(_find_shared_runs(runs))
        n_windows = _count_windows(runs)
    with workspace(texts, "stretches") as temp_stage:
        distinct, duplicates = _split_duplicate_passages(
            _extract_passages(texts, shared_runs, min_words), temp_stage
        )
        stretches = stage(distinct)
        masks = [
            stage(
                _repeats_to_masks(
                    _passages_to_repeats(duplicates, min_words), min_words
                )
            )
        ]
    n_suffixes = _count_windows(stretches)
    partitioner = _plan_prefixes(stretches, min_words, n_suffixes, group_suffixes)

    shuffle_ratio = n_suffixes * (min_words + LOOKAHEAD + 1) / n_windows
    n_waves = min(int(np.ceil(shuffle_ratio / WAVE_CORPUS_RATIO)), partitioner.n_groups)
    n_partitions = estimate_num_partitions(texts, partitioner.n_groups // n_waves, 4)
    with broadcasting(texts.sparkSession, partitioner) as partitioner_bc:
        for wave in range(n_waves):
            blocks = _partition_suffixes(
                stretches, partitioner_bc, wave, n_waves
            ).repartition(n_partitions, "group")
            repeats = blocks.groupBy("group").applyInArrow(
                lambda group: _find_subtree_repeats(group, min_words), _REPEATS_SCHEMA
            )
            masks.append(stage(_repeats_to_masks(repeats, min_words)))
        if partitioner.has_crowded_nodes:
            masks.append(
                _repeats_to_masks(
                    _find_hot_prefix_repeats(stretches, partitioner_bc, stage),
                    min_words,
                )
            )
    return reduce(DataFrame.union, masks)


class _WordBatch:
    """Byte offsets and hashes of the words in a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = byte_view(texts)
        self.starts, self.stops = word_spans(self.data, text_offsets)
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.hashes = span_hashes(self.data, self.starts, self.stops)


def _find_word_runs(texts: DataFrame, min_words: int) -> DataFrame:
    anchor_words = max(min_words * 2 // 5, min(min_words, 4))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = _WordBatch(batch["text"])
            keys = batch.select(rows.KEY_COLUMNS)
            yield from find_anchor_runs(
                keys, words.hashes, words.offsets, min_words, anchor_words
            )

    return map_batches(texts, find_runs, f"doc_id long, variant int, {RUN_COLUMNS}")


def _count_windows(df: DataFrame) -> int:
    return df.agg(F.sum("n_windows")).first()[0] or 1


def _find_shared_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` of windows whose anchor also occurs in another document."""
    anchors = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if runs.count() <= n_partitions * MAX_HASHED_RUNS:
        anchors = anchors.hint("shuffle_hash")
    shared_runs = runs.join(anchors.where("is_shared"), "anchor", "semi")
    runs_agg = collect_set(struct("start", "n_windows")).alias("runs")
    return shared_runs.groupBy(*rows.KEY_COLUMNS).agg(runs_agg)


def _extract_passages(
    texts: DataFrame, shared_runs: DataFrame, min_words: int
) -> DataFrame:
    """Extract the passages covered by ``shared_runs``, with a single space around each word."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            starts, sizes = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            row_idx = owners(batch["runs"].value_lengths().to_numpy())
            row_idx, starts, stops = merge_spans(row_idx, starts, starts + sizes)
            words = [
                text.split()
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            spans = zip(
                row_idx.tolist(),
                starts.tolist(),
                (stops + min_words - 1).tolist(),
                strict=True,
            )
            passages = [
                b" %s " % b" ".join(words[i][start:stop]) for i, start, stop in spans
            ]
            text = pa.array(passages, batch["text"].type)
            keys = {name: batch[name].take(row_idx) for name in rows.KEY_COLUMNS}
            yield pa.record_batch(
                keys | {"start": starts, "n_windows": stops - starts, "text": text}
            )

    schema = "doc_id long, variant int, start int, n_windows int, text string"
    return map_batches(texts.join(shared_runs, rows.KEY_COLUMNS), extract, schema)


def _split_duplicate_passages(
    stretches: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Split passages by SHA-256 into first occurrences and exact duplicates in later documents.

    A duplicate would only add a sibling to each leaf of the original, without changing any node's
    first document. Excluding duplicates means the trees grow only with the distinct text.
    """
    hashed = stage(stretches.withColumn("digest", unhex(sha2("text", 256))))
    first_docs = stage(hashed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    # Include doc_id in the join key to spread a passage's duplicates across partitions.
    join_keys = ["doc_id", "digest"]
    return hashed.join(first_docs, join_keys, "semi").drop("digest"), hashed.join(
        first_docs, join_keys, "anti"
    )


def _passages_to_repeats(stretches: DataFrame, min_words: int) -> DataFrame:
    """Convert fully duplicated passages to repeats, split so that each fits in one bitmask."""
    block_starts = (
        f"sequence(start - start % {_MASK_WORDS}, start + n_windows - 1, {_MASK_WORDS})"
    )
    blocks = stretches.withColumn("edge", explode(expr(block_starts)))
    start = greatest("start", "edge")
    stop = least(col("start") + col("n_windows"), col("edge") + _MASK_WORDS)
    n_words = stop - start + min_words - 1
    return blocks.select(
        *rows.KEY_COLUMNS, start.alias("start"), n_words.alias("n_words")
    )


class _SuffixBatch:
    """All suffixes of at least ``min_words`` words in a batch of passages."""

    def __init__(self, stretches: pa.RecordBatch):
        self.words = _WordBatch(stretches["text"])
        window_counts = stretches["n_windows"].to_numpy()
        self.stretch = owners(window_counts)
        self.skipped = concat_ranges(0, window_counts)
        self.first_words = self.words.offsets[self.stretch] + self.skipped
        self.origins = np.empty(len(self.stretch), _ORIGIN_DTYPE)
        for name in _ORIGIN_DTYPE.names:
            self.origins[name] = stretches[name].to_numpy()[self.stretch]
        self.origins["start"] += self.skipped

    def prefixes(self, indices: np.ndarray, n_words: int) -> np.ndarray:
        hashes = rolling_hashes(self.words.hashes, n_words)[self.first_words[indices]]
        return mix64(hashes).view(np.int64)

    def first_words_of(self, indices: np.ndarray, n_words: int) -> list[bytes]:
        words = self.words
        first = self.first_words[indices]
        return extract_byte_spans(
            words.data, words.starts[first], words.stops[first + n_words - 1]
        )

    def spell(
        self, indices: np.ndarray, depth: int, is_leaf: np.ndarray
    ) -> list[bytes]:
        """Serialize each suffix as its preceding word followed by its first ``depth`` words.

        A repeat that extends to the left is handled by the preceding suffix's subtree. If that
        suffix is not in any subtree, the preceding word is left empty.
        """
        words = self.words
        first = self.first_words[indices]
        last = np.minimum(first + depth, words.offsets[self.stretch[indices] + 1]) - 1
        follows_leaf = (self.skipped[indices] > 0) & is_leaf[indices - 1]
        starts = np.where(
            follows_leaf, words.starts[first - 1], words.starts[first] - 1
        )
        return extract_byte_spans(words.data, starts, words.stops[last] + 1)


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Assigns each suffix to a group by its shortest prefix that is not hot.

    ``crowded`` maps each prefix length, up to ``min_words``, to the hashes of its hot prefixes.
    Their number is capped, so other prefixes may also exceed the group size. In that case, the deep
    nodes under each prefix are spread across ``ways`` groups.
    """

    min_words: int
    n_groups: int
    ways: int
    crowded: dict[int, pd.Index]

    @property
    def has_crowded_nodes(self) -> bool:
        return len(self.crowded[self.min_words]) > 0

    def descend(self, suffixes: _SuffixBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices of suffixes hot at every length."""
        hot_indices = np.arange(len(suffixes.origins))
        prefixes = np.zeros(len(hot_indices), np.int64)
        for n_words, hot_prefixes in self.crowded.items():
            prefixes[hot_indices] = hashes = suffixes.prefixes(hot_indices, n_words)
            hot_indices = hot_indices[hot_prefixes.get_indexer(hashes) >= 0]
        return prefixes, hot_indices

    def groups(self, suffixes: _SuffixBatch) -> np.ndarray:
        """Return each suffix's group id, or -1 if its prefix is hot at every length."""
        prefixes, hot_indices = self.descend(suffixes)
        if self.ways > 1:
            prefixes += (
                suffixes.prefixes(np.arange(len(prefixes)), self.min_words) % self.ways
            )
        group_ids = prefixes % self.n_groups
        group_ids[hot_indices] = -1
        return group_ids


def _plan_prefixes(
    stretches: DataFrame, min_words: int, n_suffixes: int, group_suffixes: int
) -> _PrefixPartitioner:
    """Build a partitioner by finding the hot prefixes of all lengths in a single pass.

    A batch reports a prefix only if its count exceeds the batch's share of ``threshold``. Unreported
    counts thus sum to at most ``threshold``, so a non-hot prefix has at most twice that many suffixes.
    """
    prefix_lengths = [2**n for n in range((min_words - 1).bit_length())] + [min_words]
    threshold = max(group_suffixes // 4, -(-n_suffixes // MAX_CROWDED_PREFIXES))

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in map(_SuffixBatch, rebatch_by_bytes(batches)):
            candidates = np.arange(len(suffixes.origins))
            batch_threshold = threshold * len(candidates) / n_suffixes
            for n_words in prefix_lengths:
                codes, prefixes = pd.factorize(suffixes.prefixes(candidates, n_words))
                counts = np.bincount(codes)
                is_frequent = counts > batch_threshold
                columns = {"prefix": prefixes[is_frequent], "n": counts[is_frequent]}
                yield pa.record_batch(
                    columns | {"n_words": np.full(is_frequent.sum(), n_words)}
                )
                candidates = candidates[is_frequent[codes]]

    partial_counts = map_batches(
        stretches, count_prefixes, "prefix long, n long, n_words long"
    )
    total_counts = partial_counts.groupBy("n_words", "prefix").agg(
        F.sum("n").alias("n")
    )
    hot_counts = total_counts.where(col("n") > threshold).toArrow().to_pandas()
    hot_prefixes = {
        n: pd.Index(hot_counts["prefix"][hot_counts["n_words"] == n])
        for n in prefix_lengths
    }
    n_groups = -(-n_suffixes // group_suffixes)
    return _PrefixPartitioner(
        min_words, n_groups, 4 * threshold // group_suffixes, hot_prefixes
    )


def _partition_suffixes(
    stretches: DataFrame, partitioner_bc: Broadcast, wave: int, n_waves: int
) -> DataFrame:
    """Serialize one wave's suffixes as newline-delimited blocks, compressed per batch and group."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for suffixes in map(_SuffixBatch, rebatch_by_bytes(batches)):
            group_ids = partitioner_bc.value.groups(suffixes)
            indices = np.flatnonzero((group_ids >= 0) & (group_ids % n_waves == wave))
            if not len(indices):
                continue
            indices = indices[np.argsort(group_ids[indices], kind="stable")]
            lines = suffixes.spell(
                indices, partitioner_bc.value.min_words + LOOKAHEAD, group_ids >= 0
            )
            group_offsets = run_offsets(group_ids[indices])
            group_slices = list(
                map(slice, group_offsets[:-1].tolist(), group_offsets[1:].tolist())
            )
            yield pa.record_batch(
                {
                    "group": group_ids[indices[group_offsets[:-1]]],
                    "lines": [
                        compress(b"\n".join([*lines[s], b""])) for s in group_slices
                    ],
                    "origins": [
                        suffixes.origins[indices[s]].tobytes() for s in group_slices
                    ],
                }
            )

    return map_batches(
        stretches, build_blocks, "group long, lines binary, origins binary"
    )


def _find_subtree_repeats(blocks: pa.Table, min_words: int) -> pa.Table:
    """Find each leaf's longest maximal repeat that also occurs in an earlier document.

    Subtrees are represented as sorted leaves plus the depth at which adjacent leaves branch (an LCP
    array). An internal node is a run of leaves that match up to a depth where two of them branch.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    lines = np.frombuffer(
        b"".join(map(decompress, blocks["lines"].to_pylist())), np.uint8
    )
    order, branch_depths, extends_left = _sort_leaves(lines)
    leaves = np.frombuffer(b"".join(blocks["origins"].to_pylist()), _ORIGIN_DTYPE)[
        order
    ]

    n_words = np.zeros(len(leaves), np.int32)
    for depth in range(min_words, min_words + LOOKAHEAD + 1):
        matches_prev = branch_depths >= depth
        node_starts = np.flatnonzero(~matches_prev)
        node_ids = np.cumsum(~matches_prev) - 1
        is_maximal = np.logical_or.reduceat(branch_depths == depth, node_starts)
        if depth < min_words + LOOKAHEAD:
            is_maximal &= np.logical_or.reduceat(
                matches_prev & ~extends_left, node_starts
            )
        first_docs = np.minimum.reduceat(leaves["doc_id"], node_starts)
        n_words[is_maximal[node_ids] & (first_docs[node_ids] < leaves["doc_id"])] = (
            depth
        )
    return pa.table(
        _origins_to_columns(leaves[n_words > 0]) | {"n_words": n_words[n_words > 0]}
    )


def _sort_leaves(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix sort order and, for each sorted suffix, its longest common prefix (LCP)
    with the previous one in words, and whether both have the same preceding word."""
    stops = np.flatnonzero(lines == ord("\n")) + 1
    line_starts = np.append(0, stops[:-1])
    word_stops = np.flatnonzero(lines == ord(" ")) + 1
    words_before = np.searchsorted(word_stops, line_starts, "right")
    starts = word_stops[words_before]
    line_parts = to_binary_array(
        lines, np.append(np.column_stack([line_starts, starts]), len(lines))
    )
    order = pc.sort_indices(line_parts[1::2]).to_numpy().astype(np.int64)

    prev, curr = order[:-1], order[1:]
    lengths = stops - starts
    context_lengths = starts - line_starts
    match_stops = starts.copy()
    match_stops[curr] += common_prefix_lengths(
        lines, starts[prev], starts[curr], np.minimum(lengths[prev], lengths[curr])
    )
    depths = np.searchsorted(word_stops, match_stops, "right") - words_before - 1
    context_lcp = common_prefix_lengths(
        lines,
        line_starts[prev],
        line_starts[curr],
        np.minimum(context_lengths[prev], context_lengths[curr]),
    )
    return (
        order,
        depths[order],
        np.append(
            False, (context_lcp == context_lengths[curr]) & (context_lengths[curr] > 1)
        ),
    )


def _find_hot_prefix_repeats(
    stretches: DataFrame, partitioner_bc: Broadcast, stage: Stage
) -> DataFrame:
    """Find repeats under hot prefixes of ``min_words`` words, which are deep nodes with too many
    leaves for one task. The leaves are kept as rows and aggregated to find each node's first
    document. Hashes are used only for routing; nodes are keyed by the actual words."""

    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in map(_SuffixBatch, rebatch_by_bytes(batches)):
            _, hot_indices = partitioner_bc.value.descend(suffixes)
            nodes = pa.array(
                suffixes.first_words_of(hot_indices, partitioner_bc.value.min_words),
                pa.binary(),
            )
            yield pa.record_batch(
                _origins_to_columns(suffixes.origins[hot_indices]) | {"node": nodes}
            )

    leaves = stage(
        map_batches(
            stretches,
            extract_leaves,
            "doc_id long, variant int, start int, node binary",
        )
    )
    first_docs = leaves.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # Include doc_id in the join key to spread a node's leaves across partitions.
    duplicates = leaves.join(first_docs, ["doc_id", "node"], "anti")
    return duplicates.select(
        *_ORIGIN_DTYPE.names, lit(partitioner_bc.value.min_words).alias("n_words")
    )


def _origins_to_columns(origins: np.ndarray) -> dict[str, np.ndarray]:
    return {name: origins[name].copy() for name in _ORIGIN_DTYPE.names}


def _repeats_to_masks(repeats: DataFrame, min_words: int) -> DataFrame:
    """Encode the start positions of the windows within each repeat as bitmasks."""
    mask_expr = f"shiftleft(shiftleft(2L, n_words - {min_words}) - 1, start % {_MASK_WORDS}) AS mask"
    return _merge_masks(
        repeats.selectExpr(
            *rows.KEY_COLUMNS, f"start DIV {_MASK_WORDS} AS block", mask_expr
        )
    )


def _merge_masks(masks: DataFrame) -> DataFrame:
    return masks.groupBy(*rows.KEY_COLUMNS, "block").agg(bit_or("mask").alias("mask"))


def _remove_repeats(texts: pa.Array, block_masks: pa.Array, min_words: int) -> pa.Array:
    blocks, masks = (field.to_numpy() for field in block_masks.flatten().flatten())
    mask_idx, bit_idx = np.nonzero(masks[:, None] >> np.arange(64) & 1)
    row_idx = owners(block_masks.value_lengths().fill_null(0).to_numpy())[mask_idx]
    starts = blocks[mask_idx] * _MASK_WORDS + bit_idx
    row_idx, starts, stops = merge_spans(row_idx, starts, starts + min_words)
    offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))

    n_words, kept_texts = [], []
    for text, lo, hi in zip(texts.to_pylist(), offsets[:-1], offsets[1:], strict=True):
        words = text.split()
        kept_ranges = zip([0, *stops[lo:hi]], [*starts[lo:hi], len(words)], strict=True)
        n_words.append(len(words))
        kept_texts.append(
            b" ".join(
                b" ".join(words[start:stop])
                for start, stop in kept_ranges
                if start < stop
            )
        )
    return to_struct_array(
        n_words=pa.array(n_words, pa.int64()),
        n_removed=sums(stops - starts, offsets),
        removed_spans=lists(to_struct_array(start=starts, stop=stops), offsets),
        kept_text=pa.array(kept_texts, pa.string()),
    )
