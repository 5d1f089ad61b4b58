"""Exact substring deduplication (Lee et al. 2022) using a partitioned suffix array.

Suffixes that share their first ``min_bytes`` bytes have the same anchor, so the suffix array can be
partitioned by anchor without separating matching suffixes. Consecutive suffixes with the same
anchor are shuffled as one text fragment, and fragments with a unique anchor are filtered out first.
The resulting partitions are highly repetitive, so prefix-free parsing sorts them efficiently.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from deckvision.llm import rows
from deckvision.llm.anchors import RUN_COLUMNS, find_anchor_runs
from deckvision.llm.arrays import merge_spans, owners, run_offsets, sums
from deckvision.llm.batches import (
    balanced_slices,
    rebatch_by_bytes,
    byte_view,
    extract_byte_spans,
    lists,
    to_struct_array,
    make_text_udf,
    rebatch_by_key,
)
from deckvision.llm.hot_keys import skew_join_totals
from deckvision.llm.prefix_free import sort_corpus_suffixes
from deckvision.llm.staging import Stage, estimate_num_partitions, store, workspace
from deckvision.runtime import map_batches

TASK_BYTES = 24 * 2**20

# Fragments are sorted in chunks of this size, unless a single anchor exceeds it.
_CHUNK_BYTES = 2**18

# An anchor with this few fragments is not worth splitting, however small the average partition.
_SMALL_GROUP_FRAGMENTS = 128

# Identifies a piece of a document; ``base`` is the byte offset at which its ``data`` starts.
_PIECE_KEY_COLUMNS = [*rows.KEY_COLUMNS, "base"]
_SPANS_SCHEMA = "doc_id long, variant int, start int, stop int"
_REMOVAL_SCHEMA = (
    "struct<removed_spans: array<struct<start: int, stop: int>>, kept: binary>"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_bytes: int = 2 * 2**20
) -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, removed_spans, kept) for each row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    occurs at another position in any document; all occurrences are removed. Spans are maximal,
    zero-based, half-open byte ranges. kept is binary because a span can end mid-character. An
    anchor's fragments are split further if they exceed ``group_bytes`` or a task's fair share.

    Null texts are treated as empty, and long texts are not truncated. Each row is a separate
    document, so duplicate rows count as repeats. Rows with a null id are left unchanged and are not
    compared. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = rows.select_keyed_texts(docs).select(
        *rows.KEY_COLUMNS, col("text").cast("binary").alias("data")
    )
    with workspace(docs, "suffix-array") as stage:
        pieces = texts.filter(col("doc_id").isNotNull()).withColumn("base", lit(0))
        spans = _find_repeated_spans(pieces, min_bytes, group_bytes, stage)
        spans_agg = collect_set(struct("start", "stop")).alias("spans")
        spans_by_doc = store(spans.groupBy(*rows.KEY_COLUMNS).agg(spans_agg))

    # Avoid serializing texts to the Python UDF when they have no spans to remove.
    udf_input = when(col("spans").isNotNull(), col("data"))
    deduplicated = texts.join(spans_by_doc, rows.KEY_COLUMNS, "left").withColumn(
        "cut", make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(udf_input, "spans")
    )
    kept_bytes = when(col("spans").isNull(), col("data")).otherwise(col("cut.kept"))
    return deduplicated.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        (length("data") - length(kept_bytes)).cast("long").alias("n_removed"),
        "cut.removed_spans",
        kept_bytes.alias("kept"),
    )


def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, group_bytes: int, stage: Stage
) -> DataFrame:
    """Return (doc_id, variant, start, stop) for each repeated span. Spans may overlap.

    Skewed anchors are handled in three steps. First, identical fragments are reported as repeats
    and one copy is kept for further comparison. Next, identical substrings within each chunk of
    fragments are deduplicated the same way. Finally, the remainder is re-fragmented with longer
    anchors, up to the full ``min_bytes``, at which point only identical substrings share an anchor.
    """
    fragments = stage(_fragments(pieces, min_bytes, max(min_bytes // 6, 1), stage))
    max_anchor_bytes = min(
        group_bytes,
        max(
            _skew_threshold_bytes(fragments, min_bytes),
            _SMALL_GROUP_FRAGMENTS * min_bytes,
        ),
    )
    is_skewed = col("anchor_bytes") > max_anchor_bytes
    unskewed_fragments, spans = [], []
    for anchor_length in (
        min_bytes - min_bytes // 2,
        min_bytes - min_bytes // 8,
        min_bytes,
        None,
    ):
        if fragments.filter(is_skewed).isEmpty():
            break
        unskewed_fragments.append(fragments.filter(~is_skewed))
        fragments, fragment_spans = _deduplicate_fragments(
            fragments.filter(is_skewed), stage
        )
        spans.append(fragment_spans)
        if anchor_length:
            pieces, substring_spans = _deduplicate_substrings(
                fragments, min_bytes, stage
            )
            spans.append(substring_spans)
            fragments = stage(_fragments(pieces, min_bytes, anchor_length, stage))
    spans.append(
        _sort_and_compare(
            reduce(DataFrame.unionByName, unskewed_fragments, fragments), min_bytes
        )
    )
    return reduce(DataFrame.unionByName, spans)


def _skew_threshold_bytes(fragments: DataFrame, min_bytes: int) -> int:
    """Return the size up to which an anchor fits an average partition in both rows and bytes.

    The bound holds because every fragment is at least ``min_bytes`` long.
    """
    n_partitions = int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fragments.count() // n_partitions * min_bytes


def _deduplicate_fragments(
    fragments: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fragments, and the spans of all fragments that have a duplicate."""
    hashed = fragments.withColumn("digest", unhex(sha2("data", 256)))
    representative = F.min(struct(*fragments.columns)).alias("one")
    distinct = stage(
        hashed.groupBy("digest").agg(representative, count("*").alias("copies"))
    )
    # Include the position in the join key to spread a fragment's duplicates across partitions.
    singletons = distinct.filter("copies = 1").select("digest", "one.*")
    duplicates = hashed.join(singletons, [*_PIECE_KEY_COLUMNS, "digest"], "anti")
    spans = duplicates.selectExpr(
        *rows.KEY_COLUMNS, "base AS start", "base + n_bytes AS stop"
    )
    return distinct.select("one.*"), spans


def _deduplicate_substrings(
    fragments: DataFrame, min_bytes: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return pieces covering each chunk's distinct substrings, and the spans repeated in a chunk.

    An anchor may span many chunks and tasks. For near-duplicate fragments, each chunk emits the
    common text once, plus only the substrings that overlap a difference.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "data", _CHUNK_BYTES):
            data, offsets = byte_view(chunk["data"])
            positions, is_equal = sort_corpus_suffixes(data, offsets, min_bytes)
            repeated_spans = _positions_to_spans(
                _repeated_positions(positions, is_equal), offsets, min_bytes
            )
            first_positions = np.minimum.reduceat(
                positions, np.flatnonzero(np.r_[True, ~is_equal])
            )
            distinct_spans = _positions_to_spans(first_positions, offsets, min_bytes)
            texts = pa.array(
                [None] * len(repeated_spans[0])
                + extract_byte_spans(data, *distinct_spans),
                chunk["data"].type,
            )
            yield _to_document_spans(
                chunk, offsets, *np.hstack([repeated_spans, distinct_spans])
            ).append_column("data", texts)

    partitioned = fragments.select(*_PIECE_KEY_COLUMNS, "anchor", "data")
    partitioned = partitioned.repartitionByRange(
        _estimate_num_tasks(fragments), "anchor", *_PIECE_KEY_COLUMNS
    )
    sorted_fragments = partitioned.sortWithinPartitions("anchor")
    spans = stage(
        map_batches(
            sorted_fragments, deduplicate_chunks, f"{_SPANS_SCHEMA}, data binary"
        )
    )
    pieces = spans.filter("data IS NOT NULL").selectExpr(
        *rows.KEY_COLUMNS, "start AS base", "data"
    )
    return pieces, spans.filter("data IS NULL").drop("data")


def _fragments(
    pieces: DataFrame, min_bytes: int, anchor_length: int, stage: Stage
) -> DataFrame:
    """Extract the parts of ``pieces`` whose anchor recurs, with the anchor and its total bytes."""
    # Join on size too: duplicate rows can yield pieces with the same start but different ends.
    pieces = pieces.withColumn("size", length("data"))
    join_keys = [*_PIECE_KEY_COLUMNS, "size"]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "data"):
            data, offsets = byte_view(batch["data"])
            yield from find_anchor_runs(
                batch.select(join_keys), data, offsets, min_bytes, anchor_length
            )

    runs = map_batches(
        pieces,
        find_runs,
        f"doc_id long, variant int, base int, size int, {RUN_COLUMNS}",
    )
    runs = stage(runs).withColumn("n_bytes", col("n_windows") + min_bytes - 1)
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("n_bytes").alias("anchor_bytes"),
        count("*").alias("count"),
        bool_or("is_periodic").alias("is_periodic"),
    )
    recurring_anchors = stage(
        anchor_stats.filter("count > 1 OR is_periodic").drop("is_periodic")
    )
    candidate_runs = (
        skew_join_totals(runs, recurring_anchors, "anchor", runs.count())
        .groupBy(*join_keys)
        .agg(
            collect_set(struct("start", "n_bytes", "anchor", "anchor_bytes")).alias(
                "runs"
            )
        )
    )
    schema = "doc_id long, variant int, base int, data binary, n_bytes int, anchor long"
    return map_batches(
        pieces.join(candidate_runs, join_keys),
        _extract_run_fragments,
        f"{schema}, anchor_bytes long",
    )


def _extract_run_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "data"):
        data, offsets = byte_view(batch["data"])
        row_idx, runs = (
            owners(batch["runs"].value_lengths().to_numpy()),
            batch["runs"].flatten(),
        )
        starts = runs.field("start").to_numpy()
        n_bytes = runs.field("n_bytes").to_numpy()
        fragment_data = extract_byte_spans(
            data, offsets[row_idx] + starts, offsets[row_idx] + starts + n_bytes
        )
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in rows.KEY_COLUMNS}
            | {"base": batch["base"].to_numpy()[row_idx] + starts}
            | {"data": pa.array(fragment_data, batch["data"].type)}
            | {name: runs.field(name) for name in ("n_bytes", "anchor", "anchor_bytes")}
        )


def _estimate_num_tasks(fragments: DataFrame) -> int:
    return estimate_num_partitions(
        fragments, fragments.agg(F.sum("n_bytes")).first()[0] or 0, TASK_BYTES
    )


def _sort_and_compare(fragments: DataFrame, min_bytes: int) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            anchor_offsets = run_offsets(batch["anchor"].to_numpy())
            anchor_sizes = sums(
                pc.binary_length(batch["data"]).to_numpy(), anchor_offsets
            )
            for chunk in balanced_slices(anchor_sizes, _CHUNK_BYTES):
                yield _find_spans_in_batch(
                    batch[anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]],
                    min_bytes,
                )

    partitioned = fragments.select(*_PIECE_KEY_COLUMNS, "anchor", "data").repartition(
        _estimate_num_tasks(fragments), "anchor"
    )
    return map_batches(
        partitioned.sortWithinPartitions("anchor"), find_spans, _SPANS_SCHEMA
    )


def _find_spans_in_batch(fragments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the spans where adjacent suffix array entries share a prefix of ``min_bytes``."""
    data, offsets = byte_view(fragments["data"])
    repeated_positions = _repeated_positions(
        *sort_corpus_suffixes(data, offsets, min_bytes)
    )
    return _to_document_spans(
        fragments, offsets, *_positions_to_spans(repeated_positions, offsets, min_bytes)
    )


def _repeated_positions(positions: np.ndarray, is_equal: np.ndarray) -> np.ndarray:
    return np.concatenate([positions[:-1][is_equal], positions[1:][is_equal]])


def _positions_to_spans(
    positions: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets covered by each run of consecutive ``positions``."""
    is_selected = np.zeros(offsets[-1] + 1, bool)
    is_selected[positions] = True
    bounds = np.union1d(run_offsets(is_selected), offsets)
    starts, stops = (
        endpoints[is_selected[bounds[:-1]]] for endpoints in (bounds[:-1], bounds[1:])
    )
    return starts, stops + min_bytes - 1


def _to_document_spans(
    fragments: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.RecordBatch:
    """Convert spans of the concatenated fragments to document-relative ``_SPANS_SCHEMA`` rows."""
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = fragments["base"].to_numpy()[row_idx] - offsets[row_idx]
    span_columns = {"start": starts + shift, "stop": stops + shift}
    keys = {name: fragments[name].take(row_idx) for name in rows.KEY_COLUMNS}
    return pa.record_batch(
        keys | {name: values.astype(np.int32) for name, values in span_columns.items()}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    row_idx = owners(spans.value_lengths().fill_null(0).to_numpy())
    row_idx, starts, stops = merge_spans(
        row_idx, *(field.to_numpy() for field in spans.flatten().flatten())
    )
    offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    kept_texts = []
    for text, lo, hi in zip(texts.to_pylist(), offsets[:-1], offsets[1:], strict=True):
        kept_ranges = zip([0, *stops[lo:hi]], [*starts[lo:hi], len(text)], strict=True)
        kept_texts.append(b"".join(text[start:stop] for start, stop in kept_ranges))
    removed_spans = lists(to_struct_array(start=starts, stop=stops), offsets)
    return to_struct_array(
        removed_spans=removed_spans, kept=pa.array(kept_texts, pa.binary())
    )
