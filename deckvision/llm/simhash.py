"""Near-duplicate detection with SimHash (Charikar 2002), using a deletion-variant index.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. Treating that bit as a wildcard makes the two segments equal.
Each segment is therefore indexed under all its single-wildcard variants, candidate pairs are found
by joining on the variant, and the full fingerprints are then compared. Segments are twice as long
as exact matching would allow, which keeps false positives rare across billions of documents.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from deckvision.llm import rows
from deckvision.llm.arrays import run_offsets
from deckvision.llm.batches import make_text_udf, rebatch_by_key
from deckvision.llm.components import connected_components
from deckvision.llm.hot_keys import skew_join_totals
from deckvision.llm.staging import Stage, estimate_num_partitions, store, workspace
from deckvision.runtime import map_batches

SHINGLE_SEED = 42

# Fingerprint and edge tables are narrow, so they need fewer files than text tables.
ROWS_PER_FILE = 2**21


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return (doc_id, variant, fingerprint, component_id, is_first) for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked. component_id is the smallest
    doc_id in the connected component, and is_first flags that document. No match is lost: buckets
    with more than ``bucket_size`` fingerprints are re-indexed rather than truncated.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Rows that share an id are each grouped by their own text. Null ids are matched too but sort
    last, so component_id is null only if all ids in the component are null. Other columns are
    ignored, regardless of name. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 31"
        )
    fingerprint_col = fingerprint(rows.body(), shingle_words).alias("fingerprint")
    fingerprints = store(docs.select(rows.doc_id(), rows.variant(), fingerprint_col))
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), *rows.KEY_COLUMNS)
    n_rows = fingerprints.count()
    n_files = estimate_num_partitions(docs, n_rows, ROWS_PER_FILE)
    with workspace(docs, "simhash", n_files) as stage:
        # Collapse identical fingerprints into a single graph node.
        agg_exprs = F.min(sort_key).alias("first"), F.count("*").alias("count")
        nodes = stage(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
        edges = link_fingerprints(
            nodes.select("fingerprint"), max_distance, bucket_size, stage
        )
        roots = connected_components(edges, stage).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled_nodes = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        first_docs = labeled_nodes.groupBy("root").agg(F.min("first").alias("first"))
        groups = store(
            labeled_nodes.drop("first")
            .join(first_docs, "root")
            .drop("root")
            .coalesce(n_files)
        )
    return skew_join_totals(fingerprints, groups, "fingerprint", n_rows).select(
        *rows.KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, with all its columns.

    Ties between rows with the same id and text are broken by sorting their other columns as JSON.
    Only tied rows are ranked; all other duplicates are dropped by an anti-join on narrow keys.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(*rows.KEY_COLUMNS, "is_first").count()
    duplicate_keys = store(key_counts.filter("NOT is_first OR count > 1"))
    untied_docs = rows.anti_join_keys(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return untied_docs
    tiebreaker = struct(*(rows.column(name) for name in docs.columns if name != "text"))
    key_col = rows.unique_column_name(docs, "row_key")
    rank_col = rows.unique_column_name(docs, "place")
    join_keys = tied_keys.select(struct(*rows.KEY_COLUMNS).alias(key_col))
    tied_docs = docs.withColumn(key_col, rows.row_key()).join(
        join_keys, key_col, "semi"
    )
    rank = row_number().over(Window.partitionBy(key_col).orderBy(to_json(tiebreaker)))
    return untied_docs.union(
        tied_docs.withColumn(rank_col, rank)
        .filter(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long, by bitwise majority of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are space-joined and weighted
    by frequency. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(doc.lower().split(), shingle_words) for doc in texts.to_pylist()
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return make_text_udf(hash_texts, "long")(text.cast("binary"))


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bits = np.unpackbits(hashes[start : start + 2**15].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int, stage: Stage
) -> DataFrame:
    """Return edges (a, b) that connect all fingerprints within ``max_distance`` of each other.

    The index is self-joined by sorting on the variant. Tasks verify the candidate pairs in each
    bucket and emit only a spanning forest, so the output is linear in the bucket size.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            fingerprints = batch["fingerprint"].to_numpy()
            bucket_offsets = run_offsets(batch["bucket"].to_numpy())
            edges = np.unique(
                fingerprints[
                    _spanning_links(fingerprints, bucket_offsets, max_distance)
                ],
                axis=0,
            )
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    levels = _build_variant_indexes(
        distinct_fingerprints, max_distance // 2 + 1, bucket_size, stage
    )
    index = reduce(
        DataFrame.union, (level.select("bucket", "fingerprint") for level in levels)
    )
    sorted_index = index.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_batches(sorted_index, verify_candidates, "a long, b long")


def _build_variant_indexes(
    distinct_fingerprints: DataFrame, n_segments: int, bucket_size: int, stage: Stage
) -> Iterator[DataFrame]:
    """Yield (bucket, fingerprint) tables such that every near-duplicate pair shares a bucket.

    Near duplicates in an oversized bucket still differ in few of their ``free`` bits (those outside
    the segment). They are re-indexed on variants of those bits until too few remain to cause skew.
    """
    members = distinct_fingerprints.withColumns(
        {"bucket": lit(0).cast("long"), "free": _signed_long_literal(-1)}
    )
    free_masks = {2**64 - 1}
    while min(map(int.bit_count, free_masks)) >= 2 * n_segments:
        segment_masks = {
            free_mask: _segment_masks(free_mask, n_segments)
            for free_mask in sorted(free_masks)
        }
        segment_lookup = map_from_arrays(
            array(*map(_signed_long_literal, segment_masks)),
            array(
                *(
                    array(*map(_signed_long_literal, masks))
                    for masks in segment_masks.values()
                )
            ),
        )
        segments = members.withColumn(
            "segment", explode(segment_lookup[col("free")])
        ).withColumn("value", expr("fingerprint & segment"))
        # A variant covers two segment values, so one of them fills at least half an oversized bucket.
        value_counts = segments.groupBy("bucket", "segment", "value").count()
        hot_buckets = stage(
            _explode_variants(
                value_counts.filter(2 * col("count") > bucket_size)
            ).select("bucket")
        )
        index = _explode_variants(segments)
        if hot_buckets.isEmpty():
            yield index
            return
        yield index.join(hot_buckets, "bucket", "anti")
        to_reindex = _drop_redundant_buckets(index.join(hot_buckets, "bucket", "semi"))
        members = stage(
            to_reindex.selectExpr("bucket", "fingerprint", "free ^ segment AS free")
        )
        free_masks = {
            free_mask ^ segment
            for free_mask in segment_masks
            for segment in segment_masks[free_mask]
        }
    yield members


def _explode_variants(segments: DataFrame) -> DataFrame:
    """Emit one row per segment bit, bucketed by a hash of the value with that bit masked out."""
    exploded = segments.withColumn(
        "bit", explode(array(*(_signed_long_literal(1 << n) for n in range(64))))
    )
    bucket_id = xxhash64("bucket", expr("segment ^ bit"), expr("value & ~bit"))
    return exploded.filter("segment & bit != 0").withColumn("bucket", bucket_id)


def _drop_redundant_buckets(index: DataFrame) -> DataFrame:
    """Drop single-value buckets whose pairs are already covered by the lowest wildcard's bucket."""
    is_lowest_bit = expr("try_subtract(bit, 1) & segment <=> 0")
    is_needed = bool_or(is_lowest_bit) | (F.min("value") < F.max("value"))
    buckets = index.groupBy("bucket").agg(is_needed.alias("is_needed"))
    return index.join(buckets.filter("is_needed"), "bucket", "semi")


def _segment_masks(free_mask: int, n_segments: int) -> list[int]:
    bits = [1 << n for n in range(64) if free_mask >> n & 1]
    bounds = [len(bits) * i // n_segments for i in range(n_segments + 1)]
    return [sum(bits[bounds[i] : bounds[i + 1]]) for i in range(n_segments)]


def _signed_long_literal(mask: int) -> Column:
    return lit((mask + 2**63) % 2**64 - 2**63).cast("long")


def _spanning_links(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return index pairs that form a spanning forest of the near duplicates in each bucket."""
    sizes = np.diff(bucket_offsets)
    starts = np.repeat(bucket_offsets[:-1], sizes)
    stops = np.repeat(bucket_offsets[1:], sizes)
    bits = fingerprints.view(np.uint64)
    labels = np.arange(len(fingerprints))
    edges = []
    left = np.arange(len(fingerprints))
    for gap in count(1):
        left = left[left + gap < stops[left]]
        if not len(left):
            return np.array(edges, np.int64).reshape(-1, 2)
        matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance]
        for i in matches[labels[matches] != labels[matches + gap]].tolist():
            if labels[i] != labels[i + gap]:
                bucket_labels = labels[starts[i] : stops[i]]
                bucket_labels[bucket_labels == labels[i + gap]] = labels[i]
                edges.append((i, i + gap))
