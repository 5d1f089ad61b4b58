"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deckvision.llm import queries, simhash
from deckvision.llm.components import connected_components
from deckvision.llm.staging import store
from deckvision.runtime import create_local_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    saved,
    count_row_occurrences,
)
from tests.support.tables import get_executed_plan


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_components(nodes, is_linked) -> set[frozenset]:
    components = set()
    for node in nodes:
        adjacent = {
            component
            for component in components
            if any(is_linked(node, other) for other in component)
        }
        components = components - adjacent | {frozenset({node}).union(*adjacent)}
    return components


def within_hamming_distance(distance: int):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance


def rows_with_duplicates() -> list[tuple]:
    base_text = prose(3000, 5)
    near_duplicates = [
        (doc_id, f"{base_text} {prose(doc_id, doc_id)}") for doc_id in range(1, 30)
    ]
    return (
        near_duplicates
        + [(40, "ONE"), (41, "é"), (42, "É"), (43, prose(60, 1))]
        + edge_case_rows()
    )


def test_groups_match_brute_force(spark, tmp_path):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows_with_duplicates()
    ]
    groups = reference_components(
        {fingerprint for _, fingerprint in rows}, within_hamming_distance(3)
    )
    assert max(map(len, groups)) > 3
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(i for i, fp in rows if fp in group and i is not None),
        )
        for group in groups
        for doc_id, fingerprint in rows
        if fingerprint in group
    ]
    data_dir = saved(tmp_path, documents=documents(spark, rows_with_duplicates()))
    assert count_row_occurrences(
        queries.simhash_components(spark, data_dir)
    ) == count_row_occurrences(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, tiny_data):
    docs = queries.read_table(spark, tiny_data, "documents")
    plan = get_executed_plan(simhash.drop_near_duplicates(docs))
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan


def test_keeps_one_complete_row_per_group(spark):
    rows = edge_case_rows() + [(7, prose(70, 3).encode().upper().decode())]
    docs = documents(spark, rows + [(1005, prose(70, 4))])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    dropped_rows = {(1002, ""), rows[2], (None, None), (1005, prose(70, 3))}
    assert deduplicated_df.columns == docs.columns
    assert count_row_occurrences(
        deduplicated_df, "doc_id", "text"
    ) == count_row_occurrences(set(rows) - dropped_rows)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 2048), (3, 24), (0, 2048), (5, 100)]
)
def test_connectivity_is_preserved_with_skewed_buckets(spark, distance, bucket_size):
    rng, fingerprints = random.Random(distance), set()
    for bit_range in (range(64), range(32), range(40, 52)):
        centre = rng.getrandbits(64)
        for _ in range(120):
            flipped_bits = rng.sample(bit_range, rng.randint(1, 6))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = create_local_table(spark, zip(fingerprints), "fingerprint long")
    edges_df = simhash.link_fingerprints(fingerprints_df, distance, bucket_size, store)
    edges = set(map(frozenset, edges_df.distinct().collect()))
    assert all(within_hamming_distance(distance)(*edge) for edge in edges)
    assert reference_components(
        fingerprints, lambda *pair: {*pair} in edges
    ) == reference_components(fingerprints, within_hamming_distance(distance))


def test_shared_segment_does_not_create_oversized_bucket(spark):
    fingerprints_df = spark.range(300).selectExpr(
        "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    for index_df in simhash._build_variant_indexes(fingerprints_df, 2, 64, store):
        assert index_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 64


def test_long_chain_and_star_graph_form_two_components(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (2000, 2000),
    ]
    roots = connected_components(
        create_local_table(spark, edges, "a long, b long"), store
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in (*range(501, 900), 999)
    ]
    assert count_row_occurrences(roots) == count_row_occurrences(expected)
