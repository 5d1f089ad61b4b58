"""Upsert micro-batches into plain Parquet tables and manage the queries that write them."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from deckvision.runtime import resolve_hadoop_path
from deckvision.sources.outputs import Commits

# Process the available data and stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Session config: how many further compactions a writer retains compacted commits for, as in-flight
# readers still need them. Applies only to commits that the writer itself wrote and compacted since
# it started. If unset, all commits are retained.
RETAINED_MERGES_CONF = "spark.deckvision.upserts.retainedMerges"

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertTable:
    """A merge-on-read table with one row per key, where each upsert appends a commit.

    Reads return the row with the highest ``precedence`` for each key, by default the latest one.
    Write cost is therefore proportional to the micro-batch size, and replays are idempotent.
    ``template_df`` is any DataFrame with the table's schema.

    Compaction is tiered: when a tier has too many commits, they are merged into one commit in the
    next tier. A row is rewritten once per tier, and recent commits are compacted without rewriting
    old ones.
    """

    MAX_OPEN_COMMITS = 15

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        key: Sequence[str],
        precedence: Column | None = None,
    ):
        self._commits = Commits(template_df.sparkSession, path)
        self._schema = template_df.schema
        self._key = list(key)
        self._precedence = col("commit") if precedence is None else precedence
        self._tiers: dict[int, int] | None = None
        self._written: set[int] = set()
        self._merges: list[list[int]] = []

    def _open_commits(self) -> dict[int, int]:
        """Return the tier of each commit not yet compacted into a later one, oldest first."""
        merge_markers = self._commits.markers("_MERGED-*")
        tiers = {}
        min_covered_id = math.inf
        for commit_id in reversed(self._commits.numbers()):
            if commit_id < min_covered_id:
                marker = merge_markers.get(commit_id, f"-{commit_id}-0")
                min_covered_id, tiers[commit_id] = map(int, marker.split("-")[1:])
        return dict(sorted(tiers.items()))

    def is_new(self) -> bool:
        return not self._commits.numbers()

    def versions(self) -> DataFrame:
        """Return all stored row versions, for readers that apply their own deduplication."""
        return self._commits.read(
            self._schema, list(self._tiers or self._open_commits())
        )

    def read(self) -> DataFrame:
        return self._winners(self.versions())

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in self._schema.names if name not in self._key)
        )
        deduped_df = versions_df.groupBy(*self._key).agg(
            max_by(value_struct, self._precedence).alias("_row")
        )
        return deduped_df.select(*self._key, "_row.*").select(*self._schema.names)

    def upsert(self, df: DataFrame) -> None:
        """Append the rows. Assumes a single writer, which lists commits once and caches them."""
        tiers = dict(self._tiers or self._open_commits())
        tiers[self._append(df.select(*self._schema.names))] = tier = 0
        while (
            len(ids_to_merge := [n for n in tiers if tiers[n] <= tier])
            > self.MAX_OPEN_COMMITS
        ):
            tier += 1
            merged_id = self._merge(ids_to_merge, tier)
            tiers = {
                n: commit_tier
                for n, commit_tier in tiers.items()
                if n not in ids_to_merge
            } | {merged_id: tier}
        self._tiers = tiers
        self._drop_expired()

    def _append(self, df: DataFrame) -> int:
        commit_id = self._commits.append(df)
        self._written.add(commit_id)
        return commit_id

    def _merge(self, commit_ids: list[int], tier: int) -> int:
        """Compact the newest commits into one, with a marker that makes readers skip them."""
        merged_id = self._append(
            self._winners(self._commits.read(self._schema, commit_ids))
        )
        self._commits.mark(
            self._commits.folder(merged_id), f"_MERGED-{commit_ids[0]}-{tier}"
        )
        self._merges.append(
            [commit_id for commit_id in commit_ids if commit_id in self._written]
        )
        self._written.difference_update(commit_ids)
        return merged_id

    def _drop_expired(self) -> None:
        spark = self._commits.spark
        retained_merges = spark.conf.get(RETAINED_MERGES_CONF, None)
        while retained_merges is not None and len(self._merges) > int(retained_merges):
            for commit_id in self._merges.pop(0):
                filesystem, commit_path = resolve_hadoop_path(
                    spark, self._commits.folder(commit_id)
                )
                filesystem.delete(commit_path, True)


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger: dict,
) -> StreamingQuery:
    """Start a checkpointed query passing each micro-batch's new and updated rows to ``write_batch``.

    State is stored in RocksDB unless the session configures another state store. Duplicates must be
    detected however late they arrive, so the state grows beyond what executor heaps can hold.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    unset_confs = [
        name for name in STATE_STORE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    try:
        for name in unset_confs:
            spark.conf.set(name, STATE_STORE_DEFAULTS[name])
        return writer.start()
    finally:
        for name in unset_confs:
            spark.conf.unset(name)


@dataclass(frozen=True)
class StreamingTable:
    """A table, the streaming queries that update it, and an optional quarantine for invalid rows."""

    table: UpsertTable
    queries: Sequence[StreamingQuery]
    quarantine: UpsertTable | None = None

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the queries to terminate, then read the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()
