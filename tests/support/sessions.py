"""Helpers for creating test Spark sessions and reading job group metrics from their event logs."""

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_event_log_session(log_dir: str, parallelism: int = 4) -> SparkSession:
    """Create a session that writes its event log to ``log_dir``, which must not exist yet."""
    log_path = Path(log_dir).resolve()
    log_path.mkdir()
    spark_conf = {
        "spark.default.parallelism": parallelism,
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "3g",
        "spark.ui.enabled": False,
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": log_path.as_uri(),
        "spark.eventLog.compress": False,
        "spark.eventLog.rolling.enabled": False,
    }
    return SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()


@dataclass(frozen=True)
class TransferMetrics:
    shuffled_bytes: int
    largest_result_bytes: int


def read_transfer_metrics(log_dir: str, job_group: str) -> TransferMetrics:
    """Return a job group's total shuffle write bytes and largest task result size.

    ``log_dir`` must hold the log of a stopped session from ``create_event_log_session``.
    """
    (log_file,) = Path(log_dir).glob("local-*")
    events = list(map(json.loads, log_file.read_text().splitlines()))
    jobs = [e for e in events if e["Event"] == "SparkListenerJobStart"]
    group_jobs = [
        job for job in jobs if job["Properties"].get("spark.jobGroup.id") == job_group
    ]
    stage_ids = {stage_id for job in group_jobs for stage_id in job["Stage IDs"]}
    task_metrics = [
        e["Task Metrics"]
        for e in events
        if "Task Metrics" in e and e["Stage ID"] in stage_ids
    ]
    return TransferMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        max(task["Result Size"] for task in task_metrics),
    )
