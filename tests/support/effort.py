"""Collect task metrics for a workload from Spark's status store."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class WorkloadMetrics:
    rows_moved: int
    most_rows_dealt_to_a_task: int
    rows_read: int


def measure_workload(
    spark: SparkSession, workload: Callable[[], object]
) -> WorkloadMetrics:
    """Run a workload and return its metrics. A row counts as moved on every shuffle or write."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        workload()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    rows_moved = max_shuffle_rows_read = rows_read = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics().get()
            rows_moved += metrics.shuffleWriteMetrics().recordsWritten()
            rows_moved += metrics.outputMetrics().recordsWritten()
            max_shuffle_rows_read = max(
                max_shuffle_rows_read, metrics.shuffleReadMetrics().recordsRead()
            )
            rows_read += metrics.inputMetrics().recordsRead()
    return WorkloadMetrics(rows_moved, max_shuffle_rows_read, rows_read)
