"""Shuffle and execution memory metrics for completed jobs, read from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class Costs:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Costs]:
    """Collect metrics for the jobs run inside the block. The yielded `Costs` is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    costs = Costs()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield costs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    for stage in map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    ):
        costs.shuffled_rows += stage.shuffleWriteRecords()
        costs.shuffled_bytes += stage.shuffleWriteBytes()
        costs.task_memory += stage.peakExecutionMemory()
