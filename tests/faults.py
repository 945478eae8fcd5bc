"""Fault injection that simulates executor loss by dropping the shuffle output of running jobs."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from settlekit.session import temporary_settings

# Disable auto-broadcast and AQE coalescing to keep the shuffles and task counts of large tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once per job, forcing Spark to recompute it.

    Fails if no stage was retried, since the block would not have exercised recovery.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    faulted_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - faulted_job_ids:
                faulted_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with temporary_settings(spark, LARGE_SCALE_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stages = (
        tracker.getStageInfo(n)
        for job_id in faulted_job_ids
        for n in tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage was retried"
