"""Simulate shuffle output loss in a local session, as happens when a cluster loses a worker."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failed attempts.
MAX_LOSSES_PER_JOB = 2
POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_stages: int = 5) -> Iterator[None]:
    """Report the only worker as lost to the scheduler each time `every_stages` map stages complete.

    On exit, assert that at least one stage's output was observed to be complete, then lost, then recomputed.
    """
    context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    output_tracker = context.env().mapOutputTracker()
    baseline_shuffle_id = context.newShuffleId()
    losses_per_job = Counter()
    stop_event = Event()
    completed, lost, recomputed = [], set(), set()

    def is_complete(shuffle_id: int) -> bool:
        missing = output_tracker.findMissingPartitions(shuffle_id)
        return missing.isDefined() and missing.get().isEmpty()

    def inject_worker_loss() -> None:
        active_job_ids = status_tracker.getActiveJobsIds()
        if all(
            losses_per_job[job_id] < MAX_LOSSES_PER_JOB for job_id in active_job_ids
        ):
            losses_per_job.update(active_job_ids)
            context.dagScheduler().workerRemoved("worker", host, "lost for a test")

    def monitor_shuffles() -> None:
        while not stop_event.wait(POLL_SECONDS):
            registered = {
                int(shuffle_id)
                for shuffle_id in output_tracker.shuffleStatuses()
                .keys()
                .mkString(" ")
                .split()
            }
            for shuffle_id in sorted(
                sid
                for sid in registered.difference(completed)
                if sid > baseline_shuffle_id
            )[-every_stages:]:
                if is_complete(shuffle_id):
                    completed.append(shuffle_id)
                    if len(completed) % every_stages == 0:
                        inject_worker_loss()
            for shuffle_id in () if recomputed else completed[-every_stages:]:
                if not is_complete(shuffle_id):
                    lost.add(shuffle_id)
                elif shuffle_id in lost:
                    recomputed.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        monitor_future = pool.submit(monitor_shuffles)
        try:
            yield
        finally:
            stop_event.set()
        monitor_future.result()
    assert recomputed, "No stage had to be run again"
