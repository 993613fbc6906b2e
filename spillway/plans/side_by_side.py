"""Run independent jobs side by side from the driver."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], T]], at_once: int) -> list[T]:
    """Results of the named jobs in their order, with up to ``at_once`` of them running at a time.

    Each job's stages carry its name and share a scheduler pool of that name, so under fair scheduling a long
    job leaves executors to the short ones.  The first exception of a job is raised after all have ended.
    """
    if at_once <= 1:
        return [job() for job in jobs.values()]

    def named(name: str, job: Callable[[], T]) -> Callable[[], T]:
        def run() -> T:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
            spark.sparkContext.setJobDescription(name)
            return job()

        return inheritable_thread_target(spark)(run)

    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(named(name, job)) for name, job in jobs.items()]
    return [r.result() for r in running]
