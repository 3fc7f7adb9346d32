"""Submit independent Spark jobs concurrently."""

import contextvars
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in submission order.

    This lets small jobs use cores that a large one leaves idle. If a step fails, the other steps' jobs are cancelled
    and its exception is re-raised.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_step(step: Callable[[], object]) -> object:
        sc.addJobTag(job_tag)
        return step()

    with ThreadPoolExecutor(len(steps)) as pool:
        # Each thread gets its own copy of the caller's job group, tags and scratch scope.
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(run_step),
                step,
            )
            for step in steps
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            _, pending = wait(pending, timeout=1)
    for future in done:
        future.result()
    return [future.result() for future in futures]
