"""Named, timed pipeline steps. Independent steps run concurrently to share cluster resources."""

from __future__ import annotations

import contextvars
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENCY_SETTING = "spark.chartloom.concurrentSteps"
DEFAULT_CONCURRENCY = 12
_POLL_INTERVAL_SECONDS = 0.1

Result = TypeVar("Result")
log = logging.getLogger(__name__)

# Failures in the current thread's group of steps, shared across all nesting levels.
_failures: contextvars.ContextVar[list[BaseException]] = contextvars.ContextVar(
    "failures"
)


class StepFailedError(RuntimeError):
    """Raised when a step fails. ``step`` holds its name, and the original exception is chained."""

    def __init__(self, name: str):
        super().__init__(f"Stopped at step '{name}'")
        self.step = name


class StepCancelledError(RuntimeError):
    """Raised when a step is cancelled because another step failed."""


def raise_if_cancelled() -> None:
    """Raise ``StepCancelledError`` if a concurrent step has failed."""
    if _failures.get(None):
        raise StepCancelledError


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the block's duration, or raise ``StepFailedError`` with the step name if it fails."""
    start_time = time.monotonic()
    try:
        yield
    except StepFailedError:
        raise
    except Exception as error:
        raise StepFailedError(name) from error
    log.info("%s took %.1f s", name, time.monotonic() - start_time)


def run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently and return their results by name.

    Once a step fails, no other step starts or commits, and the Spark jobs of running steps are
    cancelled. The first failure is re-raised.
    """
    results: dict[str, Result] = {}
    failures = _failures.get([])
    sc = spark.sparkContext
    job_tag = f"chartloom-{uuid.uuid4().hex}"

    def run_step(name: str) -> None:
        _failures.set(failures)
        sc.addJobTag(job_tag)
        try:
            with step(name):
                raise_if_cancelled()
                results[name] = steps[name]()
        except BaseException as failure:
            failures.append(failure)

    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    with ThreadPoolExecutor(max_workers) as pool:
        pending_futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(run_step),
                name,
            )
            for name in steps
        ]
        # A step may be between Spark jobs when another fails, so keep cancelling until all finish.
        while pending_futures:
            try:
                pending_futures = wait(pending_futures, _POLL_INTERVAL_SECONDS).not_done
            except KeyboardInterrupt as interrupt:
                failures.append(interrupt)
            if failures:
                sc.cancelJobsWithTag(job_tag)
    if failures:
        raise failures[0]
    return {name: results[name] for name in steps}


def run_for_each(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Apply ``action`` to each name concurrently using ``run_steps``."""
    return run_steps(spark, {name: partial(action, name) for name in names})
