"""Utilities for checkpointing intermediate results and running Spark jobs concurrently."""

from __future__ import annotations

import atexit
import re
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import cached_property
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import InvalidParameterError
from cohortwise.storage import Storage

MAX_CONCURRENT_JOBS = 16
CANCEL_INTERVAL_SECONDS = 0.2

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave it unset. It then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise InvalidParameterError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cohortwise-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not (
            active_dir
            and Storage(spark, checkpoint_dir).holds(checkpoint_dir, active_dir)
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(path).rstrip("/")
        if path
        else f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count before compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would coalesce these into too few tasks.
    """
    spark = rows.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *keys)


def concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle.

    The first failure cancels the remaining jobs and is raised once they have stopped.
    """
    sc = spark.sparkContext
    job_tag = f"cohortwise-{uuid.uuid4().hex}"

    def run_with_tag(job: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each job separately so its thread gets its own copy of the caller's local properties.
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for key, job in jobs.items()
        }
        done, pending = wait(futures.values(), return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, CANCEL_INTERVAL_SECONDS).not_done
    return {key: future.result() for key, future in futures.items() if future in done}


class locked_cached_property(cached_property):
    """A thread-safe cached property. Concurrent callers block until the first one computes it."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
