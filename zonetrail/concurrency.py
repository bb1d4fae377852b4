"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in parallel threads to make use of otherwise idle cores.

    The actions inherit the caller's job group and are cancelled with it. Waits for all of them
    to finish, then returns their results in order or raises the first error.
    """
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
