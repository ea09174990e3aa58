"""SparkSession setup and concurrent job execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# These settings do not affect results, so the library also works with an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The churn stream holds state for every system, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, overridden by `settings`.

    If `master` is omitted, it comes from spark-submit or Spark's defaults.
    """
    builder = SparkSession.builder.appName("snaplens").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Actions inherit the caller's active `Scratch` context and job group, so cancelling the group cancels them too.
    """
    thread_wrapper = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        actions = map(thread_wrapper, actions) if callable(thread_wrapper) else actions
        futures = [pool.submit(copy_context().run, action) for action in actions]
        return [future.result() for future in futures]
