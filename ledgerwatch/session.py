"""SparkSession creation and tuning, and a helper for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The models share many stages, such as netting; the default cache size of 100 would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # With ICU enabled, the first case conversion blocks each JVM for seconds while it builds the Unicode tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITION_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_BYPASS_MERGE_THRESHOLD_CONF = "spark.shuffle.sort.bypassMergeThreshold"


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("ledgerwatch").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    return tune_session_for_feeds(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Force skew join optimization even when it adds a shuffle, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")
    return spark


def tune_session_for_feeds(spark: SparkSession) -> SparkSession:
    """Apply ``tune_session`` and default to smaller input splits, since postings expand over 10x in memory."""
    if spark.conf.get(_MAX_PARTITION_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, "32m")
    return tune_session(spark)


def shuffle_buffers_rows(spark: SparkSession) -> bool:
    """Return whether shuffle writes buffer rows in memory. Spark streams them only up to the bypass merge threshold."""
    num_partitions = max(
        int(spark.conf.get(conf_key, None) or 0)
        for conf_key in _SHUFFLE_PARTITION_CONFS
    )
    return num_partitions > int(spark.conf.get(_BYPASS_MERGE_THRESHOLD_CONF, "200"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions in a thread pool so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
