"""SparkSession factory with settings tuned for the catalogsift jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code for identical stages across iterations and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM lowercases text several times faster than ICU. Keep ICU enabled in a Turkish locale.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Listing a few thousand directories on the driver is faster than scheduling a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # A loopback TCP connection to a Python worker can stall, and local tasks are not retried.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.ui.showConsoleProgress": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state grows with the number of hits, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Kill unresponsive Python workers so that their tasks fail and are retried.
    "spark.python.worker.idleTimeoutSeconds": "600",
    "spark.python.worker.killOnIdleTimeout": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for ``master``, defaulting to the cluster set by ``spark-submit``.

    No job requires these settings, so any other session also works.
    """
    mode_settings = (
        LOCAL_SETTINGS if master is not None and is_local(master) else CLUSTER_SETTINGS
    )
    conf = SETTINGS | mode_settings | dict(settings or {})
    builder = SparkSession.builder.appName("catalogsift").config(map=conf)
    return (builder if master is None else builder.master(master)).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` selects local mode, where all tasks run in the driver process."""
    return master == "local" or master.startswith("local[")
