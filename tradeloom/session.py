"""Spark session setup and configuration helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.tradeloom.heavyKeyRows"
BROADCAST_BYTES_CONF = "spark.tradeloom.broadcastBytes"
TASK_ROWS_CONF = "spark.tradeloom.taskRows"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName("tradeloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config of `spark` to a new session and apply `settings` without affecting the caller's other queries."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is always processed by a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "25000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes to broadcast for a single join, or -1 if disabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        -1
        if broadcast_disabled
        else int(spark.conf.get(BROADCAST_BYTES_CONF, str(16 * 2**20)))
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks needed to sort or group `row_count` rows within the per-task row limit."""
    return math.ceil(row_count / int(spark.conf.get(TASK_ROWS_CONF, "500000")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
