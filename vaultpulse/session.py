"""SparkSession setup for the CLI, and the configuration that jobs read or apply."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

# These settings do not affect results. Skew handling relies on adaptive query execution, which is on by default.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across jobs and batches, and keep plan descriptions short since the Spark UI is off.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

# Library-specific settings. BROADCAST_BYTES is the broadcast threshold for lookup tables. BATCH_BYTES is the
# micro-batch size for processing a backlog, which caps the work lost on failure.
BROADCAST_BYTES = "spark.vaultpulse.broadcastBytes"
BATCH_BYTES = "spark.vaultpulse.batchBytes"
_DEFAULT_LIMITS = {BROADCAST_BYTES: 64 * 2**20, BATCH_BYTES: 256 * 2**30}

CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_JOB_SETTINGS = {
    # Let each task write several output partitions concurrently instead of sorting by the partition columns.
    CONCURRENT_WRITERS: "8",
    # The JVM does not JIT-compile methods above this size, which code for a 39-column export easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches fall back to sort-based aggregation above this many groups per task; Spark's default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Unlike Spark's default, this type has Parquet statistics, which enables data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Files are cheap to open in local mode, so even small ones are worth splitting across cores.
_LOCAL_JOB_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. `master` defaults to the one set by `spark-submit`."""
    with suppress(PySparkRuntimeError):
        return SparkSession.active()
    builder = SparkSession.builder.appName("vaultpulse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set by the user or an enclosing context.

    Threads may share a session, so settings are reference-counted and unset when the last context using them exits.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def job_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that applies the job write defaults to any session. They only affect performance."""
    local_settings = _LOCAL_JOB_SETTINGS if is_local_session(spark) else {}
    return default_settings(
        spark, {**_JOB_SETTINGS, **local_settings, **(extra_settings or {})}
    )
