"""SparkSession helpers. Job results do not depend on these settings, so any session can be used."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a few dozen partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_count_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a wide transformation in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        shuffle_partitions,
        int(aqe_partitions or 0),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a default for a setting, unless the session already configures it.

    The default is reference-counted across threads and stays set until the last context exits.
    """
    with _ref_count_lock:
        is_configured = (spark, key) not in _default_ref_counts and spark.conf.get(
            key, None
        ) is not None
        if not is_configured:
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if not is_configured:
            with _ref_count_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)
