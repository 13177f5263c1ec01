"""Create and tune Spark sessions. The library works with any session and restores its config."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Values requested by active `default_setting` contexts, keyed by session and config key.
_conf_requests: dict[tuple[SparkSession, str], list[int | bool]] = {}
_conf_requests_lock = threading.Lock()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the session's target parallelism, even if its executors have not started yet."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int | bool) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    If concurrent threads request different values, the lowest applies.
    """
    registered = _request_conf(spark, key, value)
    try:
        yield
    finally:
        if registered:
            _release_conf(spark, key, value)


def _request_conf(spark: SparkSession, key: str, value: int | bool) -> bool:
    with _conf_requests_lock:
        if (spark, key) not in _conf_requests and spark.conf.get(key, None) is not None:
            return False
        _conf_requests.setdefault((spark, key), []).append(value)
        spark.conf.set(key, min(_conf_requests[spark, key]))
        return True


def _release_conf(spark: SparkSession, key: str, value: int | bool) -> None:
    with _conf_requests_lock:
        _conf_requests[spark, key].remove(value)
        if _conf_requests[spark, key]:
            spark.conf.set(key, min(_conf_requests[spark, key]))
        else:
            del _conf_requests[spark, key]
            spark.conf.unset(key)
