"""Spark session setup, configuration and concurrency helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. The adaptive (AQE) settings make Spark split a skewed join
# key across tasks, even if that adds a shuffle to the next stage.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load runs dozens of small plans. Cache their generated code, and avoid the overhead of
    # capturing the Python call site for each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session ID, setting name) to the original value and the list of active overrides.
_CHANGED_SETTINGS: dict[tuple[str, str], tuple[str | None, list[str]]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str = "starloom",
    settings: Mapping[str, str] | None = None,
    metastore: bool = True,
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``.

    With ``metastore``, warehouse tables are registered in the Hive metastore and persist across
    applications. Any job that continues from a previous run requires this.
    """
    builder = SparkSession.builder.appName(app_name)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small dimension loads use the task slots that a large fact load leaves idle. All
    actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Blocks in different threads may overlap; the original value is restored when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _SETTINGS_LOCK:
        for name, value in settings.items():
            previous_value = spark.conf.get(name, None)
            spark.conf.set(name, value)
            _CHANGED_SETTINGS.setdefault((session_id, name), (previous_value, []))[
                1
            ].append(value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name, value in settings.items():
                original_value, overrides = _CHANGED_SETTINGS[session_id, name]
                overrides.remove(value)
                if not overrides:
                    del _CHANGED_SETTINGS[session_id, name]
                restored_value = overrides[-1] if overrides else original_value
                if restored_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, restored_value)
