"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions for hot product or customer keys, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load compiles several hundred classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_setting_overrides: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Job results do not depend on this tuning."""
    builder = (
        SparkSession.Builder()
        .appName("tillhouse")
        .config(map={**SETTINGS, **(settings or {})})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    If blocks overlap across threads, the last one to exit restores the values saved by the first one to enter.
    """
    with _settings_lock:
        saved_values = _setting_overrides.setdefault(spark, {})
        for key, value in settings.items():
            saved_values.setdefault(key, []).append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                if (previous_value := saved_values[key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else a temporary one on Spark's default file system."""
    context = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        folder = configured_folder or _create_default_folder(spark)
        context.setCheckpointDir(folder)
    return configured_folder or context.getCheckpointDir()


def _create_default_folder(spark: SparkSession) -> str:
    parent = files.qualify_path(spark, "/tmp")
    if parent.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "The default file system is a local disk: set spark.checkpoint.dir to a shared folder."
        )
    return files.create_temporary_folder(spark, parent, "tillhouse")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    return files.create_temporary_folder(
        spark, get_shared_folder(spark), f"tillhouse-{label}"
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that a small job does not leave the cluster idle.

    Results are returned in submission order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
