"""Materialize intermediate results as Parquet in the shared folder.

Like a checkpoint, a materialized table survives executor loss. Unlike a checkpoint, it supports column pruning and
gives Spark size statistics for planning downstream joins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse import files
from tillhouse.session import (
    create_scratch_folder,
    get_shared_folder,
    temporary_settings,
)
from tillhouse.sources.parquet import without_wildcards

Materializer = Callable[[DataFrame], DataFrame]

# Once a result is materialized, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back. The table lasts until the application ends."""
    return _materialize_parquet(df, create_scratch_folder(df.sparkSession, "table"))


@contextmanager
def work_tables(spark: SparkSession, **options: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that uses these Parquet ``options``. Its tables are deleted on exit."""
    with files.temporary_folder(
        spark, get_shared_folder(spark), "tillhouse-work"
    ) as folder:
        yield lambda df: _materialize_parquet(df, folder, **options)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files as soon as it completes."""
    return temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def _materialize_parquet(df: DataFrame, folder: str, **options: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS | options).parquet(path)
    return spark.read.schema(df.schema).parquet(without_wildcards(path))
