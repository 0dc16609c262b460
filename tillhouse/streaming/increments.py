"""Read tables as streams and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse import files
from tillhouse.operators.frames import union_by_name
from tillhouse.session import create_scratch_folder, temporary_settings
from tillhouse.sources.parquet import without_wildcards
from tillhouse.tables import Table
from tillhouse.warehouse.store import TablePaths, Warehouse

Trigger = Mapping[str, object]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep a stream running instead.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# There is no watermark, so state is never evicted. It must therefore live on disk and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_URI_PATTERN = re.compile(r"(\w+:(?://[^/]*)?)/(.*)", re.DOTALL)


class MicroBatchChanges(NamedTuple):
    """Paths written by a micro-batch, by table, to be committed as replacements or appends."""

    replace: TablePaths | None = None
    append: TablePaths | None = None


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, max_files_per_trigger: int
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, using the schema of ``table`` plus an ``arrival`` column.

    ``arrival`` orders rows by file modification time, then file path, then row index within the file.
    """
    return _read_stream(spark, folder, table, maxFilesPerTrigger=max_files_per_trigger)


def read_backfill_stream(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    increment_bytes: int = 1 << 36,
) -> DataFrame:
    """Stream a stored table in place, in micro-batches of whole files totalling about ``increment_bytes``."""
    paths_by_fs: dict[str, list[str]] = {}
    for path in paths or [create_scratch_folder(spark, "empty")]:
        fs_uri, fs_path = _URI_PATTERN.fullmatch(
            files.qualify_path(spark, path)
        ).groups()
        # Escape twice: Hadoop strips one level of escaping from glob alternatives before matching them.
        paths_by_fs.setdefault(fs_uri, []).append(
            without_wildcards(without_wildcards(fs_path)).replace(",", r"\,")
        )
    patterns = (
        f"{fs_uri}/{{{','.join(fs_paths)}}}" for fs_uri, fs_paths in paths_by_fs.items()
    )
    return union_by_name(
        *(
            _read_stream(spark, pattern, table, maxBytesPerTrigger=increment_bytes)
            for pattern in patterns
        )
    )


def _read_stream(
    spark: SparkSession, pattern: str, table: Table, **rate_limits: int
) -> DataFrame:
    arrival = struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"
    )
    return (
        spark.readStream.schema(table.schema)
        .options(**rate_limits)
        .parquet(pattern)
        .withColumn("arrival", arrival)
    )


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], MicroBatchChanges],
    trigger: Trigger,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, calling ``write_batch`` on each micro-batch and committing its changes.

    The micro-batch id is committed atomically with the changes. If the stream fails before Spark updates its
    own checkpoint, the replayed micro-batch is detected and not applied again.

    ``state_partitions`` is fixed when the stream first starts, and defaults to the session's shuffle partitions.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        last_committed_id = warehouse.last_increment(name)
        if epoch_id > last_committed_id:
            warehouse.commit(*write_batch(batch_df), increments={name: epoch_id})
        elif epoch_id == last_committed_id:
            # Spark only saves streaming state once a micro-batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {name} is at increment {epoch_id}, but its tables at {last_committed_id}."
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with temporary_settings(spark, settings):
        return writer.start(checkpointLocation=f"{warehouse.folder}/streams/{name}")
