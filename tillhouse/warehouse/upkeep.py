"""Table maintenance between loads: compact small files and find unreferenced folders."""

from __future__ import annotations

from tillhouse import files
from tillhouse.sources.parquet import read_paths, without_wildcards
from tillhouse.tables import Table
from tillhouse.warehouse.store import Warehouse


def compact(
    warehouse: Warehouse, table: Table, threshold_bytes: int = 16 << 20
) -> None:
    """Compact the files of ``table`` smaller than ``threshold_bytes`` into fewer, larger files sorted by key.

    Other files are left unchanged. Every load and stream increment adds files, often small ones with overlapping
    key ranges.
    """
    spark = warehouse.spark
    files_df = spark.read.load(
        [without_wildcards(path) for path in warehouse.paths(table)], "binaryFile"
    )
    file_sizes = dict(files_df.select("path", "length").collect())
    small_files = {path for path, size in file_sizes.items() if size < threshold_bytes}
    if len(small_files) > 1:
        compacted_path = warehouse.write(
            table, read_paths(spark, sorted(small_files), table).orderBy(*table.key)
        )
        warehouse.commit(
            replace={table: [*sorted(file_sizes.keys() - small_files), compacted_path]}
        )


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return data folders not referenced by the current version, left by earlier versions or failed jobs.

    Nothing is removed here. They are safe to delete once no job is writing and no reader has an older version open.
    """
    referenced_folders = {
        "/".join(path.removeprefix(f"{warehouse.folder}/").split("/")[:2])
        for table in warehouse.tables()
        for path in warehouse.paths(table)
    }
    return [
        f"{warehouse.folder}/{table.name}/{name}"
        for table in warehouse.tables()
        for name in files.list_names(
            warehouse.spark, f"{warehouse.folder}/{table.name}"
        )
        if f"{table.name}/{name}" not in referenced_folders
    ]
