"""A warehouse of Parquet tables in one folder, with a versioned manifest that lists the current data files."""

from __future__ import annotations

import copy
import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse import files
from tillhouse.operators.upsert import highest_key
from tillhouse.session import temporary_settings
from tillhouse.sources.parquet import read_paths
from tillhouse.tables import WAREHOUSE_TABLES, Table

TablePaths = Mapping[Table, Sequence[str]]

# Snappy cannot compress the hex checksums in these tables; zstd halves the file size and is no slower.
_COMPRESSION = "zstd"
# Keeping one writer open per outcome lets a task write partitioned output without sorting or spilling rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job publishes a version first. A warehouse supports one writer at a time."""


class Warehouse:
    """A snapshot of the warehouse in ``folder``, as of opening it or this instance's last commit.

    Rows are written to a new folder and become visible only when ``commit`` records that folder in a new manifest.
    Commits are therefore atomic across tables, a failed job exposes no partial writes, and no file is ever
    overwritten or deleted while a reader is using it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._lock = threading.Lock()
        if not self.exists(spark, folder):
            raise FileNotFoundError(f"There is no warehouse in {folder}.")
        self._version = json.loads(
            files.read_text(
                spark, _version_path(folder, _find_latest_version(spark, folder))
            )
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, _version_path(folder, 0))

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, existing_paths: TablePaths | None = None
    ) -> Warehouse:
        """Open the warehouse in ``folder``, creating it with all its tables if it does not exist.

        New tables are empty, except those in ``existing_paths``: they reference the Parquet data at the given paths,
        which is never copied or modified.
        """
        if not cls.exists(spark, folder):
            tables = {table: [] for table in WAREHOUSE_TABLES}
            for table, paths in (existing_paths or {}).items():
                tables[table] = [files.qualify_path(spark, path) for path in paths]
            _publish_version(
                spark,
                folder,
                {
                    "number": 0,
                    "tables": _build_manifest_entries(tables),
                    "increments": {},
                },
            )
        return cls(spark, folder)

    def reopen(self) -> Warehouse:
        """Return a new instance at the latest version, including commits from other jobs."""
        return Warehouse(self.spark, self.folder)

    def preview(self, replace: TablePaths) -> Warehouse:
        """Return a snapshot that reads as if ``replace`` had been committed. Do not commit through it."""
        view = copy.copy(self)
        view._version = self._version | {
            "tables": self._version["tables"] | _build_manifest_entries(replace)
        }
        return view

    @property
    def version(self) -> int:
        return self._version["number"]

    def tables(self) -> list[Table]:
        """Return the definition (name, columns and key) of every table in this version."""
        return [
            Table(name, entry["columns"], tuple(entry["key"]))
            for name, entry in self._version["tables"].items()
        ]

    def paths(self, table: Table) -> list[str]:
        """Return the data files and folders that make up ``table``."""
        return list(self._version["tables"].get(table.name, {}).get("paths", ()))

    def read(self, table: Table) -> DataFrame:
        return read_paths(self.spark, self.paths(table), table)

    def highest_key(self, table: Table) -> Column:
        """Return the maximum surrogate key of ``table``, or 0 if it is empty.

        The latest files nearly always contain it, so using their maximum as a lower bound lets the scan skip
        older files based on their Parquet statistics.
        """
        df, paths = self.read(table), self.paths(table)
        if len(paths) > 1:
            latest_df = read_paths(self.spark, paths[-1:], table)
            lower_bound = latest_df.agg(
                coalesce(F.max(table.surrogate), lit(-(2**63)))
            ).scalar()
            df = df.where(col(table.surrogate) >= lower_bound)
        return highest_key(df, table)

    def register_views(self) -> None:
        """Register every table in this version, including published reports, as a temp view for ``spark.sql``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def write(self, table: Table, df: DataFrame) -> str:
        """Write ``df`` cast to the schema of ``table``. The data is not visible until the returned path is committed."""
        folder = self._new_folder(table)
        cast_exprs = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        df.selectExpr(*cast_exprs).write.parquet(folder, compression=_COMPRESSION)
        return folder

    def write_apart(
        self,
        table: Table,
        df: DataFrame,
        outcomes: Sequence[str],
        sort_columns: Sequence[str] = (),
    ) -> list[list[str]]:
        """Write ``df`` in one pass to a new folder under ``table``, partitioned by ``outcome``.

        Returns a list of paths for each of ``outcomes``, empty if it has no rows. Each file is sorted by ``sort_columns``.
        """
        folder = self._new_folder(table)
        writer = (df.sortWithinPartitions(*sort_columns) if sort_columns else df).write
        with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(folder, partitionBy="outcome", compression=_COMPRESSION)
        paths = (f"{folder}/outcome={outcome}" for outcome in outcomes)
        return [[path] if files.exists(self.spark, path) else [] for path in paths]

    def commit(
        self,
        replace: TablePaths | None = None,
        append: TablePaths | None = None,
        increments: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically publish written paths, replacing or appending to each table's data.

        ``increments`` records stream progress in the same commit, keyed by stream name.
        """
        with self._lock:
            extended_paths = {
                table: [*self.paths(table), *paths]
                for table, paths in (append or {}).items()
            }
            manifest = {
                "number": self._version["number"] + 1,
                "tables": self._version["tables"]
                | _build_manifest_entries({**(replace or {}), **extended_paths}),
                "increments": {**self._version["increments"], **(increments or {})},
            }
            _publish_version(self.spark, self.folder, manifest)
            self._version = manifest

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the contents of ``table`` with ``df``, which may be derived from the table itself."""
        self.commit(replace={table: [self.write(table, df)]})

    def last_increment(self, stream_name: str) -> int:
        """Return the number of the last increment committed by ``stream_name``, or -1 if there is none."""
        return self._version["increments"].get(stream_name, -1)

    def _new_folder(self, table: Table) -> str:
        return f"{self.folder}/{table.name}/{uuid.uuid4().hex}"


def _build_manifest_entries(table_paths: TablePaths) -> dict[str, dict]:
    return {
        table.name: {
            "columns": dict(table.columns),
            "key": table.key,
            "paths": list(paths),
        }
        for table, paths in table_paths.items()
    }


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:012d}.json"


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by binary search. Versions are numbered without gaps, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _version_path(folder, version))

    upper_bound = next(2**power for power in count() if is_missing(2**power))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing) - 1
    )


def _publish_version(spark: SparkSession, folder: str, manifest: dict) -> None:
    try:
        files.create_text(
            spark,
            _version_path(folder, manifest["number"]),
            json.dumps(manifest, indent=1),
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"Another job has changed the warehouse in {folder}."
        ) from error
