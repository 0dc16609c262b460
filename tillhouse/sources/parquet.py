"""Read Parquet tables with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillhouse.tables import Table

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark treats ``path`` as a literal path."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def plain_path(uri: str) -> str:
    """Normalize and percent-decode a file URI.

    Spark reports files as encoded URIs in several formats, but expects decoded paths when reading.
    """
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"


def read_paths(spark: SparkSession, paths: Sequence[str], table: Table) -> DataFrame:
    """Read the literal ``paths`` with the schema of ``table``. Return an empty DataFrame if there are no paths."""
    if not paths:
        null_columns = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        return spark.range(0).selectExpr(*null_columns).where("false")
    return spark.read.schema(table.schema).parquet(*map(without_wildcards, paths))
