"""Source readers for a load. Each returns a *sheet*: ``line_seq`` plus eight string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import BatchRejectedError
from tillhouse.functions.cells import price_text, time_text
from tillhouse.sources.csv_sheet import read_csv_sheet
from tillhouse.sources.parquet import read_paths, without_wildcards
from tillhouse.tables import SHEET, WORKBOOK, Table


def _read_with_schema_check(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Read ``paths``, failing on missing columns, which Spark would read as nulls that overwrite stored values."""
    for path in paths:
        actual_columns = {
            name.lower() for name in spark.read.parquet(without_wildcards(path)).columns
        }
        if missing_columns := [
            name for name in table.columns if name not in actual_columns
        ]:
            raise BatchRejectedError(
                f"The sheet in {path} lacks the columns {', '.join(missing_columns)}."
            )
    return read_paths(spark, paths, table)


def read_text_sheet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a Parquet sheet whose source columns are already strings."""
    return _read_with_schema_check(spark, paths, SHEET)


def read_typed_sheet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a typed Parquet sheet as canonical strings, so that equal values produce equal checksums."""
    return _read_with_schema_check(spark, paths, WORKBOOK).withColumns(
        {
            "quantity": col("quantity").cast("string"),
            "invoice_date": time_text(col("invoice_date")),
            "unit_price": price_text(col("unit_price")),
            "customer_id": col("customer_id").cast("string"),
        }
    )


READERS = {"text": read_text_sheet, "typed": read_typed_sheet, "csv": read_csv_sheet}


@dataclass(frozen=True)
class Source:
    """A sheet's path or paths and its format, a key of ``READERS``. No I/O happens until ``read`` is called."""

    location: str | Sequence[str]
    kind: str = "text"

    @property
    def paths(self) -> list[str]:
        return (
            [self.location] if isinstance(self.location, str) else list(self.location)
        )

    @property
    def name(self) -> str:
        return ",".join(self.paths)

    def read(self, spark: SparkSession) -> DataFrame:
        return READERS[self.kind](spark, *self.paths)
