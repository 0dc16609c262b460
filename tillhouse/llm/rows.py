"""Row keys that identify documents even when their ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

ROW_TYPE = "struct<doc_id: long, edition: long>"


def row_identity(*content_cols: str) -> Column:
    """Build ``row``, a null-safe join key made of ``doc_id`` and a hash of ``content_cols``."""
    content_hash = xxhash64(
        *content_cols, *(col(name).isNull() for name in content_cols)
    )
    return struct("doc_id", content_hash).cast(ROW_TYPE).alias("row")


def with_row_identity(documents: DataFrame, *content_cols: str) -> DataFrame:
    """Return the ``row`` key and a ``document`` struct holding all input columns.

    Nesting the input columns avoids name collisions with columns that operators add.
    """
    return documents.select(row_identity(*content_cols), struct("*").alias("document"))
