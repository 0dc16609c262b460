"""Store a tokenized corpus in Parquet, laid out for predicate pushdown and column pruning.

``<folder>/documents`` has one file per shard, range-partitioned by ascending ``doc_id``. Token ids are stored in a
list column alongside small offset and metadata columns. ``<folder>/shards`` holds each shard's offset in the global
token stream. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import Batches, RaggedArray, map_partitions
from tillhouse.llm.tokenizing import Encoder
from tillhouse.operators.lookup import lookup
from tillhouse.sources.parquet import without_wildcards

# Parquet's writer uses DELTA_BINARY_PACKED for integers in format version 2 when dictionary encoding is disabled.
_ENCODINGS = {
    "dictionary": {
        "parquet.enable.dictionary": "true",
        "parquet.dictionary.page.size": str(4 << 20),
    },
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet writer settings. The sizes set the granularity of skipping by row group statistics and page index."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def options(self) -> dict[str, str]:
        return _ENCODINGS[self.encoding] | {
            "compression": "zstd",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            # Rows are large and vary in size, so the writer must check the size limits after every row.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "1",
        }


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: Encoder,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Write the token ids of each ``text``, plus ``end_id``, in ascending ``doc_id`` order. The folder must be new.

    The columns listed in ``metadata`` are stored in a struct of that name, and others are dropped. Null text is
    treated as empty. A null ``doc_id`` sorts first, and ties on ``doc_id`` are broken by a hash of the text.
    """
    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    sort_keys = [col("doc_id"), col("tie")]
    sorted_df = (
        documents.select(
            col("doc_id").cast("long"),
            *metadata_cols,
            "text",
            xxhash64("text").alias("tie"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("shard"), "*")
        .drop("tie")
    )
    token_fields = StructType.fromDDL(
        "shard_start long, shard_end long, token_ids array<int>"
    )
    schema = StructType([*sorted_df.drop("text").schema, *token_fields])
    encoded_df = map_partitions(
        sorted_df, _encode_shard, schema, tokenizer=tokenizer, end_id=end_id
    )
    encoded_df.write.options(**layout.options()).parquet(f"{folder}/documents")

    sizes = (
        _read(documents.sparkSession, folder, "documents")
        .groupBy("shard")
        .agg(F.max("shard_end").alias("size"))
    )
    tokens_before = F.sum("size").over(Window.orderBy("shard")) - col("size")
    sizes.withColumn("tokens_before", tokens_before).write.parquet(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``token_ids`` and any ``metadata``.

    Filters on ``doc_id`` or the metadata are pushed down to the scan, and ``token_ids`` is pruned when unused.
    """
    return _with_global_offsets(
        _read(spark, folder, "documents"), _read(spark, folder, "shards")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Return the rows of ``read_token_store`` clipped to the global token range ``[start, end)``."""
    shards = _read(spark, folder, "shards")
    shard_offset = struct("shard", "tokens_before")
    overlapping = shards.where(
        (col("tokens_before") < end) & (col("tokens_before") + col("size") > start)
    )
    first, last = overlapping.agg(F.min(shard_offset), F.max(shard_offset)).first()
    in_range = lit(False)
    if first and start < end:
        shard = col("shard")
        in_range = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (col("shard_end") > start - first.tokens_before))
            & ((shard < last.shard) | (col("shard_start") < end - last.tokens_before))
        )
    clipped_start = greatest("start", lit(start))
    n_tokens = least(col("start") + col("n_tokens"), lit(end)) - clipped_start
    token_ids = F.slice(
        "token_ids",
        (clipped_start - col("start") + 1).cast("int"),
        n_tokens.cast("int"),
    )
    documents = _with_global_offsets(
        _read(spark, folder, "documents").where(in_range), shards
    )
    return documents.withColumns(
        {"start": clipped_start, "n_tokens": n_tokens, "token_ids": token_ids}
    )


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(without_wildcards(f"{folder}/{table}"))


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    return lookup(documents, shards, "shard").selectExpr(
        "doc_id",
        "tokens_before + shard_start AS start",
        "shard_end - shard_start AS n_tokens",
        *(name for name in ("token_ids", "metadata") if name in documents.columns),
    )


def _encode_shard(
    batches: Batches, tokenizer: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        ids = tokenizer.encode(batch["text"]).followed_by(end_id)
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        columns |= {
            "shard_start": offset + ids.offsets[:-1],
            "shard_end": offset + ids.offsets[1:],
        }
        yield pa.record_batch(
            columns
            | {
                "token_ids": RaggedArray(
                    ids.values.view(np.int32), ids.offsets
                ).to_lists()
            }
        )
        offset += len(ids.values)
