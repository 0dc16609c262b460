"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

For each batch, the ledger folder stores signed per-document entries and a snapshot of the resulting totals. Both
become visible once a small file in ``commits`` references them. That file also lists all committed batch ids, so a
batch that is redelivered, or retried after a partial failure, is counted exactly once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse import files
from tillhouse.llm.arrays import Batches, map_partitions
from tillhouse.llm.tokenizing import Encoder
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import work_tables
from tillhouse.sources.parquet import without_wildcards

INSERT = "insert"
REVISE = "revise"
DELETE = "delete"
GROUP_COLUMNS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(
    documents: DataFrame,
    tokenizers: Mapping[str, Encoder],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document and ``tokenizer`` version with ``n_tokens``, which is 0 for null or empty ``text``.

    ``doc_id``, ``source``, ``lang`` and ``extra_cols`` are passed through unchanged. Other columns are dropped.
    """
    input_df = documents.select("doc_id", "source", "lang", *extra_cols, "text")

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for version, tokenizer in tokenizers.items():
                labelled = batch.drop_columns("text").append_column(
                    "tokenizer", pa.repeat(version, len(batch))
                )
                yield labelled.append_column(
                    "n_tokens", pa.array(tokenizer.encode(batch["text"]).lengths)
                )

    schema = StructType(
        [
            *input_df.drop("text").schema,
            *StructType.fromDDL("tokenizer string, n_tokens long"),
        ]
    )
    return map_partitions(input_df, count_partition_tokens, schema)


class TokenLedger:
    """A single-writer ledger stored in ``folder``, which need not exist yet. Concurrent commits are rejected."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._batches())

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per source, language and tokenizer, now or after batch ``as_of``.

        Null is a valid value for each grouping column. Groups with no documents are omitted.
        """
        batches = self._batches()
        return self._read(
            "totals", list(batches.values())[-1:] if as_of is None else [batches[as_of]]
        )

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Commit a batch of ``count_tokens`` rows, each with an ``action``. Return False if it is already committed.

        ``insert`` adds the row. ``revise``, or a null action, is an upsert: it adds the row and retracts earlier
        batches' entries for that document and tokenizer, regardless of source and language. ``delete`` retracts them
        for all tokenizers. Retractions are idempotent, and are a no-op for an unknown or null ``doc_id``.
        Duplicate rows are each added, a null count is treated as 0, and other columns are ignored.
        """
        batches = self._batches()
        if batch_id in batches:
            return False
        batch_dir = uuid.uuid4().hex
        prior_dirs = list(batches.values())
        with work_tables(self._spark) as materialize:
            entries = _signed_entries(
                materialize(_normalize_changes(changes)),
                self._read("entries", prior_dirs),
            )
            entries.sortWithinPartitions("doc_id").write.parquet(
                self._path("entries", batch_dir)
            )
        deltas = self._read("entries", [batch_dir]).drop("doc_id")
        _sum_signed_entries(
            self._read("totals", prior_dirs[-1:]).unionByName(deltas), GROUP_COLUMNS
        ).write.parquet(self._path("totals", batch_dir))
        commit_path = f"{self._folder}/commits/{len(batches):010d}.json"
        files.create_text(
            self._spark, commit_path, json.dumps(batches | {batch_id: batch_dir})
        )
        return True

    def _batches(self) -> dict[str, str]:
        """Return a mapping from each committed batch id to its directory name."""
        commits = [
            name
            for name in files.list_names(self._spark, f"{self._folder}/commits")
            if name.endswith(".json")
        ]
        return (
            json.loads(
                files.read_text(self._spark, f"{self._folder}/commits/{commits[-1]}")
            )
            if commits
            else {}
        )

    def _path(self, table: str, batch_dir: str) -> str:
        return f"{self._folder}/{table}/{batch_dir}"

    def _read(self, table: str, batch_dirs: Sequence[str]) -> DataFrame:
        paths = [
            without_wildcards(self._path(table, batch_dir)) for batch_dir in batch_dirs
        ]
        return self._spark.read.schema(
            _TOTALS_SCHEMA if table == "totals" else _ENTRIES_SCHEMA
        ).parquet(*paths)


def _normalize_changes(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "bigint(doc_id) AS doc_id",
        *(f"string({name}) AS {name}" for name in GROUP_COLUMNS),
        "1L AS n_documents",
        "bigint(coalesce(n_tokens, 0)) AS n_tokens",
        f"coalesce(action, '{REVISE}') AS action",
    )


def _signed_entries(changes: DataFrame, committed: DataFrame) -> DataFrame:
    """Return additions and retractions for ``changes``. Insert-only batches skip the ``committed`` scan and shuffle."""
    action = col("action")
    retracted_id = when(action != INSERT, col("doc_id"))
    unknown_action = when(~action.isin(INSERT, REVISE, DELETE), action)
    min_id, max_id, bad_action = changes.agg(
        F.min(retracted_id), F.max(retracted_id), F.max(unknown_action)
    ).first()
    if bad_action is not None:
        raise ValueError(f"Unknown action {bad_action!r}; the batch is not booked.")
    additions = changes.where(action != DELETE).drop("action")
    if min_id is None:
        return additions

    version = struct("tokenizer")
    affected = changes.where(action != INSERT).groupBy("doc_id")
    affected = affected.agg(
        bool_or(action == DELETE).alias("deleted"),
        collect_set(version).alias("revised"),
    )
    retractions = (
        lookup(
            committed.where(col("doc_id").between(min_id, max_id)), affected, "doc_id"
        )
        .where(col("deleted") | array_contains("revised", version))
        .selectExpr(
            "doc_id",
            *GROUP_COLUMNS,
            "-n_documents AS n_documents",
            "-n_tokens AS n_tokens",
        )
    )
    return _sum_signed_entries(
        additions.unionByName(retractions), ("doc_id", *GROUP_COLUMNS)
    )


def _sum_signed_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return entries.groupBy(*keys).agg(*sums).where("n_documents != 0 OR n_tokens != 0")
