"""Corpus jobs over a folder that holds ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.

Jobs that write files do so in shared scratch storage, and report digests by which their output can be audited.
"""

from __future__ import annotations

import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, try_element_at

from tillhouse.llm import (
    language_model,
    near_duplicates,
    neighbours,
    packing,
    passages,
    pieces,
    quality,
    token_store,
    warc,
)
from tillhouse.llm.arrays import RaggedArray, map_batches
from tillhouse.llm.tokenizing import ID_TYPE, JsonTokenizer, tokenizer_path
from tillhouse.operators.frames import spread
from tillhouse.scratch import materialize
from tillhouse.session import create_scratch_folder
from tillhouse.sources.parquet import without_wildcards

# Tokenizer files, and the end-of-document token ids for packed sequences and the token store.
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PACKED_END_ID, STORED_END_ID = 1, 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spread(
        spark.read.parquet(without_wildcards(f"{data_dir}/{table_name}.parquet"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, read them back and return each page's metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, archive_dir, payloads=False))
    )
    page_id_header = lit(warc.PAGE_ID_FIELD.lower())
    return records.select(
        try_element_at("headers", page_id_header).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        try_element_at("original_headers", page_id_header)
        .cast("long")
        .alias("refers_to"),
        "error",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is too short, repetitive or an outlier in its group."""
    return quality.score_document_quality(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 75% of their five-word shingles, and mark the first of each group."""
    return near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that are exact or near duplicates of a passage in an earlier document."""
    return passages.find_repeated_passages(read_corpus_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences and return each chunk with a checksum of its token ids."""
    tokenizer = JsonTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    packed_df = packing.pack_documents(
        read_corpus_table(spark, data_dir), tokenizer, PACKED_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece model, and return digests of the ids and text."""
    tokenizer = pieces.PieceTokenizer.from_file(tokenizer_path(PIECE_TOKENIZER))
    encoded_df = pieces.encode_documents(read_corpus_table(spark, data_dir), tokenizer)
    return pieces.decode_documents(encoded_df, tokenizer).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read it back and return each document's offset, length and checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    tokenizer = JsonTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    documents = read_corpus_table(spark, data_dir)
    token_store.write_token_store(
        documents, store_dir, tokenizer, STORED_END_ID, metadata=("lang", "source")
    )

    def with_checksums(batch: pa.RecordBatch) -> dict:
        checksums = pa.array(
            map(zlib.crc32, RaggedArray.from_lists(batch["token_ids"])), pa.int64()
        )
        return {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": checksums
        }

    stored_df = token_store.read_token_store(spark, store_dir).drop("metadata")
    return map_batches(
        stored_df,
        with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent model and a unigram baseline, both trained with a 10% holdout."""
    is_holdout = crc32(col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), is_holdout
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 50 = 0")
    )
