import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tillhouse.llm import queries
from tillhouse.llm.token_store import (
    ParquetLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)

MULTI_SHARD_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ROWS = [
    (doc_id * 7 % 600, generate_text(80, doc_id), "en" if doc_id % 2 else None, "web")
    for doc_id in range(600)
]


def test_edge_case_rows_are_stored_in_order_without_gaps(
    spark, tmp_path, settings, word_tokenizer, library_ids
):
    settings(MULTI_SHARD_CONF)
    rows = make_edge_case_rows()
    documents_df = make_documents_df(
        spark, rows, clashing=["shard", "token_ids", "start", "tie"]
    )
    write_token_store(
        documents_df,
        str(tmp_path),
        word_tokenizer,
        end_id=2,
        metadata=["shard", "lang"],
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()

    assert Counter((row.doc_id, tuple(row.token_ids)) for row in stored) == Counter(
        (doc_id, (*library_ids(text), 2)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.token_ids) for row in stored)
    )
    assert stored[0].metadata.asDict() == {"shard": "extra", "lang": "en"}


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_match_layout_and_support_selective_reads(
    spark, tmp_path, settings, word_tokenizer, library_ids, encoding, expected
):
    settings(MULTI_SHARD_CONF)
    layout = ParquetLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=2 << 10, page_documents=8
    )
    write_token_store(
        make_documents_df(spark, ROWS),
        str(tmp_path),
        word_tokenizer,
        2,
        ["lang"],
        layout,
    )

    footer = pq.read_metadata(min((tmp_path / "documents").glob("*.parquet")))
    ids_column = footer.row_group(0).column(footer.num_columns - 1)
    assert footer.num_row_groups > 1
    assert (
        ids_column.has_column_index
        and ids_column.has_offset_index
        and expected in " ".join(ids_column.encodings)
    )

    token_stream = [
        token for row in sorted(ROWS) for token in (*library_ids(row[1]), 2)
    ]
    for start, end in [
        (0, 1),
        (1000, len(token_stream) // 2),
        (len(token_stream) - 5, len(token_stream) + 9),
        (70, 70),
    ]:
        chunks = (
            read_token_range(spark, str(tmp_path), start, end)
            .orderBy("start")
            .collect()
        )
        assert [token for chunk in chunks for token in chunk.token_ids] == token_stream[
            start:end
        ]

    lengths_df = (
        read_token_store(spark, str(tmp_path))
        .where("doc_id = 7 AND metadata.lang = 'en'")
        .select("n_tokens")
    )
    plan = lengths_df._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan and "EqualTo(doc_id,7)" in plan
    assert [row.n_tokens for row in lengths_df.collect()] == [
        len(library_ids(generate_text(80, 1))) + 1
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, word_tokenizer
):
    write_token_store(make_documents_df(spark, []), str(tmp_path), word_tokenizer, 2)
    assert (
        read_token_store(spark, str(tmp_path)).count()
        == read_token_range(spark, str(tmp_path), 0, 9).count()
        == 0
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), word_tokenizer, 2
        )


def test_round_trip_query_returns_expected_checksums(
    spark, sample_dir, sample_texts, library_ids
):
    expected, start = [], 0
    for doc_id in sorted(sample_texts):
        token_ids = np.array([*library_ids(sample_texts[doc_id]), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_store_round_trip(spark, sample_dir).collect()))
        == expected
    )
