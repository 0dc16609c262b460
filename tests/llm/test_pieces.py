import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, make_edge_case_rows, unpack_token_ids
from tillhouse.llm import queries
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.piece_model import parse_model
from tillhouse.llm.pieces import decode_documents, encode_documents


@given(
    texts=st.lists(
        st.one_of(st.text(), st.text(" \n\r\u2581ethina=-*.é", max_size=80)),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_backtracking_encoder_matches_sentencepiece(
    piece_tokenizer, piece_library, texts
):
    assert [
        row.tolist() for row in piece_tokenizer.encode(pa.array(texts))
    ] == piece_library.encode(texts)


def test_encoding_of_all_pieces_and_tied_merges_matches_sentencepiece(
    piece_tokenizer, piece_library
):
    char_runs = [
        f"a{character * count}{suffix}"
        for character in " -=.a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    texts = [
        *piece_tokenizer.model.pieces,
        *(f"\n{piece}" for piece in piece_tokenizer.model.pieces),
        *char_runs,
    ]
    assert [
        row.tolist() for row in piece_tokenizer.encode(pa.array(texts))
    ] == piece_library.encode(texts)


TOKEN_ID_STRATEGY = st.one_of(
    st.integers(0, 31_999),
    st.integers(0, 262),
    st.sampled_from([1, 2, 35, 172, 198, 28_705]),
)


@given(rows=st.lists(st.lists(TOKEN_ID_STRATEGY, max_size=8), min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=500)
def test_decoding_arbitrary_ids_matches_sentencepiece(
    piece_tokenizer, piece_library, rows
):
    decoded = piece_tokenizer.decode(RaggedArray.of_rows(rows, np.uint32))
    assert decoded.to_pylist() == [
        piece_library.decode(ids) if ids else "" for ids in rows
    ]


def test_edge_case_rows_round_trip(spark, piece_tokenizer, piece_library):
    rows = make_edge_case_rows()
    encoded_df = encode_documents(
        make_documents_df(spark, rows, clashing=["ids"]), piece_tokenizer
    )
    actual = decode_documents(encoded_df, piece_tokenizer).collect()
    expected = [
        (doc_id, piece_library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids)), row.text) for row in actual
    ) == Counter(
        (doc_id, tuple(ids), piece_library.decode(ids)) for doc_id, ids in expected
    )


def test_handles_null_ids_out_of_vocabulary_ids_and_empty_input(spark, piece_tokenizer):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, X'FFFFFF00') AS encoded(doc_id, ids)"
    )
    assert [
        row.text for row in decode_documents(encoded_df, piece_tokenizer).collect()
    ] == ["", " \u2047 "]
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), piece_tokenizer),
            piece_tokenizer,
        ).count()
        == 0
    )


def test_rejects_non_bpe_model(piece_tokenizer):
    unigram_trainer_spec = bytes([0x12, 2, 0x18, 1])
    with pytest.raises(ValueError, match="type BPE"):
        parse_model(piece_tokenizer.content + unigram_trainer_spec)


def test_round_trip_query_digests(spark, sample_dir, sample_texts, piece_library):
    def compute_digests(text):
        ids = piece_library.encode(text or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), piece_library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    actual = {
        row[0]: tuple(row[1:])
        for row in queries.piece_round_trip(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: compute_digests(text) for doc_id, text in sample_texts.items()
    }
