from collections import defaultdict

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    replace_words,
    generate_text,
    make_documents_table,
    unpack_token_ids,
)


def get_packed_ids(spark, data_dir, rows):
    documents = make_documents_table(rows)
    for name in ("row", "document", "spans", "ids", "kept"):
        documents = documents.append_column(name, documents["lang"])
    pq.write_table(documents, data_dir / "documents.parquet")
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    return ids_by_doc


def test_packed_ids_reflect_every_pipeline_stage(spark, tmp_path, library_ids):
    clean_texts = {doc_id: generate_text(200, doc_id) for doc_id in range(30)} | {
        30: generate_text(20_000, 30),
        None: generate_text(200, 31),
    }
    repeated_passage = " ".join(clean_texts[3].split()[50:130])
    rows = [
        (doc_id, text, None, None) if doc_id == 7 else (doc_id, text)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (40, None),
        (41, ""),
        (42, "buy now " * 50),
        (43, generate_text(200, 43).replace(" ", "$$$ ")),
    ]
    rows += [
        (1, clean_texts[1]),
        (50, clean_texts[1]),
        (51, replace_words(clean_texts[2], [20, 90])),
    ]
    rows += [
        (
            60,
            f"{generate_text(100, 60)} open {repeated_passage} close {generate_text(100, 61)}",
        )
    ]

    expected = clean_texts | {
        60: f"{generate_text(100, 60)} open close {generate_text(100, 61)}"
    }
    assert get_packed_ids(spark, tmp_path, rows) == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert get_packed_ids(spark, tmp_path, []) == {}
