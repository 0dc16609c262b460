from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tillhouse import files
from tillhouse.llm.token_counts import TokenLedger, count_tokens

CHANGES_SCHEMA = "action string, doc_id long, source string, lang string, tokenizer string, n_tokens long"
FIRST_BATCH = [
    ("insert", 1, "web", "en", "v1", 10),
    ("insert", 1, "web", "en", "v2", 12),
    ("insert", 2, "web", "en", "v1", 5),
    ("insert", 3, None, None, "v1", 7),
]
EXPECTED_AFTER_FIRST_BATCH = {
    ("web", "en", "v1"): (2, 15),
    ("web", "en", "v2"): (1, 12),
    (None, None, "v1"): (1, 7),
}


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def totals(ledger, as_of=None):
    return {tuple(row[:3]): tuple(row[3:]) for row in ledger.totals(as_of).collect()}


def test_revisions_reassign_counts_and_deletes_subtract_recorded_counts(spark, ledger):
    second_batch = [
        ("revise", 1, "books", "de", "v1", 4),
        (None, 9, "web", "en", "v1", None),
    ]
    third_batch = [
        ("delete", doc_id, None, None, None, None) for doc_id in (1, 1, 3, 404, None)
    ]
    for batch_id, rows in [("a", FIRST_BATCH), ("b", second_batch), ("c", third_batch)]:
        assert ledger.apply(batch_id, spark.createDataFrame(rows, CHANGES_SCHEMA))

    assert totals(ledger, "a") == EXPECTED_AFTER_FIRST_BATCH
    assert totals(ledger, "b") == EXPECTED_AFTER_FIRST_BATCH | {
        ("web", "en", "v1"): (2, 5),
        ("books", "de", "v1"): (1, 4),
    }
    assert totals(ledger) == {("web", "en", "v1"): (2, 5)}


def test_batch_is_applied_exactly_once_after_crash_and_redelivery(
    spark, ledger, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("died before the commit")

    changes_df = spark.createDataFrame(FIRST_BATCH, CHANGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_text", simulate_crash)
        ledger.apply("a", changes_df)
    assert totals(ledger) == {}

    assert ledger.apply("a", changes_df)
    reopened_ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    assert not reopened_ledger.apply("a", changes_df)
    assert (totals(reopened_ledger), reopened_ledger.batch_ids()) == (
        EXPECTED_AFTER_FIRST_BATCH,
        ["a"],
    )


def test_rejects_batch_with_unknown_action_and_commits_empty_batch(spark, ledger):
    with pytest.raises(ValueError, match="upsert"):
        ledger.apply(
            "a",
            spark.createDataFrame(
                [*FIRST_BATCH, ("upsert", 1, "web", "en", "v1", 1)], CHANGES_SCHEMA
            ),
        )
    assert ledger.apply("b", spark.createDataFrame([], CHANGES_SCHEMA))
    assert (totals(ledger), ledger.batch_ids()) == ({}, ["b"])


def test_totals_for_edge_case_rows_match_reference_tokenizers(
    spark, ledger, word_tokenizer, piece_tokenizer, library_ids, piece_library
):
    rows = [
        (*row, ["en", None][i % 2], ["web", None, "news"][i % 3])
        for i, row in enumerate(make_edge_case_rows())
    ]
    documents_df = make_documents_df(
        spark, rows, clashing=["n_tokens", "tokenizer", "action"]
    )
    counts_df = count_tokens(
        documents_df, {"words": word_tokenizer, "pieces": piece_tokenizer}
    )
    ledger.apply("all", counts_df.withColumn("action", lit("insert")))

    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        for tokenizer_name, ids in [
            ("words", library_ids(text)),
            ("pieces", piece_library.encode(text or "")),
        ]:
            doc_counts[source, lang, tokenizer_name] += 1
            token_counts[source, lang, tokenizer_name] += len(ids)
    assert totals(ledger) == {
        group: (doc_counts[group], token_counts[group]) for group in doc_counts
    }
