"""Test realignment of resent sheets with stored facts, using synthetic data with known edits."""

import random
from collections import Counter
from decimal import Decimal

from tests.builders import make_dataframe, make_sale_row
from tests.comparing import run_sql, values
from tillhouse.audits.realign import realign
from tillhouse.tables import FACT, WORK


def test_realign_classifies_every_edit_type(spark):
    stored_rows = [
        make_sale_row(2, stock_code="same"),
        make_sale_row(3, stock_code="twice", quantity=1, customer_id=None),
        make_sale_row(4, stock_code="twice", quantity=5, customer_id=None),
        make_sale_row(5, stock_code="repriced", quantity=3),
        make_sale_row(6, stock_code="typo", quantity=8),
        make_sale_row(7, invoice_no="not resent"),
    ]
    resent_rows = [
        stored_rows[0],
        stored_rows[2] | {"line_seq": 3},
        stored_rows[3] | {"line_seq": 4, "unit_price": Decimal(9)},
        stored_rows[4] | {"line_seq": 5, "stock_code": "mended"},
        make_sale_row(6, stock_code="added", quantity=4),
    ]
    aligned_df = realign(
        make_dataframe(spark, WORK, resent_rows),
        make_dataframe(spark, FACT, stored_rows),
    )
    assert values(
        aligned_df, "line_seq", "sale_sk", "line_shift", "corrected_cells", "state"
    ) == [
        (None, 3, None, None, "DROPPED"),
        (2, 2, 0, None, "UNCHANGED"),
        (3, 4, -1, None, "MOVED"),
        (4, 5, -1, "unit_price", "CORRECTED"),
        (5, 6, -1, "stock_code", "CORRECTED"),
        (6, None, None, None, "NEW"),
    ]


def test_identical_lines_are_matched_one_to_one_in_order(spark):
    stored_rows = [
        make_sale_row(index * 50_000, stock_code="FRT") for index in range(1, 6)
    ]
    resent_rows = [row | {"line_seq": row["line_seq"] + 7} for row in stored_rows]
    aligned_df = realign(
        make_dataframe(spark, WORK, resent_rows),
        make_dataframe(spark, FACT, stored_rows),
    )
    assert values(aligned_df, "sale_sk", "line_shift") == [
        (row["sale_sk"], 7) for row in stored_rows
    ]


def test_randomly_edited_sheet_is_matched_to_original_facts(spark, sample_dir):
    rng = random.Random(0)
    sheet_sql = "SELECT * FROM fact_sales WHERE year(invoice_date) = 2024 ORDER BY line_seq, sale_sk"
    stored_rows = run_sql(sample_dir, sheet_sql).to_pylist()
    resent_rows = []
    for row in stored_rows:
        corrected = row | {"unit_price": row["unit_price"] + 1}
        inserted = row | {"sale_sk": None, "stock_code": "inserted", "quantity": 777}
        resent_rows += rng.choices(
            [[row], [], [corrected], [inserted, row]], [85, 5, 5, 5]
        )[0]
    resent_rows = [
        row | {"line_seq": line_seq}
        for line_seq, row in enumerate(resent_rows, start=2)
    ]

    pairs = values(
        realign(
            make_dataframe(spark, WORK, resent_rows),
            make_dataframe(spark, FACT, stored_rows),
        ),
        "line_seq",
        "sale_sk",
    )
    for keys in zip(*pairs, strict=True):
        assert set(Counter(key for key in keys if key is not None).values()) == {1}
    sale_sk_by_line = dict(pairs)
    assert sum(
        sale_sk_by_line[row["line_seq"]] == row["sale_sk"] for row in resent_rows
    ) >= 0.995 * len(resent_rows)


def test_skew_handling_applies_only_to_large_invoices_and_preserves_matches(
    spark, monkeypatch
):
    rng = random.Random(1)

    def make_random_row(line_seq):
        overrides = {
            "stock_code": rng.choice("abcdefgh"),
            "quantity": rng.randint(1, 3),
        }
        return make_sale_row(
            line_seq,
            invoice_no=rng.choice("11111123"),
            customer_id=rng.choice([None, 7]),
            **overrides,
        )

    resent_df, stored_df = (
        make_dataframe(
            spark, table, [make_random_row(line_seq) for line_seq in range(2, 60)]
        )
        for table in (WORK, FACT)
    )
    with monkeypatch.context() as patch:
        patch.delattr("tillhouse.audits.realign.number_within")
        baseline = Counter(realign(resent_df, stored_df).collect())
    monkeypatch.setattr("tillhouse.audits.realign._LARGE_INVOICE", 40)
    assert Counter(realign(resent_df, stored_df).collect()) == baseline
    assert {row.state for row in baseline} >= {"MOVED", "CORRECTED", "NEW", "DROPPED"}
