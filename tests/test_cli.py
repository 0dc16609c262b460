"""End-to-end CLI tests, from loading synthetic CSV files to querying the dashboard."""

import hashlib
import json

import pyarrow.parquet as pq

from tests.builders import make_sale_row, write_rows
from tillhouse.audits.acceptance import DUPLICATE_LINES, FACT_LINES, SOURCE_LINES
from tillhouse.cli import main
from tillhouse.datasets import read_table
from tillhouse.functions.csv_line import HEADER
from tillhouse.tables import FACT, NO_COUNTRY, RUN_LOG, WORK

CSV_LINES = [
    "1,A,Mug,2,2024-01-05 10:00:00,1.5,7,Veldoria",
    "1,A,Mug,2,2024-01-05 10:00:00,1.5,7,Veldoria",
    'C2,B,"Lamp, tall",-1,2024-02-06 11:00:00,0.5,,',
]


def write_delivery(delivery_dir):
    delivery_dir.mkdir()
    content = "\n".join([HEADER, *CSV_LINES]).encode()
    (delivery_dir / "sales.csv").write_bytes(content)
    (delivery_dir / "checksums").write_text(
        f"{hashlib.sha256(content).hexdigest()}  sales.csv\n"
    )
    return str(delivery_dir), str(delivery_dir / "checksums")


def test_delivery_to_dashboard_end_to_end(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    delivery_args = write_delivery(tmp_path / "inbox")
    baseline_path = tmp_path / "baseline.json"
    baseline_path.write_text(
        json.dumps({SOURCE_LINES: 3, DUPLICATE_LINES: 1, FACT_LINES: 2})
    )

    def run_and_read_output(output_name, *command):
        assert main([*command, "--output", str(tmp_path / output_name)]) == 0
        return pq.read_table(tmp_path / output_name).to_pylist()

    assert main(["verify", *delivery_args]) == 0
    assert main(["load-delivery", warehouse_dir, *delivery_args]) == 0
    assert main(["validate", warehouse_dir]) == 1
    assert main(["validate", warehouse_dir, "--baseline", str(baseline_path)]) == 0
    assert main(["compact", warehouse_dir]) == 0
    assert main(["dashboard", warehouse_dir, "--baseline", str(baseline_path)]) == 0
    assert (
        main(["reconcile", warehouse_dir])
        == main(["readout", warehouse_dir])
        == main(["resume", warehouse_dir])
        == 0
    )
    stdout = capsys.readouterr().out
    expected_fragments = [
        "linhas_fato\t534129\t2",
        "# products",
        "\n1\t2024-01-01",
        "\n2\t2024-02-01",
        "no stopped load",
    ]
    assert sorted(expected_fragments, key=stdout.index) == expected_fragments

    sql = """
        SELECT (SELECT value FROM dashboard_cards WHERE card = 'net_revenue') AS net,
               (SELECT value FROM vw_presentation_metrics WHERE metric_no = 30) AS guests,
               (SELECT count_if(status = 'OK') FROM vw_acceptance_checks) AS passed,
               (SELECT max(line_seq) FROM vw_rejected_examples) AS rejected_line
    """
    assert run_and_read_output("cards", "sql", warehouse_dir, sql) == [
        {"net": 2.5, "guests": 1, "passed": 12, "rejected_line": 3}
    ]
    assert [
        row["country"]
        for row in run_and_read_output("top", "query", "top_countries", warehouse_dir)
    ] == ["Veldoria", NO_COUNTRY]
    assert [
        row["kept_line"]
        for row in run_and_read_output(
            "copies", "query", "duplicate_lines", warehouse_dir
        )
    ] == [2]


def test_rejected_batch_exits_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "sheet.csv").write_text(
        f"{HEADER}\n1,,Mug,2,2024-01-05 10:00:00,1.5,7,Veldoria\n"
    )
    assert (
        main(
            [
                "load",
                str(tmp_path / "warehouse"),
                str(tmp_path / "sheet.csv"),
                "--kind",
                "csv",
            ]
        )
        == 1
    )
    assert "1 valid lines" in capsys.readouterr().err


def test_checksum_mismatch_fails_verification_and_aborts_load(spark, tmp_path, capsys):
    delivery_args = write_delivery(tmp_path / "inbox")
    (tmp_path / "inbox" / "sales.csv").write_text(HEADER)
    assert main(["verify", *delivery_args]) == 1
    assert main(["load-delivery", str(tmp_path / "warehouse"), *delivery_args]) == 1
    assert "sales.csv\tMISMATCH" in capsys.readouterr().out
    assert [
        row.status
        for row in read_table(spark, str(tmp_path / "warehouse"), RUN_LOG).collect()
    ] == ["FAILED"]


def test_streams_into_warehouse_initialized_from_existing_tables(
    spark, tmp_path, awkward_dir
):
    warehouse_dir = str(tmp_path / "warehouse")
    write_rows(
        tmp_path / "landing" / "0.parquet",
        WORK,
        [make_sale_row(2, invoice_no="streamed")],
    )
    assert main(["init", warehouse_dir, "--adopt", awkward_dir]) == 0
    assert main(["stream", "warehouse", warehouse_dir, str(tmp_path / "landing")]) == 0
    assert (
        read_table(spark, warehouse_dir, FACT).count()
        == read_table(spark, awkward_dir, FACT).count() + 1
    )
