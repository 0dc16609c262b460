"""Test ingestion of delivered files and large CSV sheets, using synthetic files, some deliberately malformed."""

import csv
import hashlib

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_source_file_row,
    make_dataframe,
    sheet_row,
    write_rows,
)
from tests.comparing import values
from tillhouse.datasets import read_staged
from tillhouse.errors import BatchRejectedError
from tillhouse.functions.csv_line import HEADER
from tillhouse.sources.csv_sheet import read_csv_sheet
from tillhouse.sources.deliveries import (
    BAD_HEADER,
    MALFORMED,
    MISMATCH,
    MISSING,
    OK,
    UNLISTED,
    read_file_lines,
)
from tillhouse.sources.inbox import read_delivery
from tillhouse.sources.sheets import Source
from tillhouse.tables import SHEET, SOURCE_FILES, STAGING
from tillhouse.warehouse.store import Warehouse

VALID_LINE = "1,A,Mug,2,2024-01-05 10:00:00,1.5,7,Veldoria"


def test_read_file_lines_preserves_physical_line_numbers(spark):
    lines = [
        HEADER,
        VALID_LINE,
        "",
        ",,,,,,,",
        "too,few",
        r'1," B ","say ""hi"", \",,,,,',
        '1,a"b,,,,,,',
    ]
    files_df = make_dataframe(
        spark, SOURCE_FILES, [make_source_file_row(1, "\ufeff" + "\r\n".join(lines))]
    )
    assert values(
        read_file_lines(files_df),
        "line_seq",
        "status",
        "stock_code",
        "description",
        "raw_text",
    ) == [
        (2, OK, "A", "Mug", None),
        (5, MALFORMED, None, None, "too,few"),
        (6, OK, "B", 'say "hi", \\', None),
        (7, MALFORMED, None, None, '1,a"b,,,,,,'),
    ]


def test_file_with_invalid_header_yields_single_error_row(spark):
    contents = ["", f"{HEADER} \n{VALID_LINE}", HEADER, None]
    files_df = make_dataframe(
        spark,
        SOURCE_FILES,
        [make_source_file_row(index, text) for index, text in enumerate(contents)],
    )
    expected = [(0, 1, BAD_HEADER, ""), (1, 1, BAD_HEADER, f"{HEADER} ")]
    assert (
        values(read_file_lines(files_df), "file_id", "line_seq", "status", "raw_text")
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    description = 'a",' * 100_000 + "z"
    line = '1,A,"' + description.replace('"', '""') + '",2,,,,'
    files_df = make_dataframe(
        spark, SOURCE_FILES, [make_source_file_row(1, f"{HEADER}\n{line}")]
    )
    assert values(read_file_lines(files_df), "description") == [(description,)]


def test_sheet_with_missing_column_raises(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SHEET, [sheet_row(2)]).drop_columns("customer_id"),
        tmp_path / "sheet.parquet",
    )
    with pytest.raises(ValueError, match="customer_id"):
        Source(str(tmp_path / "sheet.parquet")).read(spark)


def test_files_are_verified_against_checksum_manifest(spark, tmp_path):
    content = f"\ufeff{HEADER}\r\n".encode() + b"\xff"
    checksum = hashlib.sha256(content).hexdigest()
    for name in ("good one", "twice", "unlisted"):
        (tmp_path / f"{name}.csv").write_bytes(content)
    (tmp_path / "cut.csv").write_bytes(content[:-1])
    (tmp_path / "empty.csv").write_bytes(b"")
    manifest = [
        f"{checksum.upper()} *data/good one.csv",
        f"{checksum}  cut.csv",
        f"{checksum}  absent.csv",
        "",
    ]
    manifest += [
        f"{checksum}  twice.csv",
        "00  twice.csv",
        f"{hashlib.sha256().hexdigest()}  empty.csv",
    ]
    (tmp_path / "checksums").write_text("\n".join(manifest))

    file_status_df = read_delivery(
        spark, str(tmp_path), str(tmp_path / "checksums")
    ).files
    assert values(file_status_df, "file_id", "file_name", "size_bytes", "status") == [
        (1, "absent.csv", None, MISSING),
        (2, "cut.csv", len(content) - 1, MISMATCH),
        (3, "empty.csv", 0, OK),
        (4, "good one.csv", len(content), OK),
        (5, "twice.csv", len(content), MISMATCH),
        (6, "unlisted.csv", len(content), UNLISTED),
    ]


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_csv_row_numbers_are_independent_of_split_size(
    spark, settings, tmp_path, split_bytes
):
    texts = [" padded ", 'say "hi", twice', "back\\slash", "\U0001f600", "#", ""]
    rows = [
        [str(index), *(texts[(index + offset) % len(texts)] for offset in range(7))]
        for index in range(300)
    ]
    rows[17] = [""] * 8
    for name, file_rows in (("b.csv", rows[40:]), ("a.csv", rows[:40]), ("ab.csv", [])):
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([HEADER.split(","), *file_rows])

    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    expected = [
        (line_seq, *(value or None for value in row), None)
        for line_seq, row in enumerate(rows, start=2)
    ]
    assert values(read_csv_sheet(spark, str(tmp_path))) == expected


def test_csv_sheet_with_invalid_header_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    (tmp_path / "b.csv").write_text(f"a,b,c,d,e,f,g,h\n{HEADER}\n{VALID_LINE}\n")
    with pytest.raises(BatchRejectedError, match="b.csv"):
        read_csv_sheet(spark, str(tmp_path))


def test_split_reads_match_whole_file_reads(spark, settings, tmp_path):
    long_text = "\ufeff" + "\r\n".join(
        [HEADER, *[VALID_LINE, "", "lone\rreturn", '1,a"b,,,,,,'] * 40]
    )
    contents = {
        "a+b [1] 5%.csv": long_text,
        "b.csv": "",
        "c.csv": f"wrong\n{VALID_LINE}",
        "d.csv": f"{HEADER}\n",
    }
    manifest = []
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
        manifest.append(f"{hashlib.sha256(text.encode()).hexdigest()}  {name}")
    (tmp_path / "unlisted.csv").write_text(long_text)
    (tmp_path / "checksums").write_text("\n".join(manifest))

    settings(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.sources.binaryFile.maxLength": 100,
        }
    )
    whole_files_df = make_dataframe(
        spark,
        SOURCE_FILES,
        [make_source_file_row(*file) for file in enumerate(contents.values(), start=1)],
    )
    delivery = read_delivery(spark, str(tmp_path), str(tmp_path / "checksums"))
    assert values(delivery.cleared_lines()) == values(read_file_lines(whole_files_df))


def test_read_staged_reads_all_table_paths(spark, tmp_path):
    paths = [
        write_rows(tmp_path / f"{line_seq}.parquet", STAGING, [sheet_row(line_seq)])
        for line_seq in (2, 3)
    ]
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"), {STAGING: paths})
    assert values(read_staged(spark, warehouse.folder), "line_seq") == [(2,), (3,)]
