"""Test data builders. Each row builder returns a valid row by default; tests override only the fields they need."""

import hashlib
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.datasets import get_export_path
from tillhouse.tables import (
    DIMENSIONS,
    FACT,
    FACT_DRAFT,
    KEYED_LINES,
    PRODUCT_DRAFT,
    QUARANTINE,
    RESENT_SHEET,
    RUN_LOG,
    SHEET,
    SOURCE_FILES,
    WORK,
    WORKBOOK,
)

SOURCE_TABLES = (SHEET, RESENT_SHEET, WORKBOOK, SOURCE_FILES, KEYED_LINES)
INPUT_TABLES = (
    *SOURCE_TABLES,
    WORK,
    FACT,
    *DIMENSIONS,
    QUARANTINE,
    RUN_LOG,
    FACT_DRAFT,
    PRODUCT_DRAFT,
)

SOLD_AT = datetime(2024, 1, 5, 10)
STORED_AT = datetime(2024, 2, 1, 2)
AUDIT_TIMESTAMPS = {"created_at": STORED_AT, "updated_at": STORED_AT}


def sheet_row(line_seq, **cells):
    defaults = {
        "invoice_no": "1001",
        "stock_code": f"P{line_seq}",
        "description": "Mug",
        "quantity": "2",
        "invoice_date": str(SOLD_AT),
        "unit_price": "1.5",
        "customer_id": "7",
        "country": "Veldoria",
    }
    return {"line_seq": line_seq, **defaults, **cells}


def make_sale_row(line_seq, **overrides):
    """Build a sale row with the columns of both the work table and the fact table."""
    defaults = sheet_row(
        line_seq,
        quantity=2,
        invoice_date=SOLD_AT,
        unit_price=Decimal("1.5"),
        customer_id=7,
    )
    keys = {
        "sale_sk": line_seq,
        "product_sk": 1,
        "country_sk": 1,
        "date_sk": 1,
        "batch_id": "earlier",
    }
    row = {**defaults, **keys, **AUDIT_TIMESTAMPS, **overrides}
    derived = {
        "amount": row["unit_price"] * row["quantity"],
        "is_cancellation": row["invoice_no"][:1] in ("C", "c"),
    }
    return derived | row


def make_source_file_row(file_id, content, **overrides):
    checksum = hashlib.sha256((content or "").encode()).hexdigest()
    metadata = {
        "file_name": f"{file_id}.csv",
        "arrived_at": STORED_AT,
        "listed_sha256": checksum,
    }
    return {"file_id": file_id, "content": content, **metadata, **overrides}


def make_arrow_table(table, rows):
    null_exprs = (
        f"NULL::{sql_type.removesuffix('_ntz')} AS {name}"
        for name, sql_type in table.columns.items()
    )
    schema = pa.table(duckdb.connect().sql(f"SELECT {', '.join(null_exprs)}")).schema
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def export_tables(output_dir, rows_by_table):
    for table, rows in rows_by_table.items():
        write_rows(get_export_path(output_dir, table), table, rows)
    return str(output_dir)
