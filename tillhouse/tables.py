"""Schemas, keys and constraints of the source and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(20,4)"
PRICE = "decimal(18,4)"
PERCENT = "decimal(9,4)"
TIME = "timestamp_ntz"

# The eight source columns of a sales line, in sheet order.
SOURCE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# A product can appear more than once on an invoice, so the fact key includes the line's position in its sheet.
NATURAL_KEY = ("invoice_no", "stock_code", "line_seq")

RUN_COUNTERS = (
    "rows_source",
    "rows_staged",
    "rows_valid",
    "rows_rejected",
    "duplicates_removed",
    "rows_fact",
)

# Run statuses, as stored in the run log.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Rejection reasons, as stored in the quarantine table. The first matching reason is recorded.
BAD_TYPE = "ERRO_CONVERSAO_TIPO"
DUPLICATE = "DUPLICATA_INTEGRAL"
BAD_QUANTITY = "QUANTIDADE_INVALIDA"
BAD_PRICE = "PRECO_UNITARIO_INVALIDO"
REJECT_REASONS = (BAD_TYPE, DUPLICATE, BAD_QUANTITY, BAD_PRICE)

# Placeholders for a missing description or country.
NO_DESCRIPTION = "SEM_DESCRICAO"
NO_COUNTRY = "NAO_INFORMADO"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Attributes:
        columns: SQL type by column name, in table order.
        key: the unique business key that upserts match on.
        surrogate: the surrogate key column; a unique number assigned on insert and never changed.
        nullable: the only columns that may hold nulls.
        max_lengths: maximum length in Unicode code points, by column.
        checks: SQL check constraints, by column. A row violates one only if it evaluates to false.
        parents: the referenced table, by foreign key column. The column has the same name in both tables.
        defaults: default values for inserted rows, by column.
        stamped: timestamp columns that default to the run time on insert.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    surrogate: str | None = None
    nullable: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, Table] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamped: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


SOURCE_STRING_COLUMNS = dict.fromkeys(SOURCE_COLUMNS, "string")
_AUDIT_COLUMNS = {"created_at": TIME, "updated_at": TIME}
_LINE_CHECKS = {"line_seq": "line_seq > 0"}
_SALE_CHECKS = {
    **_LINE_CHECKS,
    "unit_price": "unit_price > 0",
    "quantity": "is_cancellation OR quantity > 0",
}

SHEET = Table(
    "sheet_rows",
    {"line_seq": "bigint", **SOURCE_STRING_COLUMNS},
    key=("line_seq",),
    nullable=SOURCE_COLUMNS,
)

WORKBOOK = replace(
    SHEET,
    name="workbook_rows",
    columns={
        **SHEET.columns,
        "quantity": "bigint",
        "invoice_date": TIME,
        "unit_price": "decimal(22,8)",
        "customer_id": "bigint",
    },
)

SOURCE_FILES = Table(
    "source_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": TIME,
        "listed_sha256": "string",
        "content": "string",
    },
    key=("file_id",),
    nullable=("listed_sha256", "content"),
)

RUN_LOG = Table(
    "run_log",
    {
        "batch_id": "string",
        "started_at": TIME,
        "finished_at": TIME,
        "status": "string",
        "source_path": "string",
        **dict.fromkeys(RUN_COUNTERS, "bigint"),
        "error_message": "string",
    },
    key=("batch_id",),
    nullable=("finished_at", "source_path", "error_message"),
    max_lengths={"batch_id": 64, "status": 16},
    checks={
        "status": f"status IN ('{RUNNING}', '{SUCCESS}', '{FAILED}')",
        "finished_at": "finished_at >= started_at",
    },
    defaults={"status": RUNNING, **dict.fromkeys(RUN_COUNTERS, 0)},
    stamped=("started_at",),
)

STAGING = Table(
    "staged_lines",
    {
        "batch_id": "string",
        "line_seq": "bigint",
        **SOURCE_STRING_COLUMNS,
        "row_hash": "string",
        "staged_at": TIME,
    },
    key=("batch_id", "line_seq"),
    nullable=SOURCE_COLUMNS,
    max_lengths={"batch_id": 64},
    checks=_LINE_CHECKS,
)

# CSV lines that could not be parsed into columns. The table is only created when the first such line is seen.
MALFORMED_LINES = Table(
    "malformed_lines",
    {"batch_id": "string", "line_seq": "bigint", "raw_text": "string"},
    key=("batch_id", "line_seq"),
)

QUARANTINE = Table(
    "rejected_rows",
    {
        "reject_id": "bigint",
        "batch_id": "string",
        "line_seq": "bigint",
        **SOURCE_STRING_COLUMNS,
        "reason": "string",
        "detail": "string",
        "rejected_at": TIME,
    },
    key=("batch_id", "line_seq", "reason"),
    surrogate="reject_id",
    nullable=(*SOURCE_COLUMNS, "detail"),
    max_lengths={"batch_id": 64, "reason": 100},
    checks=_LINE_CHECKS,
    stamped=("rejected_at",),
)

WORK = Table(
    "work_lines",
    {
        "line_seq": "bigint",
        "batch_id": "string",
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "int",
        "invoice_date": TIME,
        "unit_price": PRICE,
        "customer_id": "bigint",
        "country": "string",
        "is_cancellation": "boolean",
        "amount": MONEY,
        "row_hash": "string",
        "treated_at": TIME,
    },
    key=NATURAL_KEY,
    nullable=("description", "customer_id", "row_hash", "treated_at"),
    max_lengths={"batch_id": 64, "invoice_no": 20, "stock_code": 50, "country": 100},
    checks=_SALE_CHECKS,
)

PRODUCT = Table(
    "dim_product",
    {
        "product_sk": "bigint",
        "stock_code": "string",
        "description": "string",
        **_AUDIT_COLUMNS,
    },
    key=("stock_code",),
    surrogate="product_sk",
    nullable=("description",),
    max_lengths={"stock_code": 50},
    stamped=tuple(_AUDIT_COLUMNS),
)

COUNTRY = Table(
    "dim_country",
    {"country_sk": "bigint", "country": "string", **_AUDIT_COLUMNS},
    key=("country",),
    surrogate="country_sk",
    max_lengths={"country": 100},
    stamped=tuple(_AUDIT_COLUMNS),
)

CALENDAR = Table(
    "dim_date",
    {
        "date_sk": "bigint",
        "calendar_date": "date",
        "day_no": "smallint",
        "month_no": "smallint",
        "month_name": "string",
        "quarter_no": "smallint",
        "year_no": "smallint",
        "weekday_name": "string",
        **_AUDIT_COLUMNS,
    },
    key=("calendar_date",),
    surrogate="date_sk",
    max_lengths={"month_name": 20, "weekday_name": 20},
    checks={
        "day_no": "day_no BETWEEN 1 AND 31",
        "month_no": "month_no BETWEEN 1 AND 12",
        "quarter_no": "quarter_no BETWEEN 1 AND 4",
    },
    stamped=tuple(_AUDIT_COLUMNS),
)

DIMENSIONS = (PRODUCT, COUNTRY, CALENDAR)

FACT = Table(
    "fact_sales",
    {
        "sale_sk": "bigint",
        "invoice_no": "string",
        "stock_code": "string",
        "line_seq": "bigint",
        "product_sk": "bigint",
        "country_sk": "bigint",
        "date_sk": "bigint",
        "customer_id": "bigint",
        "quantity": "int",
        "unit_price": PRICE,
        "amount": MONEY,
        "is_cancellation": "boolean",
        "invoice_date": TIME,
        "batch_id": "string",
        **_AUDIT_COLUMNS,
    },
    key=NATURAL_KEY,
    surrogate="sale_sk",
    nullable=("customer_id",),
    max_lengths={"invoice_no": 20, "stock_code": 50, "batch_id": 64},
    checks=_SALE_CHECKS,
    parents={dimension.surrogate: dimension for dimension in DIMENSIONS},
    stamped=tuple(_AUDIT_COLUMNS),
)

BATCH_SUMMARY = Table(
    "batch_summary",
    {
        "batch_id": "string",
        "gross_revenue": MONEY,
        "cancelled_value": MONEY,
        "net_revenue": MONEY,
        "units_sold": "bigint",
        "units_cancelled": "bigint",
        "sale_invoices": "bigint",
        "cancelled_invoices": "bigint",
        "average_ticket": MONEY,
        "cancellation_rate_pct": PERCENT,
        "fact_rows": "bigint",
        "null_customers": "bigint",
        "calculated_at": TIME,
    },
    key=("batch_id",),
    max_lengths={"batch_id": 64},
    parents={"batch_id": RUN_LOG},
)

WAREHOUSE_TABLES = (
    RUN_LOG,
    STAGING,
    QUARANTINE,
    WORK,
    *DIMENSIONS,
    FACT,
    BATCH_SUMMARY,
)

# Draft tables, written without enforcing constraints and pending validation.
FACT_DRAFT = replace(FACT, name="fact_draft")
PRODUCT_DRAFT = replace(PRODUCT, name="product_draft")

# An edited redelivery of an earlier sheet, and work lines as originally entered, before any corrections.
RESENT_SHEET = replace(SHEET, name="resent_rows")
KEYED_LINES = replace(WORK, name="keyed_lines")
