"""Generate a full set of small edge-case tables. All data is synthetic, and much of it is deliberately corrupt."""

import random
from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    AUDIT_TIMESTAMPS,
    make_source_file_row,
    make_sale_row,
    sheet_row,
)
from tillhouse.functions.csv_line import HEADER
from tillhouse.tables import (
    CALENDAR,
    SOURCE_COLUMNS,
    COUNTRY,
    DIMENSIONS,
    FACT,
    FACT_DRAFT,
    FAILED,
    NO_COUNTRY,
    NO_DESCRIPTION,
    PRODUCT,
    PRODUCT_DRAFT,
    QUARANTINE,
    REJECT_REASONS,
    RUN_COUNTERS,
    RUN_LOG,
    RUNNING,
    SHEET,
    SOURCE_FILES,
    SUCCESS,
    WORK,
    WORKBOOK,
)

# U+FF5E sorts before the emoji in UTF-8, but after it in UTF-16.
CODES = ["A", "a", "B", "É", "\uff5e", "\U0001f600", "FRT", "x" * 50]
INVOICES = ["1001", "1002", "999", "C1003", "c1004", "Ç5", "\u00a06", "\U0001f600" * 20]
DESCRIPTIONS = [
    None,
    "",
    "Mug",
    "mug",
    "Mug ",
    '"Hi", twice',
    "two\nlines",
    "back\\slash",
    "a\x1fb",
    NO_DESCRIPTION,
]
COUNTRY_NAMES = ["Veldoria", "veldoria", "Côte, Nord", NO_COUNTRY, "Zed"]
CUSTOMERS = [None, 7, 7, 8, -1, 2**63 - 1]
BATCH_IDS = ["b-1", "B-1", "b-2", "é", "unlogged"]
# São Paulo skipped the first hour of 4 November 2018 (DST gap).
TIMESTAMPS = [
    datetime(2018, 10, 31, 23, 59, 59),
    datetime(2018, 11, 1),
    datetime(2018, 11, 4, 0, 30),
    datetime(2018, 11, 4, 9),
    datetime(2019, 3, 2, 12),
]

VALID_CELLS = {
    "invoice_no": INVOICES,
    "stock_code": CODES,
    "description": DESCRIPTIONS,
    "quantity": ["1", "01", "3", "-2", "0", "-0", None, "2147483647", "-2147483648"],
    "invoice_date": [
        *map(str, TIMESTAMPS),
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ],
    "unit_price": [
        "1",
        "1.0",
        "2.5",
        "007.12345",
        "0.00005",
        "0.00004",
        "0",
        "-1",
        None,
    ],
    "customer_id": [None, "", "7", "007", "-1", "9223372036854775807"],
    "country": [*COUNTRY_NAMES, None, " ", "y" * 100],
}
INVALID_CELLS = {
    "quantity": ["+3", "1e2", "1.0", "٣", "9223372036854775808", "1 2", "\u00a01", "-"],
    "invoice_date": [
        "2024-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-1-5 10:00:00",
        "today",
    ],
    "unit_price": [".5", "5.", "1e2", "2,45", "NaN", "99999999999999.99995"],
    "customer_id": ["7.0", "guest"],
}


def generate_edge_case_tables(seed, size=300):
    """Return rows keyed by table. The text sheet is loadable; the typed workbook has rows that cannot be stored."""
    rng = random.Random(seed)
    sheet = _generate_sheet_rows(rng, size)
    facts = [
        _generate_sale_row(rng, line_seq) | {"sale_sk": 3 * line_seq}
        for line_seq in range(2, size)
    ]
    for fact, row in zip(facts[::2], sheet[::2], strict=False):
        fact |= {
            name: (row[name] or "").strip("\0\t\r\n ") or "none"
            for name in ("invoice_no", "stock_code")
        }
    facts += [
        fact | {"line_seq": -key, "sale_sk": -key, "batch_id": "b-2"}
        for key, fact in enumerate(facts[:20])
    ]
    date_update = {"invoice_date": datetime(2019, 5, 1)}
    work = [
        rng.choice(
            [fact, fact | date_update, _generate_sale_row(rng, fact["line_seq"])]
        )
        for fact in facts[::3]
    ]
    days = [
        (2, date(2018, 11, 1), "Quinta-feira"),
        (4, date(2018, 11, 4), "Dom."),
        (0, date(2000, 11, 4), "?"),
    ]
    products = [
        {
            "product_sk": 2 * index,
            "stock_code": code,
            "description": rng.choice(DESCRIPTIONS),
            **AUDIT_TIMESTAMPS,
        }
        for index, code in enumerate([*CODES[:4], "FRT", "unsold"])
    ]
    return {
        SHEET: sheet,
        WORKBOOK: _generate_workbook_rows(rng, size),
        SOURCE_FILES: _generate_source_files(rng),
        WORK: work,
        FACT: facts,
        PRODUCT: products,
        COUNTRY: [
            {"country_sk": 2 * index, "country": name, **AUDIT_TIMESTAMPS}
            for index, name in enumerate(COUNTRY_NAMES[:3])
        ],
        CALENDAR: [_make_calendar_row(*day) for day in days],
        QUARANTINE: _generate_quarantine_rows(rng),
        RUN_LOG: _generate_run_log_rows(rng),
        FACT_DRAFT: _sample_with_faults(
            rng,
            facts,
            {"invoice_no": "9" * 21, "batch_id": "b" * 65, "unit_price": Decimal(0)},
        ),
        PRODUCT_DRAFT: _sample_with_faults(rng, products, {"stock_code": "x" * 51}),
    }


def _generate_sheet_rows(rng, size):
    records = []
    for _ in range(size):
        cells = {name: rng.choice(choices) for name, choices in VALID_CELLS.items()}
        cells |= {
            name: rng.choice(choices)
            for name, choices in INVALID_CELLS.items()
            if rng.random() < 0.08
        }
        records.append(rng.choice(records) if records and rng.random() < 0.3 else cells)
    # Add distinct rows with colliding checksums, and completely blank rows.
    records += [
        sheet_row(0, stock_code="A\x1fB", description="C"),
        sheet_row(0, stock_code="A", description="B\x1fC"),
    ]
    records += [dict.fromkeys(SOURCE_COLUMNS), dict.fromkeys(SOURCE_COLUMNS, " ")]

    def pad_randomly(cell):
        return rng.choice([cell, cell, cell, f" {cell or ''}\t", f"\0{cell or ''}\r\n"])

    return [
        {
            "line_seq": line_seq,
            **{name: pad_randomly(cells[name]) for name in SOURCE_COLUMNS},
        }
        for line_seq, cells in enumerate(records, start=2)
    ]


def _generate_sale_row(rng, line_seq):
    row = make_sale_row(
        line_seq,
        invoice_no=rng.choice([*INVOICES, ""]),
        stock_code=rng.choice(CODES),
        description=rng.choice(DESCRIPTIONS),
        quantity=rng.choice([1, 1, 3, 0, -2, 2**31 - 1, -(2**31)]),
        invoice_date=rng.choice(TIMESTAMPS),
        unit_price=Decimal(rng.choice(["1", "2.5", "0.0001", "7.1235"])),
        customer_id=rng.choice(CUSTOMERS),
        country=rng.choice(COUNTRY_NAMES),
        batch_id=rng.choice(BATCH_IDS),
        updated_at=rng.choice(TIMESTAMPS),
        **{
            dimension.surrogate: rng.choice([0, 2, 2, 4, 99])
            for dimension in DIMENSIONS
        },
    )
    faults = [
        {"amount": round(row["amount"], 2)},
        {"is_cancellation": rng.random() < 0.5},
    ]
    return row | rng.choice([{}, {}, {}, *faults])


def _generate_workbook_rows(rng, size):
    prices = [
        "0.12345",
        "0.12355",
        "0.12345001",
        "12",
        "100",
        "0.00005",
        "-0.00001",
        "-1.5",
        "99999999999999.99999",
    ]
    choices = {
        "invoice_no": [*INVOICES, " 7 ", None, "9" * 21],
        "stock_code": [*CODES, "", "x" * 51],
        "description": DESCRIPTIONS,
        "quantity": [1, 3, 1000, -2, 0, None, 2**31, -(2**63)],
        "invoice_date": [
            *TIMESTAMPS,
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            datetime(1, 1, 1),
            None,
        ],
        "unit_price": [*map(Decimal, prices), Decimal(10**13), None],
        "customer_id": CUSTOMERS,
        "country": [*COUNTRY_NAMES, None, "y" * 101],
    }
    records = [
        {name: rng.choice(cells) for name, cells in choices.items()}
        for _ in range(size)
    ]
    return [
        {"line_seq": line_seq, **cells}
        for line_seq, cells in enumerate([*records, *records[:30], {}], start=2)
    ]


def _generate_source_files(rng):
    def format_csv_field(cell):
        text = (cell or "").replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if {",", '"'} & set(text) or rng.random() < 0.2
            else text
        )

    lines = [
        ",".join(format_csv_field(row[name]) for name in SOURCE_COLUMNS)
        for row in _generate_sheet_rows(rng, 60)
    ]
    lines += [
        "",
        " \t",
        ",,,,,,,",
        '""," ",,,,,,',
        ",,,,,,",
        "1,2,3,4,5,6,7,8,9",
        HEADER,
        "\u00a0",
    ]
    lines += [
        '1,a"b,3,4,5,6,7,8',
        '1,"open,3,4,5,6,7,8',
        '1, "a",3,4,5,6,7,8',
        '1,2,3,4,5,6,7,"8"\r',
    ]

    def make_csv(line_ending, suffix):
        return line_ending.join([HEADER, *rng.choices(lines, k=70)]) + suffix

    contents = [
        make_csv("\n", "\n"),
        make_csv("\r\n", "\r\n"),
        "\ufeff" + make_csv("\n", ""),
        make_csv("\r\n", "\r"),
    ]
    contents += [
        contents[0],
        "\ufeff" + contents[2],
        contents[0].lower(),
        "\n" + contents[0],
    ]
    contents += ["", "\ufeff", HEADER, HEADER + "\r", HEADER + "\r\n", None]
    valid_row = make_source_file_row(0, contents[1])
    return [
        *(
            make_source_file_row(100 - 3 * index, text)
            for index, text in enumerate(contents)
        ),
        valid_row | {"file_id": 1, "listed_sha256": valid_row["listed_sha256"].upper()},
        valid_row | {"file_id": 2, "listed_sha256": valid_row["listed_sha256"] + " "},
        valid_row | {"file_id": 3, "listed_sha256": None},
        valid_row | {"file_id": 4, "listed_sha256": None, "content": None},
    ]


def _make_calendar_row(date_sk, day, weekday_name):
    date_parts = {
        "day_no": day.day,
        "month_no": 11,
        "month_name": "Novembro",
        "quarter_no": 4,
        "year_no": day.year,
    }
    return {
        "date_sk": date_sk,
        "calendar_date": day,
        **date_parts,
        "weekday_name": weekday_name,
        **AUDIT_TIMESTAMPS,
    }


def _generate_quarantine_rows(rng):
    keys = [
        (batch, line, reason)
        for batch in BATCH_IDS
        for line in range(14)
        for reason in (*REJECT_REASONS, "other")
    ]
    return [
        sheet_row(
            line,
            invoice_no=rng.choice([None, "1001"]),
            description=rng.choice(DESCRIPTIONS),
        )
        | {
            "reject_id": 5 * index,
            "batch_id": batch,
            "reason": reason,
            "rejected_at": rng.choice(TIMESTAMPS),
        }
        for index, (batch, line, reason) in enumerate(rng.sample(keys, 200))
    ]


def _generate_run_log_rows(rng):
    runs = [
        ("b-1", 2, SUCCESS),
        ("B-1", 2, SUCCESS),
        ("b-2", 3, FAILED),
        ("é", 4, RUNNING),
        ("idle", 0, SUCCESS),
    ]
    return [
        {"batch_id": batch, "started_at": TIMESTAMPS[timestamp_index], "status": status}
        | {"error_message": rng.choice([None, "disk full"])}
        | {counter: rng.choice([0, 3, 700]) for counter in RUN_COUNTERS}
        for batch, timestamp_index, status in runs
    ]


def _sample_with_faults(rng, rows, faults):
    """Sample rows with replacement, randomly injecting nulls in any column and invalid values from ``faults``."""
    return [
        {
            name: rng.choices([value, None, faults.get(name, value)], [8, 1, 1])[0]
            for name, value in row.items()
        }
        for row in rng.choices(rows, k=len(rows) + 5)
    ]
