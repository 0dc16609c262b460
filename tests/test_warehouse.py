"""Test versioning, merges and maintenance of warehouse tables."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    SOLD_AT,
    STORED_AT,
    export_tables,
    make_dataframe,
    make_sale_row,
)
from tests.comparing import values
from tillhouse.audits.queries import warehouse_constraints
from tillhouse.datasets import TRIAL_RUN
from tillhouse.quality.treatment import validate_and_write_batch
from tillhouse.sources.parquet import read_paths
from tillhouse.tables import (
    CALENDAR,
    SOURCE_COLUMNS,
    COUNTRY,
    DUPLICATE,
    FACT,
    PRODUCT,
    QUARANTINE,
    RUN_COUNTERS,
    RUN_LOG,
    SUCCESS,
    WAREHOUSE_TABLES,
    WORK,
)
from tillhouse.warehouse.dimensions import (
    extract_dimension_members,
    upsert_dimensions_incrementally,
)
from tillhouse.warehouse.store import ConcurrentWriteError, Warehouse


def products(spark, *stock_codes):
    return make_dataframe(
        spark,
        PRODUCT,
        [
            make_sale_row(key, product_sk=key, stock_code=code)
            for key, code in enumerate(stock_codes, 1)
        ],
    )


def test_warehouse_create_is_idempotent(spark, warehouse):
    for table in WAREHOUSE_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
    warehouse.replace(PRODUCT, products(spark, "A"))
    assert values(
        Warehouse.create(spark, warehouse.folder).read(PRODUCT), "stock_code"
    ) == [("A",)]


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path))


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace(PRODUCT, products(spark, "old"))
    path = warehouse.write(PRODUCT, products(spark, "new"))
    reader = warehouse.reopen()
    warehouse.commit(replace={PRODUCT: [path]})
    assert values(reader.read(PRODUCT), "stock_code") == [("old",)]
    assert values(reader.reopen().read(PRODUCT), "stock_code") == [("new",)]


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, warehouse):
    stale_writer = warehouse.reopen()
    warehouse.replace(PRODUCT, products(spark, "first"))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(PRODUCT, products(spark, "second"))
    assert values(warehouse.reopen().read(PRODUCT), "stock_code") == [("first",)]


def test_incremental_upsert_rewrites_only_files_with_changed_members(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path / "odd name [1] 100% é"))

    def upsert_and_list_files(*rows):
        upsert_dimensions_incrementally(
            warehouse,
            extract_dimension_members(make_dataframe(spark, WORK, rows)),
            TRIAL_RUN.now(),
        )
        return set(warehouse.read(PRODUCT).inputFiles())

    initial_files = upsert_and_list_files(
        make_sale_row(2), make_sale_row(3, description=None)
    )
    other_dimension_paths = {
        table: warehouse.paths(table) for table in (COUNTRY, CALENDAR)
    }
    added_files = (
        upsert_and_list_files(make_sale_row(3, description=None), make_sale_row(4))
        - initial_files
    )
    current_files = upsert_and_list_files(
        make_sale_row(2), make_sale_row(4, description="Jug"), make_sale_row(1)
    )

    assert (
        initial_files <= current_files
        and added_files
        and not added_files & current_files
    )
    assert other_dimension_paths == {
        table: warehouse.paths(table) for table in other_dimension_paths
    }
    expected = [(1, "P2", "Mug"), (2, "P3", None), (3, "P4", "Jug"), (4, "P1", "Mug")]
    assert (
        values(warehouse.read(PRODUCT), "product_sk", "stock_code", "description")
        == expected
    )


def test_constraints_are_checked_for_every_warehouse_table(spark, tmp_path):
    run_row = {
        "batch_id": "b",
        "started_at": STORED_AT,
        "status": SUCCESS,
        **dict.fromkeys(RUN_COUNTERS, 0),
    }
    rejected_row = {
        "reject_id": 1,
        "batch_id": "b",
        "line_seq": 2,
        "reason": DUPLICATE,
        "rejected_at": STORED_AT,
    }
    calendar_row = {
        "calendar_date": SOLD_AT.date(),
        "day_no": 5,
        "month_no": 13,
        "quarter_no": 1,
        "year_no": 2024,
    }
    tables = {
        RUN_LOG: [run_row | {"status": "DONE", "finished_at": SOLD_AT}],
        QUARANTINE: [rejected_row, rejected_row | {"reject_id": 2}],
        WORK: [make_sale_row(2, country="y" * 101)],
        PRODUCT: [make_sale_row(2)],
        COUNTRY: [],
        CALENDAR: [make_sale_row(2, **calendar_row, month_name="Janeiro")],
        FACT: [make_sale_row(2)],
    }
    assert values(
        warehouse_constraints(spark, export_tables(tmp_path, tables)).where(
            "violations > 0"
        )
    ) == [
        (CALENDAR.name, "check", "month_no", 1),
        (CALENDAR.name, "not_null", "weekday_name", 1),
        (FACT.name, "foreign", "country_sk", 1),
        (QUARANTINE.name, "unique", "natural_key", 1),
        (RUN_LOG.name, "check", "finished_at", 1),
        (RUN_LOG.name, "check", "status", 1),
        (WORK.name, "length", "country", 1),
    ]


def test_work_lines_reuse_staging_row_hash(spark, warehouse):
    source_values = (
        "1",
        "A",
        "MUG",
        "2",
        "2024-01-02 03:04:00",
        "1.5",
        "7",
        "Veldoria",
    )
    # Use fake row hashes so that a recomputed hash would not match.
    staged_df = spark.range(2, 4).selectExpr(
        "id AS line_seq", "concat('staged-', id) AS row_hash"
    )
    result = validate_and_write_batch(
        warehouse,
        staged_df.withColumns(
            dict(zip(SOURCE_COLUMNS, map(lit, source_values), strict=True))
        ),
        TRIAL_RUN,
    )
    assert values(
        read_paths(spark, result.work_paths, WORK), "line_seq", "row_hash"
    ) == [(2, "staged-2")]
    assert values(result.rejected, "line_seq", "reason") == [(3, DUPLICATE)]


@pytest.mark.parametrize("order", [(), ("id",)])
def test_partitioned_write_produces_one_ordered_file_per_outcome(
    spark, warehouse, order
):
    df = spark.range(999, -1, -1, 1).selectExpr(
        "id", "if(id % 2 = 0, 'even', 'odd') AS outcome"
    )
    for min_id, paths in enumerate(
        warehouse.write_apart(WORK, df, ("even", "odd"), order)
    ):
        stored_df = spark.read.parquet(*paths)
        assert len(stored_df.inputFiles()) == 1
        assert [row.id for row in stored_df.collect()] == sorted(
            range(min_id, 1000, 2), reverse=not order
        )
