"""Write-audit-publish: new table versions replace the current ones only if they satisfy every constraint."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.audits.integrity import count_constraint_violations, union_table_results
from tillhouse.operators.constraints import foreign_key_violations
from tillhouse.operators.frames import union_by_name
from tillhouse.session import checkpoint_dataframe, run_in_parallel
from tillhouse.tables import WAREHOUSE_TABLES, Table
from tillhouse.warehouse.store import Warehouse


class PublishResult(NamedTuple):
    """Whether the candidate tables were published, and the violation counts per table and constraint."""

    published: bool
    report: DataFrame


def validate_and_publish(
    warehouse: Warehouse, candidates: Mapping[Table, DataFrame]
) -> PublishResult:
    """Publish all candidate tables atomically, or none if any violates a constraint. Violations are not repaired.

    The tables are written first and their files are validated, so readers get exactly the data that passed. Foreign
    keys are checked against the post-commit state, including those from existing tables to candidate tables.
    """
    written_paths = run_in_parallel(
        warehouse.spark,
        *(partial(warehouse.write, *entry) for entry in candidates.items()),
    )
    paths_by_table = {
        table: [path] for table, path in zip(candidates, written_paths, strict=True)
    }
    preview_dfs = {
        table: warehouse.preview(paths_by_table).read(table)
        for table in (*WAREHOUSE_TABLES, *candidates)
    }
    inbound_fk_reports = [
        union_table_results(
            {
                table: foreign_key_violations(
                    preview_dfs[table], column, preview_dfs[parent]
                )
            }
        )
        for table in WAREHOUSE_TABLES
        for column, parent in table.parents.items()
        if parent in candidates and table not in candidates
    ]
    written_dfs = {table: preview_dfs[table] for table in candidates}
    report = checkpoint_dataframe(
        union_by_name(
            count_constraint_violations(written_dfs, preview_dfs), *inbound_fk_reports
        )
    )
    is_valid = report.where(col("violations") > 0).count() == 0
    if is_valid:
        warehouse.commit(replace=paths_by_table)
    return PublishResult(is_valid, report)
