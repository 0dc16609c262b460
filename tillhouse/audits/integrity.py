"""Key, referential integrity and row-level checks for the star schema. Input rows are not assumed to be valid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, greatest, lit, when

from tillhouse.functions.calendar import day_of
from tillhouse.functions.money import total
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.frames import combine_summaries, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.tables import CALENDAR, PRODUCT, Table

# Violation conditions for fact rows. The cancellation flag is checked against an uppercase C only, so that
# lowercase cancellations accepted by the load are still reported here.
_FACT_RULES = {
    "bad_price": "unit_price <= 0",
    "bad_quantity": "quantity <= 0 AND NOT is_cancellation",
    "bad_flag": "startswith(invoice_no, 'C') != is_cancellation",
    "bad_amount": "unit_price * quantity != amount",
}


def union_table_results(results: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the per-table results of a check, labeling each row with its ``table_name``."""
    return union_by_name(
        *(
            df.select(lit(table.name).alias("table_name"), "*")
            for table, df in results.items()
        )
    )


def count_constraint_violations(
    tables: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the violating rows for each table and declared constraint."""
    return union_table_results(
        {table: count_violations(df, table, parents) for table, df in tables.items()}
    )


def count_rule_violations(fact_df: DataFrame) -> DataFrame:
    """Return one row of violation counts per rule, plus ``any_rule``. A null condition is not a violation."""
    rules = {**_FACT_RULES, "any_rule": " OR ".join(_FACT_RULES.values())}
    return fact_df.selectExpr(
        *(f"count_if({condition}) AS {name}" for name, condition in rules.items())
    )


def count_orphaned_facts(
    fact_df: DataFrame,
    product_df: DataFrame,
    country_df: DataFrame,
    calendar_df: DataFrame,
) -> DataFrame:
    """Return one row counting facts with a null or unmatched product, country or date key, per key and overall.

    Facts are pre-aggregated before joining the product dimension, the only one that grows with the business.
    """

    def flag_orphans(
        df: DataFrame, dimension_df: DataFrame, join_key: str, flag_column: str
    ) -> DataFrame:
        keys_df = (
            dimension_df.select(join_key).distinct().withColumn(flag_column, lit(False))
        )
        return lookup(df, keys_df, join_key, how="left").withColumn(
            flag_column, col(flag_column).isNull()
        )

    flagged_df = flag_orphans(
        flag_orphans(fact_df, country_df, "country_sk", "without_country"),
        calendar_df,
        "date_sk",
        "without_date",
    )
    counts_df = flagged_df.groupBy(
        "product_sk", "without_country", "without_date"
    ).count()
    orphan_flags = ("without_product", "without_country", "without_date")
    return (
        flag_orphans(counts_df, product_df, "product_sk", "without_product")
        .withColumn("without_any", greatest(*orphan_flags))
        .agg(
            total("count").alias("fact_rows"),
            *(
                total(when(col(flag), col("count"))).alias(flag)
                for flag in (*orphan_flags, "without_any")
            ),
        )
    )


def count_key_mismatches(
    fact_df: DataFrame, product_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return one row counting facts whose product or date key references a different stock code or day.

    These facts satisfy every constraint but are reported under the wrong product or weekday. A key that
    references multiple dimension rows is correct only if all of them match.
    """

    def count_mismatches(
        fact_value: Column, dimension_df: DataFrame, table: Table, output_column: str
    ) -> DataFrame:
        (business_key,) = table.key
        bounds_df = dimension_df.groupBy(table.surrogate).agg(
            F.min(business_key).alias("least"), F.max(business_key).alias("greatest")
        )
        counts_df = fact_df.groupBy(table.surrogate, fact_value.alias("own")).count()
        mismatches_df = lookup(counts_df, bounds_df, table.surrogate).where(
            "own != least OR own != greatest"
        )
        return mismatches_df.agg(total("count").alias(output_column))

    return combine_summaries(
        count_mismatches(col("stock_code"), product_df, PRODUCT, "wrong_product"),
        count_mismatches(day_of("invoice_date"), calendar_df, CALENDAR, "wrong_date"),
    )


def find_inconsistent_invoices(fact_df: DataFrame) -> DataFrame:
    """Return invoices whose lines differ in customer, country, day or cancellation flag, as listed in ``differ_in``.

    Reports count such an invoice once per distinct customer, country, month or cancellation flag.
    """
    conflict_rules = {
        "customer": "min(customer_id) != max(customer_id) OR count(customer_id) NOT IN (0, count(*))",
        "country": "min(country_sk) != max(country_sk)",
        "day": "date(min(invoice_date)) != date(max(invoice_date))",
        "flag": "min(is_cancellation) != max(is_cancellation)",
    }
    conflicts = concat_ws(
        ",",
        *(when(expr(condition), name) for name, condition in conflict_rules.items()),
    )
    invoices_df = fact_df.groupBy("invoice_no").agg(
        count("*").alias("line_count"), conflicts.alias("differ_in")
    )
    return invoices_df.where(col("differ_in") != "")
