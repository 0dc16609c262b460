"""Calendar expressions for timezone-naive timestamps, independent of the session time zone and locale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    expr,
    lit,
    month,
    quarter,
    regexp_replace,
    trunc,
    weekday,
    year,
)

from tillhouse.tables import TIME

# Portuguese names stored in the calendar dimension; months start at January, weekdays at Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)


def time_literal(timestamp: datetime) -> Column:
    return expr(f"{TIME} '{timestamp.isoformat()}'")


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def month_label(month_start: Column) -> Column:
    """Format a month's start date as ``yyyy-MM``."""
    return regexp_replace(month_start.cast("string"), "-01$", "")


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes for ``date``, keyed by column name."""
    return {
        "day_no": day(date).cast("smallint"),
        "month_no": month(date).cast("smallint"),
        "month_name": lit(list(MONTH_NAMES))[month(date) - 1],
        "quarter_no": quarter(date).cast("smallint"),
        "year_no": year(date).cast("smallint"),
        "weekday_name": lit(list(WEEKDAY_NAMES))[weekday(date)],
    }
