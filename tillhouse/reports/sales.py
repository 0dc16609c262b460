"""Sales aggregations: overall, by invoice and by time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from tillhouse.functions.calendar import day_of, month_label, month_of
from tillhouse.functions.money import average
from tillhouse.reports.measures import (
    REVENUE_MEASURES,
    UNIT_MEASURES,
    distinct_sale_invoices,
    indicators,
    roll_up,
    totals,
)
from tillhouse.session import checkpoint_dataframe
from tillhouse.tables import MONEY

MONTHLY_MEASURES = (
    *REVENUE_MEASURES,
    "units_sold",
    "sale_invoices",
    "cancelled_invoices",
)


def overall(fact: DataFrame) -> DataFrame:
    """Return the overall KPIs as a single row. An empty fact table yields zeros and null timestamps."""
    return indicators(fact).select(
        *REVENUE_MEASURES,
        *UNIT_MEASURES,
        "average_ticket",
        "gross_ticket",
        "cancellation_rate_pct",
        "sale_invoices",
        "cancelled_invoices",
        "total_invoices",
        "cancellation_lines",
        "null_customers",
        "fact_rows",
        "first_invoice_at",
        "last_invoice_at",
    )


def with_month_start(df: DataFrame) -> DataFrame:
    """Add ``month_start``. Cancellations use their own invoice date, not the date of the original sale."""
    return df.withColumn("month_start", month_of("invoice_date"))


def pre_aggregate_invoices(fact: DataFrame) -> DataFrame:
    """Compute invoice totals that can replace the fact table in the overall, monthly and country reports."""
    invoices = totals(
        with_month_start(fact), "invoice_no", "month_start", "country_sk", "customer_id"
    )
    return invoices.withColumn("invoice_date", col("first_invoice_at"))


def monthly(fact: DataFrame) -> DataFrame:
    """Return KPIs for each month in the fact table. An invoice with lines in two months counts in both."""
    return indicators(with_month_start(fact), "month_start").select(
        "month_start",
        month_label(col("month_start")).alias("year_month"),
        *MONTHLY_MEASURES,
        "cancellation_rate_pct",
    )


def aggregate_by_invoice(fact: DataFrame) -> DataFrame:
    """Return totals per invoice, with its earliest timestamp, minimum customer ID and distinct product count."""
    by_product = totals(
        fact, "invoice_no", "stock_code", customer_id=F.min("customer_id")
    )
    return roll_up(
        by_product,
        "invoice_no",
        customer_id=F.min("customer_id"),
        products=count("stock_code"),
    ).select(
        "invoice_no",
        col("first_invoice_at").alias("invoice_at"),
        (col("cancellation_lines") > 0).alias("is_cancellation"),
        "customer_id",
        col("fact_rows").alias("line_count"),
        "products",
        "net_units",
        *REVENUE_MEASURES,
    )


def compute_daily_revenue(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute revenue and a running net total per country for every date from the first to the last trading day.

    Date gaps are filled by exploding each trading day into the dates up to the next one, which avoids a calendar
    join. Each country's window partition has at most one row per day, regardless of its fact row count.
    """
    by_day = totals(fact.withColumn("day", day_of("invoice_date")), "country_sk", "day")
    daily_sales = checkpoint_dataframe(
        by_day.join(countries, "country_sk").select(
            "country", "day", col("fact_rows").alias("line_count"), *REVENUE_MEASURES
        )
    )
    date_range = daily_sales.agg(
        struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    country_window = Window.partitionBy("country").orderBy("day")
    spans = daily_sales.withColumns(
        {
            "running_net": F.sum("net_revenue").over(country_window).cast(MONEY),
            "span_start": when(
                lag("day").over(country_window).isNull(), date_range["first"]
            ).otherwise(col("day")),
            "span_end": coalesce(
                date_sub(lead("day").over(country_window), 1), date_range["last"]
            ),
        }
    )
    date = col("calendar_date")
    return spans.withColumn(
        "calendar_date", explode(sequence("span_start", "span_end"))
    ).select(
        "country",
        date,
        *(
            when(date == col("day"), col(name)).otherwise(0).alias(name)
            for name in ("line_count", *REVENUE_MEASURES)
        ),
        when(date >= col("day"), col("running_net")).otherwise(0).alias("running_net"),
    )


def aggregate_by_calendar(
    fact: DataFrame, countries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate KPIs by country, year, quarter and weekday, using the stored dimension attributes."""
    group_keys = ("country", "year_no", "quarter_no", "weekday_name")
    invoice_totals = (
        totals(fact, "country_sk", "date_sk", "invoice_no")
        .join(countries, "country_sk")
        .join(calendar, "date_sk")
    )
    aggregated = roll_up(
        invoice_totals,
        *group_keys,
        trading_days=count_distinct("date_sk"),
        sale_invoices=distinct_sale_invoices(),
    )
    average_ticket = average(col("net_revenue"), col("sale_invoices"))
    return aggregated.select(
        *group_keys,
        "trading_days",
        *REVENUE_MEASURES,
        "units_sold",
        "sale_invoices",
        average_ticket.alias("average_ticket"),
    )
