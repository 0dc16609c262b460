"""An as-of join that avoids both pairing every probe with every earlier event and sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, struct

from tillhouse.functions.calendar import day_of
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint_dataframe


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each probe row to the latest event with the same ``keys`` at or before the probe's ``time_col``.

    The event is added as the struct ``output_col``, holding its timestamp and other non-key columns. Ties are broken
    by the greatest values of those columns. The struct is null if no event matches or a join key is null.

    Events and probes are aggregated to one row per key and timestamp. A window partitioned by day finds same-day
    matches, and a second window, over one row per day, forward-fills the latest event across days.
    """
    probe_times = probes.select(*keys, time_col).dropna()
    event = struct(
        time_col,
        *(column for column in events.columns if column not in (*keys, time_col)),
    )
    candidates = lookup(events, probe_times.select(*keys).distinct(), *keys).select(
        *keys, time_col, event.alias(output_col)
    )
    timeline = checkpoint_dataframe(
        union_by_name(candidates, probe_times.withColumn("probed", lit(True)))
        .groupBy(*keys, time_col)
        .agg(F.max(output_col).alias(output_col), bool_or("probed").alias("probed"))
        .withColumn("day", day_of(time_col))
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(*keys, "day")
        .agg(F.max(output_col).alias(output_col))
        .select(
            *keys,
            "day",
            F.max(output_col).over(prior_days_window).alias("before_today"),
        )
    )
    matches = (
        timeline.withColumn(
            "today",
            F.max(output_col).over(Window.partitionBy(*keys, "day").orderBy(time_col)),
        )
        .where("probed")
        .join(forward_filled, [*keys, "day"])
        .select(*keys, time_col, coalesce("today", "before_today").alias(output_col))
    )
    return lookup(probes, matches, *keys, time_col, how="left")
