"""The service grid: services with traffic in each month, and their month-over-month changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import is_customer_contact
from ringledger.functions.time import truncate_to_day, start_of_day, truncate_to_month

_CELL_KEY = ("client", "tenant", "service", "media_type", "call_type")
GRID_COLUMNS = ("dt_m", *_CELL_KEY)


def build_service_grid(
    legacy_calls: DataFrame, direction_column: str = "call_type"
) -> DataFrame:
    """Return the distinct month and service combinations in inbound and outbound records.

    The name of the direction column varies between legacy platform exports.
    """
    return (
        legacy_calls.filter(is_customer_contact(direction_column))
        .select(
            start_of_day(truncate_to_month("start_time")),
            "tenant_service_name",
            "tenant_name_new",
            "service_name_new",
            "media_type",
            direction_column,
        )
        .toDF(*GRID_COLUMNS)
        .distinct()
    )


def find_grid_changes(grid: DataFrame) -> DataFrame:
    """Return the grid cells 'added' or 'dropped' between two consecutive months that both had traffic."""
    # Emit each cell twice: as current in its own month, and as the baseline for the next month.
    month = truncate_to_day("dt_m")
    month_entries = F.array(
        F.struct(month.alias("month"), F.lit(True).alias("now")),
        F.struct(F.add_months(month, 1).alias("month"), F.lit(False).alias("now")),
    )
    exploded_cells = grid.filter("dt_m IS NOT NULL").select(
        *_CELL_KEY, F.inline(month_entries)
    )
    in_both_months = F.expr("bool_or(now) AND bool_or(NOT now) AS in_both")
    comparable_months = (
        exploded_cells.groupBy("month")
        .agg(in_both_months)
        .filter("in_both")
        .select("month")
    )
    return (
        exploded_cells.groupBy("month", *_CELL_KEY)
        .agg(in_both_months, F.expr("IF(bool_or(now), 'added', 'dropped') AS movement"))
        .filter("NOT in_both")
        .join(comparable_months, "month", "left_semi")
        .select(start_of_day(F.col("month")).alias("dt_m"), *_CELL_KEY, "movement")
    )
