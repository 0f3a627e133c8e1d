"""Calendar arithmetic on dates and naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    month,
    struct,
    to_date,
    trunc,
    year,
)

GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate ``date_col`` to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    day = to_date(date_col)
    return day if grain == "day" else trunc(day, grain)


def reporting_month(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month, aliased as ``reporting_month``."""
    return period_start(date_col, "month").alias("reporting_month")


def explode_periods(date_col: Column | str, grains: tuple[str, ...]) -> Column:
    """Explode ``date_col`` into one ``(grain, period_start)`` row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
