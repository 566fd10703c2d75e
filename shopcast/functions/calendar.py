"""Calendar parts and the yearly shopping events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Season labels by calendar quarter, 1 to 4.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]

# Order reports treat Friday and Saturday as the weekend; the forecasting
# models use Saturday and Sunday.  Days are numbered Monday 0 to Sunday 6.
ORDER_WEEKEND_DAYS = (4, 5)
MODEL_WEEKEND_DAYS = (5, 6)

# The four yearly shopping events: fixed dates, plus Black Friday, the day
# after the fourth Thursday of November.
VALENTINES_DAY = "Valentine's Day"
MOTHERS_DAY = "Mother's Day"
BLACK_FRIDAY = "Black Friday"
CHRISTMAS = "Christmas"
FIXED_SHOPPING_EVENTS = [(VALENTINES_DAY, 2, 14), (MOTHERS_DAY, 3, 21), (CHRISTMAS, 12, 25)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(ts: str | Column) -> Column:
    """Season label of a date or time by its calendar quarter; null without a time."""
    quarter = F.quarter(_col(ts))
    label = F.when(quarter == 1, F.lit(SEASONS[0]))
    for number, name in enumerate(SEASONS[1:], start=2):
        label = label.when(quarter == number, F.lit(name))
    return label


def weekday_monday0(d: str | Column) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(_col(d))


def is_weekday_in(d: str | Column, days: tuple[int, ...]) -> Column:
    return weekday_monday0(d).isin(*days)


def nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """Date of the n-th given weekday (Monday 0) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    shift = F.pmod(F.lit(weekday) - F.weekday(first), F.lit(7)) + F.lit(7 * (n - 1))
    return F.date_add(first, shift.cast("int"))


def black_friday(year: Column) -> Column:
    """The day after November's fourth Thursday."""
    return F.date_add(nth_weekday(year, 11, 3, 4), 1)


def shopping_event_dates(year: Column) -> list[tuple[str, Column]]:
    """Name and date of every shopping event of a year."""
    fixed = [(name, F.make_date(year, F.lit(m), F.lit(d))) for name, m, d in FIXED_SHOPPING_EVENTS]
    return [*fixed, (BLACK_FRIDAY, black_friday(year))]


def shopping_events(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per year and shopping event: ``(year, event, date)``."""
    y = F.col(year_col).cast("int")
    events = [F.struct(F.lit(name).alias("event"), date.alias("date")) for name, date in shopping_event_dates(y)]
    return (years.select(y.alias("year"), F.inline(F.array(*events)))
            .select("year", "event", "date"))


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``."""
    angle = F.lit(2 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
