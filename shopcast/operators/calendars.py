"""Calendars over the order history: shopping events and religious observances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.calendar import shopping_events
from shopcast.functions.parsing import local_export_date, local_export_time


def shopping_calendar(lines: DataFrame) -> DataFrame:
    """The four shopping events for every year of the order history plus the next year."""
    years = lines.agg(F.year(F.min(local_export_time("created_at"))).alias("lo"),
                      F.year(F.max(local_export_time("created_at"))).alias("hi"))
    year_list = (years.where(F.col("lo").isNotNull())
                 .select(F.explode(F.sequence("lo", F.col("hi") + 1)).alias("year")))
    return shopping_events(year_list)


def observance_days(observances: DataFrame) -> DataFrame:
    """One row per date inside any observance: ``(date, is_fasting, is_feast)``.

    Intervals are inclusive whole dates; overlaps count once.  The expansion
    is bounded by the calendar, a few hundred rows per year.
    """
    days = observances.select("kind", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    return days.groupBy("date").agg(
        F.max(F.when(F.col("kind") == "fasting", 1).otherwise(0)).alias("is_fasting"),
        F.max(F.when(F.col("kind") == "feast", 1).otherwise(0)).alias("is_feast"))


def observance_flags(lines: DataFrame, observances: DataFrame) -> DataFrame:
    """Every local date of the order history with its fasting and feast flags."""
    d = local_export_date("created_at")
    span = lines.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    flags = observance_days(observances)
    joined = days.join(flags, "date", "left")
    return joined.select("date",
                         F.coalesce(F.col("is_fasting"), F.lit(0)).cast("int").alias("is_fasting"),
                         F.coalesce(F.col("is_feast"), F.lit(0)).cast("int").alias("is_feast"))
