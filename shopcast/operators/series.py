"""Gap-free daily series and their window features.

A series is keyed by shop (and category for demand) and holds one row per
day from its first to its last active day.  Days are aggregated with a
partial (map-side) aggregate before any shuffle; the spine of days is
generated per series, so window work per task is bounded by the length of
the calendar, not by the volume of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import cyclic, shopping_event_dates

DAILY_FEATURE_COLUMNS = (
    "shop_id", "date", "total", "subtotal", "item_count",
    "total_7d_avg", "total_7d_std", "total_30d_avg", "total_30d_std",
    "total_90d_avg", "total_90d_std", "items_7d_avg", "items_30d_avg", "items_90d_avg",
    "total_prev_day", "total_prev_week", "total_prev_month", "total_prev_season",
    "items_prev_day", "items_prev_week", "items_prev_month", "items_prev_season",
    "total_growth_1d", "total_growth_1w", "total_growth_1m", "total_growth_1s",
    "quarter", "day_of_year", "week_of_year", "week_sin", "week_cos", "year_sin", "year_cos",
    "avg_order_value", "avg_items_per_order", "days_to_next_shopping_holiday",
    "next_shopping_holiday", "pre_holiday_period",
)

# Rolling windows (days) and lags (days, with their suffix) of the daily table.
ROLLING_DAYS = (7, 30, 90)
LAG_DAYS = {"day": 1, "week": 7, "month": 30, "season": 90}
GROWTH_SUFFIX = {"day": "1d", "week": "1w", "month": "1m", "season": "1s"}

# Days before a shopping event that count as its run-up.
PRE_HOLIDAY_DAYS = 7


def gap_fill(daily: DataFrame, keys, zero_columns, date_col: str = "date") -> DataFrame:
    """Add the missing days of each series, with ``zero_columns`` 0 on them.

    Each active day is repeated up to the day before the next one, so the
    work grows with the days of the result and the upstream plan runs once.
    """
    values = [c for c in daily.columns if c not in (*keys, date_col)]
    following = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = daily.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col(date_col)))
    days = spans.select("*", F.explode(F.sequence(F.col(date_col), F.col("_until"))).alias("_day"))
    active = F.col("_day") == F.col(date_col)
    return days.select(*keys, F.col("_day").alias(date_col), *[
        F.when(active, F.coalesce(F.col(c), F.lit(0).cast(daily.schema[c].dataType)))
        .otherwise(F.lit(0).cast(daily.schema[c].dataType)).alias(c)
        if c in zero_columns else F.when(active, F.col(c)).alias(c)
        for c in values])


def full_window_mean(col: str, w: Window, n: int) -> Column:
    """Mean over an ``n``-row frame, null until the frame holds ``n`` rows."""
    return F.when(F.count(F.lit(1)).over(w) == n, F.avg(col).over(w))


def full_window_std(col: str, w: Window, n: int) -> Column:
    """Sample standard deviation over an ``n``-row frame, null until full."""
    return F.when(F.count(F.lit(1)).over(w) == n, F.stddev_samp(col).over(w))


def growth(value: str, previous: Column) -> Column:
    """``value / previous - 1``, null when ``previous`` is 0 or null."""
    return F.when(previous != 0, F.col(value) / previous - F.lit(1.0))


DAY_SUMS = ("total", "subtotal", "item_count", "orders")


def sales_by_day(order_features: DataFrame, keys=("shop_id",)) -> DataFrame:
    """``DAY_SUMS`` per key and shop-local day that has orders."""
    dated = order_features.where(F.col("created_local").isNotNull())
    return dated.groupBy(*keys, F.to_date("created_local").alias("date")).agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("subtotal"), F.lit(0.0)).alias("subtotal"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_sales(order_features: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Per key and shop-local day: total, subtotal, item_count and order count, gap-filled."""
    return gap_fill(sales_by_day(order_features, keys), keys, DAY_SUMS)


def next_shopping_event(day: Column) -> Column:
    """The first shopping event on or after ``day``, as a struct of ``date`` and ``event``."""
    upcoming = [F.struct(date.alias("date"), F.lit(event).alias("event"))
                for year in (F.year(day), F.year(day) + 1) for event, date in shopping_event_dates(year)]
    return F.array_min(F.filter(F.array(*upcoming), lambda e: e["date"] >= day))


def build_daily_features(order_features: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Each shop's gap-free daily table with rolling, lag, growth, calendar and event features.

    Rolling statistics use ``subtotal`` and ``item_count`` over frames ending
    today and are null until the frame is full.  Growth is a fraction, null
    when the earlier value is 0.  The next shopping event follows
    from the day alone.
    """
    return with_daily_features(daily_sales(order_features, keys), keys)


def with_daily_features(daily: DataFrame, keys=("shop_id",)) -> DataFrame:
    """The table of :func:`build_daily_features` from gap-free ``daily`` sales."""
    w = Window.partitionBy(*keys).orderBy("date")
    cols = [F.col(c) for c in daily.columns]
    for n in ROLLING_DAYS:
        frame = w.rowsBetween(1 - n, 0)
        cols += [full_window_mean("subtotal", frame, n).alias(f"total_{n}d_avg"),
                 full_window_std("subtotal", frame, n).alias(f"total_{n}d_std"),
                 full_window_mean("item_count", frame, n).alias(f"items_{n}d_avg")]
    for name, lag in LAG_DAYS.items():
        cols += [F.lag("subtotal", lag).over(w).alias(f"total_prev_{name}"),
                 F.lag("item_count", lag).over(w).alias(f"items_prev_{name}")]
    featured = daily.select(*cols)
    week_sin, week_cos = cyclic(F.weekday("date"), 7)
    year_sin, year_cos = cyclic(F.dayofyear("date"), 365)
    with_events = (featured.withColumn("_event", next_shopping_event(F.col("date")))
                   .withColumn("next_shopping_holiday", F.col("_event.event")))
    days_to = F.datediff("_event.date", "date")
    return with_events.select(
        *keys, "date", "total", "subtotal", "item_count",
        *[F.col(c) for c in DAILY_FEATURE_COLUMNS[5:22]],
        *[growth("subtotal", F.col(f"total_prev_{name}")).alias(f"total_growth_{sfx}")
          for name, sfx in GROWTH_SUFFIX.items()],
        F.quarter("date").alias("quarter"),
        F.dayofyear("date").alias("day_of_year"),
        F.weekofyear("date").alias("week_of_year"),
        week_sin.alias("week_sin"), week_cos.alias("week_cos"),
        year_sin.alias("year_sin"), year_cos.alias("year_cos"),
        F.when(F.col("orders") > 0, F.col("subtotal") / F.col("orders")).alias("avg_order_value"),
        F.when(F.col("orders") > 0, F.col("item_count") / F.col("orders")).alias("avg_items_per_order"),
        days_to.alias("days_to_next_shopping_holiday"),
        "next_shopping_holiday",
        F.when(days_to <= PRE_HOLIDAY_DAYS, 1).otherwise(0).alias("pre_holiday_period"),
    )


def series_tail(daily: DataFrame, value: str = "subtotal", keys=("shop_id",), n: int = 30) -> DataFrame:
    """The ``n`` latest days of each series; ``recency`` 1 is the last day."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return (daily.select(*keys, "date", value, F.row_number().over(w).alias("recency"))
            .where(F.col("recency") <= n)
            .select(*keys, F.col("recency").cast("int"), "date", value))


def daily_category_demand(lines: DataFrame, keys=("shop_id", "category_group")) -> DataFrame:
    """Units per series and UTC day, zero-filled over each series' own span.

    ``lines`` are clean lines with ``category_group``.  Lines with an
    unparsable time or quantity are left out; quantities truncate toward 0.
    """
    from shopcast.functions.parsing import parse_quantity, utc_export_date
    usable = (lines.select(*keys, utc_export_date("created_at").alias("date"),
                           parse_quantity("quantity").alias("q"))
              .where(F.col("date").isNotNull() & F.col("q").isNotNull()))
    per_day = usable.groupBy(*keys, "date").agg(F.sum("q").cast("bigint").alias("quantity"))
    return gap_fill(per_day, keys, ("quantity",))
