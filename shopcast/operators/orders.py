"""Orders: one row per order from clean lines, then calendar and basket features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import ORDER_WEEKEND_DAYS, season, weekday_monday0
from shopcast.functions.parsing import local_export_time, parse_number, parse_quantity, trim_space
from shopcast.operators.clean import first_non_null

# Order-level fields taken from the first line of the order that has them.
ORDER_FIELDS = (
    "shop_id", "subtotal", "shipping", "total", "discount_amount",
    "shipping_method", "payment_method", "province", "province_name",
    "cancelled_at", "refunded_amount",
)

ORDER_TABLE_COLUMNS = (
    "order_name", "shop_id", "created_local", "subtotal", "shipping", "total",
    "discount_amount", "shipping_method", "payment_method", "province",
    "province_name", "cancelled_at", "refunded_amount", "item_names", "skus",
    "item_codes", "prices", "compare_at_prices", "quantities", "line_discounts",
)

ORDER_FEATURE_COLUMNS = (
    "cancelled", "hour", "month", "year", "day_of_week", "year_month",
    "yearly_orders", "monthly_orders", "season", "holiday_name", "is_holiday",
    "is_weekend", "day_type", "item_count",
)


def build_order_table(clean: DataFrame) -> DataFrame:
    """Roll clean lines up to one row per ``order_name``.

    Order fields are the first non-null value in ``line_seq`` order.
    ``created_local`` is the first non-null ``created_at`` as shop-local wall
    time.  The line lists follow ``line_seq`` and include every export of the
    order; numeric lists keep only values that parse as finite numbers,
    quantities truncated toward zero.  Lines travel as one sorted array of
    structs, so a list can never pair one line's name with another's price.
    """
    line = F.struct(
        F.col("line_seq"),
        trim_space("item_name").alias("name"),
        F.col("sku"),
        F.col("item_code"),
        parse_number(F.col("price")).alias("price"),
        F.col("compare_at_price").alias("cap"),
        parse_quantity(F.col("quantity")).alias("qty"),
        parse_number(F.col("line_discount")).alias("disc"),
    )
    grouped = clean.groupBy("order_name").agg(
        *[first_non_null(c).alias(c) for c in ORDER_FIELDS],
        first_non_null("created_at").alias("_created_at"),
        F.sort_array(F.collect_list(line)).alias("_lines"),
    )

    def field(name: str, keep_valid: bool = False):
        values = F.transform(F.col("_lines"), lambda x: x[name])
        return F.filter(values, lambda v: v.isNotNull()) if keep_valid else values

    def finite_values(name: str):
        values = field(name, keep_valid=True)
        return F.filter(values, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))

    return grouped.select(
        "order_name", "shop_id",
        local_export_time(F.col("_created_at")).alias("created_local"),
        *[c for c in ORDER_FIELDS if c != "shop_id"],
        field("name").alias("item_names"),
        field("sku").alias("skus"),
        field("item_code").alias("item_codes"),
        field("price", keep_valid=True).alias("prices"),
        finite_values("cap").alias("compare_at_prices"),
        field("qty", keep_valid=True).alias("quantities"),
        field("disc", keep_valid=True).alias("line_discounts"),
    )


def build_order_features(orders: DataFrame, holidays: DataFrame, period_counts: bool = True) -> DataFrame:
    """Add calendar, cancellation, holiday, weekend, period-count and basket features.

    ``holidays`` has ``holiday_date`` and ``holiday_name``, one row per date.
    Orders without a creation time get null calendar, holiday and period
    columns, ``False`` flags, and count in no period.  The period counts are
    a grouped aggregate joined back, not an unpartitioned window; without
    ``period_counts`` they are null and the orders are read only once.
    """
    t = F.col("created_local")
    base = orders.select(
        "*",
        F.col("cancelled_at").isNotNull().cast("int").alias("cancelled"),
        F.hour(t).alias("hour"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.date_format(t, "EEEE").alias("day_of_week"),
        F.date_format(t, "yyyy-MM").alias("year_month"),
        season(t).alias("season"),
        F.to_date(t).alias("_date"),
        F.aggregate(F.col("quantities"), F.lit(0).cast("bigint"),
                    lambda acc, q: acc + q).alias("item_count"),
    )
    if period_counts:
        dated = base.where(F.col("year").isNotNull())
        periods = (dated.groupBy("shop_id", "year", "year_month").agg(F.count(F.lit(1)).alias("monthly_orders"))
                   .withColumn("yearly_orders", F.sum("monthly_orders").over(Window.partitionBy("shop_id", "year"))))
        base = base.join(F.broadcast(periods), ["shop_id", "year", "year_month"], "left")   # a row per shop and month
    else:
        base = base.withColumns({c: F.lit(None).cast("bigint") for c in ("yearly_orders", "monthly_orders")})
    calendar = holidays.select(F.col("holiday_date").alias("_date"), "holiday_name").dropDuplicates(["_date"])
    joined = base.join(calendar, "_date", "left")
    is_holiday = F.col("holiday_name").isNotNull()
    is_weekend = F.coalesce(weekday_monday0(t).isin(*ORDER_WEEKEND_DAYS), F.lit(False))
    return joined.select(
        *ORDER_TABLE_COLUMNS,
        "cancelled", "hour", "month", "year", "day_of_week", "year_month",
        "yearly_orders", "monthly_orders", "season", "holiday_name",
        is_holiday.alias("is_holiday"),
        is_weekend.alias("is_weekend"),
        F.when(is_holiday, F.lit("Holiday")).when(is_weekend, F.lit("Weekend")).alias("day_type"),
        "item_count",
    )
