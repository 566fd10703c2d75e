"""Jobs over lines, orders and days: cleaning, roll-ups, reports and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import calendars, profile, quality, reports, runs
from shopcast.operators.baskets import bought_together
from shopcast.operators.categories import categorize_products as _categorize
from shopcast.operators.orders import ORDER_FEATURE_COLUMNS
from shopcast.operators.orders import build_order_features as build_features
from shopcast.operators.orders import build_order_table as build_orders
from shopcast.operators.series import series_tail as _series_tail
from shopcast.functions.parsing import trim_space
from shopcast.plans import base
from shopcast.plans.base import job
from shopcast.session import new_work_dir
from shopcast.sources import tables as T

REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 3, 31)


# Cleaning and roll-ups ------------------------------------------------------

def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing a partial earlier write) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@job
def clean_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean lines, written as a table: filled order fields, imputed SKUs, title codes."""
    out = out_dir or new_work_dir(spark, "clean_lines")
    return write_table(spark, base.clean_lines(spark, tables_dir), f"{out}/clean_lines")


@job
def build_order_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders table: first non-null fields, local time and line lists per order."""
    out = out_dir or new_work_dir(spark, "orders")
    return write_table(spark, build_orders(base.clean_lines(spark, tables_dir)), f"{out}/orders")


@job
def build_order_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calendar, holiday, weekend, period-count and item-count features of every order.

    The written table holds every order column plus the features; the
    returned view keeps the order key and the derived features.
    """
    out = out_dir or new_work_dir(spark, "order_features")
    orders = write_table(spark, build_orders(base.clean_lines(spark, tables_dir)), f"{out}/orders")
    features = build_features(orders, T.read_table(spark, tables_dir, T.PUBLIC_HOLIDAYS))
    full = write_table(spark, features, f"{out}/order_features")
    return full.select("order_name", *ORDER_FEATURE_COLUMNS)


@job
def build_daily_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each shop's gap-free daily series with its window and calendar features, written as a table."""
    if out_dir is None:
        return base.daily_features(spark, tables_dir)
    return write_table(spark, base.daily_features(spark, tables_dir), f"{out_dir}/daily_features")


@job
def series_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 30 days of each shop's daily subtotal."""
    return _series_tail(base.daily_features(spark, tables_dir))


@job
def categorize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and category group of every distinct product title."""
    return _categorize(base.raw_lines(spark, tables_dir),
                       T.read_table(spark, tables_dir, T.CATEGORY_TERMS),
                       T.read_table(spark, tables_dir, T.CATEGORY_SYNONYMS))


@job
def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category groups each shop sells, with their line counts."""
    lines = base.categorised_lines(spark, tables_dir, base.raw_lines(spark, tables_dir))
    return lines.groupBy("shop_id", "category_group").agg(F.count(F.lit(1)).alias("lines"))


@job
def daily_category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per shop and category group by UTC date, zero-filled."""
    return base.category_demand(spark, tables_dir)


# Reports ---------------------------------------------------------------------

@job
def bar_sum_over_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of order total by shipping method over clean lines (once per line)."""
    return reports.group_sum(base.report_lines(spark, tables_dir), "shipping_method", "total")


@job
def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and share per payment method."""
    return reports.value_shares(base.orders(spark, tables_dir), "payment_method")


@job
def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of order totals per shop."""
    return reports.box_stats(base.orders(spark, tables_dir))


@job
def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of order totals per shop."""
    return reports.histogram(base.orders(spark, tables_dir))


@job
def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among order money columns and item count."""
    return reports.correlation_matrix(base.order_features(spark, tables_dir))


@job
def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_size_distribution(base.order_features(spark, tables_dir))


@job
def order_value_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_value_by_size(base.order_features(spark, tables_dir))


@job
def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orders_by(base.order_features(spark, tables_dir), "year")


@job
def revenue_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_season(base.order_features(spark, tables_dir))


@job
def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orders_by(base.order_features(spark, tables_dir), "year_month")


@job
def revenue_year_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_year_season(base.order_features(spark, tables_dir))


@job
def refund_cancellation_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_cancellation_by_month(base.order_features(spark, tables_dir))


@job
def orders_in_date_range(spark: SparkSession, tables_dir: str,
                         start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Orders created between two local dates, both whole days included."""
    return reports.orders_in_date_range(base.orders(spark, tables_dir), start, end)


@job
def explode_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per priced line: order, position, trimmed name and price."""
    return reports.explode_order_lines(base.raw_lines(spark, tables_dir))


@job
def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 title fragments per shop by units sold."""
    return reports.top_products(base.raw_lines(spark, tables_dir))


@job
def frequently_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products most often in the same order as each product, with confidence and lift."""
    return bought_together(base.raw_lines(spark, tables_dir))


def _priced_lines_with_order(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    lines = reports.explode_order_lines(base.raw_lines(spark, tables_dir))
    feats = base.order_features(spark, tables_dir).select("order_name", *columns)
    return lines.join(feats, "order_name")


@job
def product_yearly_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item by year matrix of mean unit price per shop, 0 for years without sales."""
    priced = _priced_lines_with_order(spark, tables_dir, ["year"])
    # Years, items and means all come from these lines, so they are derived once.
    return reports.product_yearly_price(base.written(spark, priced, "priced_lines"))


@job
def price_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_yoy(product_yearly_price(spark, tables_dir))


@job
def top_price_increases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_price_increases(price_yoy(spark, tables_dir))


def _holiday_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _priced_lines_with_order(spark, tables_dir, ["is_holiday", "holiday_name"])
    return lines.where(F.col("is_holiday"))


@job
def holiday_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_item_stats(_holiday_lines(spark, tables_dir))


@job
def items_per_holiday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holiday_lines(spark, tables_dir).groupBy("holiday_name").agg(
        F.count(F.lit(1)).alias("lines"))


@job
def top_holiday_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _holiday_lines(spark, tables_dir).groupBy("item").agg(F.count(F.lit(1)).alias("lines"))
    return reports.top_n(counts, [], [F.col("lines").desc(), F.col("item").asc()], 10, ["item", "lines"])


@job
def category_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and line revenue per shop, category group and order month."""
    lines = base.categorised_lines(spark, tables_dir)
    months = base.order_features(spark, tables_dir).select("order_name", "year_month")
    return reports.category_revenue_by_month(lines.join(months, "order_name"))


@job
def category_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category group in its shop's monthly units and line revenue."""
    return reports.category_share_by_month(category_revenue_by_month(spark, tables_dir))


@job
def repeat_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per shop and month (trimmed, lower-cased email) and how many had ordered before."""
    contacts = (base.raw_lines(spark, tables_dir)
                .select("order_name", F.lower(trim_space("email")).alias("customer"))
                .where(F.col("customer").isNotNull()).distinct())
    months = base.order_features(spark, tables_dir).select("order_name", "shop_id", "year_month")
    return reports.repeat_customers_by_month(contacts.join(months, "order_name"))


# Profiles and quality ----------------------------------------------------------

@job
def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(base.raw_lines(spark, tables_dir))


@job
def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_duplicates(base.raw_lines(spark, tables_dir))


@job
def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_describe(base.raw_lines(spark, tables_dir))


@job
def table_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_extent(base.raw_lines(spark, tables_dir))


@job
def split_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.split_by_type(spark, base.raw_lines(spark, tables_dir))


@job
def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview_rows(base.raw_lines(spark, tables_dir))


@job
def validate_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problem lines (unusable quantity or price, bad creation time, missing total).

    Writes the quarantine of problems and, separately, the lines without
    any problem; returns the quarantine.
    """
    out = out_dir or new_work_dir(spark, "validated_lines")
    raw = base.raw_lines(spark, tables_dir)
    problems = write_table(spark, quality.line_problems(raw), f"{out}/quarantine")
    write_table(spark, quality.split_valid_lines(raw, problems), f"{out}/valid_lines")
    return problems


@job
def sku_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sku_name_conflicts(base.raw_lines(spark, tables_dir))


@job
def order_fill_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each upload took order fields from a different order."""
    return quality.order_fill_audit(base.raw_lines(spark, tables_dir))


@job
def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_order_arrivals(base.raw_lines(spark, tables_dir))


@job
def duplicate_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_order_exports(base.raw_lines(spark, tables_dir))


# Calendars and the run log -------------------------------------------------------

@job
def shopping_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.shopping_calendar(base.raw_lines(spark, tables_dir))


@job
def observance_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.observance_flags(base.raw_lines(spark, tables_dir),
                                      T.read_table(spark, tables_dir, T.OBSERVANCES))


@job
def select_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.select_latest_model(T.read_table(spark, tables_dir, T.TRAINING_RUNS))


@job
def run_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_history_report(T.read_table(spark, tables_dir, T.TRAINING_RUNS))


# Approximate reports for very large tables -------------------------------------

@job
def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_quantiles(base.orders(spark, tables_dir))


@job
def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = base.raw_lines(spark, tables_dir).select("shop_id", "order_name", "email")
    months = base.order_features(spark, tables_dir).select("order_name", "year_month")
    return reports.approx_distinct_customers(lines.join(months, "order_name"))


@job
def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_hitters(base.raw_lines(spark, tables_dir))
