"""Report aggregations: the numbers behind the shop's charts and tables.

All reports group by shop (and report keys) with partial aggregation before
the shuffle.  Per-shop windows only ever run over already-aggregated rows,
whose count is bounded by the report's categories, not by the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import SEASONS
from shopcast.functions.parsing import parse_number, parse_quantity, trim_space
from shopcast.operators.quantiles import quantiles, ranked_values

ORDER_MONEY_COLUMNS = ("subtotal", "shipping", "total", "discount_amount", "item_count")
HISTOGRAM_BINS = 30
WHISKER_IQR = 1.5


def _sum0(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 for an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def group_sum(df: DataFrame, x: str, y: str, keys=("shop_id",), name: str = "value") -> DataFrame:
    """Sum of ``y`` per key and non-null ``x`` value (exact text)."""
    return (df.where(F.col(x).isNotNull())
            .groupBy(*keys, x).agg(_sum0(F.col(y).cast("double")).alias(name)))


def value_shares(orders: DataFrame, column: str = "payment_method", keys=("shop_id",)) -> DataFrame:
    """Orders per non-null value and their percentage of the key's orders with a value."""
    counts = orders.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(
        F.count(F.lit(1)).alias("orders"))
    per_key = Window.partitionBy(*keys)
    return counts.select(*keys, column, "orders",
                         (F.lit(100.0) * F.col("orders") / F.sum("orders").over(per_key)).alias("percent"))


def box_stats(orders: DataFrame, value: str = "total", keys=("shop_id",)) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR, outlier count per key.

    Quartiles are taken by rank, so a key with very many values spreads over
    tasks; whiskers and outliers come from the counted values.
    """
    keys = list(keys)
    ranked = ranked_values(orders, keys, value)
    quart = quantiles(ranked, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = WHISKER_IQR * (F.col("q3") - F.col("q1"))
    inside = (F.col("v") >= F.col("q1") - reach) & (F.col("v") <= F.col("q3") + reach)
    count = F.col("last") - F.col("first") + 1
    return ranked.join(quart, keys).groupBy(*keys, F.col("total").alias("n"), "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("q1") - reach, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("q3") + reach, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(count)).alias("outliers"))


def histogram(orders: DataFrame, value: str = "total", keys=("shop_id",),
              bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from min to max per key, the last bin closed; every bin listed."""
    values = orders.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    span = values.groupBy(*keys).agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    span = span.select(
        *keys,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    span = span.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = values.join(span, list(keys)).select(
        *keys, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1))
        .cast("int").alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = span.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def correlation_matrix(df: DataFrame, columns=ORDER_MONEY_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are set.

    One aggregate pass computes all pairs; a pair with fewer than two rows or
    a constant side gives null.
    """
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                     F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(columns):
        for b in columns:
            j = columns.index(b)
            key = f"{a}__{b}" if j >= i else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(key).alias("corr")))
    return wide.select(F.inline(F.array(*pairs)))


def orders_by(features: DataFrame, key: str, keys=("shop_id",)) -> DataFrame:
    """Order count and revenue (sum of total) per key and non-null ``key`` value."""
    return (features.where(F.col(key).isNotNull())
            .groupBy(*keys, key)
            .agg(F.count(F.lit(1)).alias("orders"), _sum0("total").alias("revenue")))


def revenue_by_season(features: DataFrame, keys=("shop_id",)) -> DataFrame:
    return (features.where(F.col("season").isNotNull())
            .groupBy(*keys, "season")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("total").alias("mean_total"),
                 _sum0("total").alias("revenue")))


def revenue_year_season(features: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Year by season revenue matrix, empty cells 0."""
    pivoted = (features.where(F.col("year").isNotNull())
               .groupBy(*keys, "year").pivot("season", SEASONS).agg(F.sum("total")))
    return pivoted.select(*keys, "year", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s.lower())
                                           for s in SEASONS])


def order_size_distribution(features: DataFrame, keys=("shop_id",)) -> DataFrame:
    return (features.where(F.col("total").isNotNull())
            .groupBy(*keys, "item_count").agg(F.count(F.lit(1)).alias("orders")))


def order_value_by_size(features: DataFrame, keys=("shop_id",)) -> DataFrame:
    return (features.where(F.col("total").isNotNull())
            .groupBy(*keys, "item_count").agg(F.avg("total").alias("mean_total")))


def refund_cancellation_by_month(features: DataFrame, keys=("shop_id",)) -> DataFrame:
    grouped = (features.where(F.col("year_month").isNotNull())
               .groupBy(*keys, "year_month")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.count_if(F.col("cancelled") == 1).alias("cancelled"),
                    _sum0("refunded_amount").alias("refunded")))
    return grouped.select(*keys, "year_month", "orders", F.col("cancelled").cast("bigint"),
                          (F.col("cancelled") / F.col("orders")).alias("cancel_rate"), "refunded")


def orders_in_date_range(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Orders created from ``start`` to ``end``, both whole local days included."""
    t = F.col("created_local")
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return orders.where((t >= lo) & (t < hi)).select("order_name", "shop_id", "created_local", "total")


def explode_order_lines(clean: DataFrame) -> DataFrame:
    """One row per line with a usable price: its 1-based position in the order, trimmed name and price."""
    w = Window.partitionBy("order_name").orderBy("line_seq")
    positioned = clean.select("order_name", "shop_id", "item_name", "price",
                              F.row_number().over(w).cast("int").alias("position"))
    priced = positioned.select("order_name", "shop_id", "position",
                               trim_space("item_name").alias("item"),
                               parse_number("price").alias("price"))
    return priced.where(F.col("price").isNotNull())


def top_products(lines: DataFrame, n: int = 20, keys=("shop_id",), separator: str | None = ",") -> DataFrame:
    """Top ``n`` title fragments per key by units sold; a comma splits a title.

    Every fragment of a line is credited the line's whole quantity.
    """
    qty = parse_quantity("quantity")
    usable = lines.select(*keys, "item_name", qty.alias("qty")).where(F.col("qty").isNotNull())
    fragment = (F.explode(F.split("item_name", separator)) if separator
                else F.col("item_name"))
    units = (usable.select(*keys, fragment.alias("fragment"), "qty")
             .groupBy(*keys, "fragment").agg(F.sum("qty").cast("bigint").alias("units")))
    return top_n(units, keys, [F.col("units").desc(), F.col("fragment").asc()], n,
                 ["fragment", "units"])


def top_n(df: DataFrame, keys, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, with ``rank`` 1 to ``n``."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(*keys, "rank", *columns)


def product_yearly_price(priced_lines: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Item by year grid of mean unit price per key, 0 where an item did not sell that year.

    ``priced_lines`` has ``item``, ``price`` and the order's ``year``.  A key's
    years are those with at least one line; they are few, so they travel as
    one array per key and are exploded against the key's items.
    """
    usable = priced_lines.where(F.col("year").isNotNull())
    means = usable.groupBy(*keys, "item", "year").agg(F.avg("price").alias("mean_price"))
    years = usable.groupBy(*keys).agg(F.array_sort(F.collect_set("year")).alias("_years"))
    items = means.select(*keys, "item").distinct()
    grid = items.join(years, list(keys)).select(*keys, "item", F.explode("_years").alias("year"))
    return grid.join(means, [*keys, "item", "year"], "left").select(
        *keys, "item", "year", F.coalesce(F.col("mean_price"), F.lit(0.0)).alias("mean_price"))


def price_yoy(yearly: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Percent change of each item's mean price from the key's previous listed year."""
    w = Window.partitionBy(*keys, "item").orderBy("year")
    prev = F.lag("mean_price").over(w)
    changed = yearly.select(*keys, "item", "year",
                            F.when(prev != 0, (F.col("mean_price") / prev - 1) * 100).alias("pct_change"),
                            F.row_number().over(w).alias("_i"))
    return changed.where(F.col("_i") > 1).drop("_i")


def top_price_increases(yoy: DataFrame, n: int = 20, keys=("shop_id",)) -> DataFrame:
    """Top ``n`` items per key by price change in its latest year, undefined changes last.

    One ranking per key orders the latest year first, so the key's top rows
    of that year come first; Spark keeps only ``n`` rows per key and task
    before the shuffle, and no second pass is needed to find the latest year.
    """
    # Rank on the change rounded far below money precision, so equal changes
    # reached by different floating-point summation orders tie and fall back
    # to the item name.
    w = Window.partitionBy(*keys).orderBy(
        F.col("year").desc(), F.round("pct_change", 9).desc_nulls_last(), F.col("item").asc())
    ranked = yoy.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    latest = F.max("year").over(Window.partitionBy(*keys))
    return (ranked.withColumn("_latest", latest).where(F.col("year") == F.col("_latest"))
            .select(*keys, "rank", "item", "pct_change"))


def holiday_item_stats(holiday_lines: DataFrame) -> DataFrame:
    """Per holiday and item: lines sold and mean and summed unit price, rounded half to even."""
    return holiday_lines.groupBy("holiday_name", "item").agg(
        F.count(F.lit(1)).alias("quantity_sold"),
        F.bround(F.avg("price"), 2).alias("mean_price"),
        F.bround(F.sum("price"), 2).alias("total_price"))


def category_revenue_by_month(lines: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Units and line revenue per key, category group and order month."""
    qty = parse_quantity("quantity")
    price = parse_number("price")
    usable = (lines.where(F.col("year_month").isNotNull())
              .select(*keys, "category_group", "year_month", qty.alias("q"), price.alias("p"))
              .where(F.col("q").isNotNull() & F.col("p").isNotNull()))
    return usable.groupBy(*keys, "category_group", "year_month").agg(
        F.sum("q").cast("bigint").alias("units"),
        F.sum(F.col("p") * F.col("q")).alias("revenue"))


def approx_quantiles(orders: DataFrame, value: str = "total", keys=("shop_id",),
                     quantiles=(0.1, 0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per key from a mergeable sketch; rank error about ``1/accuracy``."""
    vals = orders.where(F.col(value).isNotNull())
    agg = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_customers(lines: DataFrame, keys=("shop_id",), rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers (normalised email) and exact orders per key and month.

    Orders and contacts are told apart before they are counted.  An exact
    distinct count beside the estimate would keep a sketch of 13 KB per order.
    """
    month = [*keys, "year_month"]
    usable = lines.where(F.col("email").isNotNull() & F.col("year_month").isNotNull())
    none = F.lit(None).cast("string")
    found = usable.select(*month, F.inline(F.array(
        F.struct(F.lower(trim_space("email")).alias("_contact"), none.alias("_order")),
        F.struct(none.alias("_contact"), F.col("order_name").alias("_order"))))).distinct()
    return found.groupBy(*month).agg(F.approx_count_distinct("_contact", rsd).cast("double").alias("customers"),
                                     F.count("_order").alias("orders"))


def heavy_hitters(lines: DataFrame, keys=("shop_id",), support: float = 0.01) -> DataFrame:
    """Products (trimmed, lower-cased titles) on at least ``support`` of a key's lines.

    Counting is a partial aggregate, so each task ships one row per product
    it saw; the counts are exact, which is within any error bound.
    """
    product = F.lower(trim_space("item_name"))
    counts = lines.groupBy(*keys, product.alias("product")).agg(F.count(F.lit(1)).alias("_c"))
    totals = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    withn = counts.join(totals, list(keys))
    return (withn.where(F.col("_c") >= support * F.col("_n"))
            .select(*keys, "product", F.col("_c").cast("double").alias("est_lines"),
                    (F.col("_c") / F.col("_n")).alias("share")))


def category_share_by_month(monthly: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Each category group's share of its shop's monthly units and line revenue.

    ``monthly`` is the output of :func:`category_revenue_by_month`; the
    window runs over the categories of one shop and month, a handful of rows.
    """
    month = Window.partitionBy(*keys, "year_month")
    return monthly.select(
        *keys, "year_month", "category_group", "units", "revenue",
        F.try_divide(F.col("units").cast("double"), F.sum("units").over(month)).alias("unit_share"),
        F.try_divide(F.col("revenue"), F.sum("revenue").over(month)).alias("revenue_share"))


def repeat_customers_by_month(orders: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Customers per shop and month, split into first-time and returning ones.

    ``orders`` carries ``customer`` (normalised contact) and ``year_month``.
    A customer returns in a month when an earlier month already had an
    order of theirs.  Customers are grouped first, so no window ever spans a
    whole shop.
    """
    active = (orders.where(F.col("customer").isNotNull() & F.col("year_month").isNotNull())
              .select(*keys, "customer", "year_month").distinct())
    first = active.groupBy(*keys, "customer").agg(F.min("year_month").alias("_first"))
    tagged = active.join(first, [*keys, "customer"])
    return tagged.groupBy(*keys, "year_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("year_month") > F.col("_first")).cast("bigint").alias("returning")).select(
        *keys, "year_month", "customers", "returning",
        (F.col("returning") / F.col("customers")).alias("returning_share"))
