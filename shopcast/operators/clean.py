"""From the raw order-line export to clean lines.

Cleaning keeps one row per exported line.  Order-level fields arrive only on
an order's first line, so they are carried down the file within each shop;
missing SKUs are looked up from the same product title; every title gets a
stable integer code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import new_work_dir
from shopcast.sources.tables import REQUIRED_ORDER_LINE_COLUMNS, require_columns

# Export fields the jobs never use: billing details and store bookkeeping.
UNNEEDED_PREFIXES = ("billing_",)
UNNEEDED_COLUMNS = (
    "source", "tags", "currency", "financial_status",
    "lineitem_taxable", "lineitem_requires_shipping",
)

# Order-level fields the export writes only on an order's first line.
ORDER_FILL_COLUMNS = (
    "created_at", "subtotal", "shipping", "total", "discount_amount",
    "shipping_method", "payment_method", "province", "province_name",
)

UNKNOWN_SKU = "Unknown"

# Width, in line_seq values, of one forward-fill bucket.  Each bucket is
# filled by its own task; only one summary row per bucket crosses buckets.
FILL_BUCKET_WIDTH = 1 << 16


def drop_unneeded_columns(df: DataFrame) -> DataFrame:
    """Drop billing columns and export bookkeeping fields, where present."""
    names = [c for c in df.columns
             if c.startswith(UNNEEDED_PREFIXES) or c in UNNEEDED_COLUMNS]
    return df.drop(*names)


def drop_empty_columns(df: DataFrame, keep=REQUIRED_ORDER_LINE_COLUMNS) -> DataFrame:
    """Drop columns with no non-null value, except the ones in ``keep``.

    Each candidate column is probed for a single non-null value with
    ``take(1)``: the null filter reaches the scan and the probe stops at its
    first hit, so a filled column costs about one row group and only a truly
    empty column is read through (cheaply, it holds no values).  The probes
    run concurrently.  Columns the later jobs need are kept even when empty,
    so an all-null field cannot break them.
    """
    from concurrent.futures import ThreadPoolExecutor

    candidates = [c for c in df.columns if c not in keep]
    if not candidates:
        return df

    def filled(column: str) -> bool:
        return bool(df.select(column).where(F.col(column).isNotNull()).take(1))

    with ThreadPoolExecutor(min(8, len(candidates))) as pool:
        present = dict(zip(candidates, pool.map(filled, candidates)))
    return df.drop(*[c for c in candidates if not present[c]])


def forward_fill(df: DataFrame, columns, partition_by=("shop_id",), order_by: str = "line_seq",
                 bucket_width: int = FILL_BUCKET_WIDTH) -> DataFrame:
    """Give each null in ``columns`` the last non-null value before it.

    Rows are ordered by ``order_by`` within ``partition_by``; leading nulls
    stay null.  The order column is cut into value ranges of
    ``bucket_width``: a window fills inside each range in its own task, and
    each range's last non-null values are carried over the small per-range
    summary, so no partition key ever lands in a single task whole.
    """
    keys = list(partition_by)
    bucket = "_fill_bucket"
    staged = df.withColumn(bucket, F.floor(F.col(order_by) / F.lit(bucket_width)))
    inside = Window.partitionBy(*keys, bucket).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = staged.select(*[
        F.last(c, ignorenulls=True).over(inside).alias(c) if c in columns else F.col(c)
        for c in staged.columns])
    last_in_bucket = staged.groupBy(*keys, bucket).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c)
        for c in columns])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select(*keys, bucket, *[
        F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns])
    joined = filled.join(carried, [*keys, bucket], "left")
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c)
        for c in df.columns])


def impute_sku(df: DataFrame, keys=("shop_id",), name: str = "item_name", sku: str = "sku",
               order_by: str = "line_seq", unknown: str = UNKNOWN_SKU) -> DataFrame:
    """Fill a null SKU from the last line (highest ``order_by``) of the same title.

    Titles compare exactly.  Only lines that lack a SKU take part in the
    lookup join; the rest pass straight through, so the hot titles of the
    catalogue shuffle only their SKU-less lines.
    """
    join_keys = [*keys, name]
    last_sku = (df.where(F.col(sku).isNotNull())
                .groupBy(*join_keys)
                .agg(F.max_by(F.col(sku), F.col(order_by)).alias("_last_sku")))
    missing = (df.where(F.col(sku).isNull())
               .join(last_sku, join_keys, "left")
               .withColumn(sku, F.coalesce(F.col("_last_sku"), F.lit(unknown)))
               .select(*df.columns))
    return df.where(F.col(sku).isNotNull()).unionByName(missing)


def dense_codes(values: DataFrame, column: str, code: str, partitions: int | None = None) -> DataFrame:
    """0-based rank of each distinct ``column`` value in code-point order.

    The distinct values are range-partitioned, sorted inside each partition
    and written to the job's work folder; a value's code is its position in
    its partition plus the number of values in all earlier partitions.  Only
    the per-partition counts reach the driver.  Every call ranks the values
    its input holds at that time.
    """
    spark = values.sparkSession
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    n = partitions or spark.sparkContext.defaultParallelism
    path = f"{new_work_dir(spark, 'codes')}/{code}"
    (distinct.repartitionByRange(n, column)
     .sortWithinPartitions(column)
     .withColumn("_row_id", F.monotonically_increasing_id())
     .select(column,
             F.shiftright(F.col("_row_id"), 33).cast("int").alias("_part"),
             F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
     .write.parquet(path))
    ranked = spark.read.parquet(path)
    sizes = {r["_part"]: r["_n"] for r in
             ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    if not offsets:
        return ranked.select(column, F.lit(None).cast("bigint").alias(code))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    return ranked.select(column, (offset + F.col("_pos")).cast("bigint").alias(code))


def encode_item_names(df: DataFrame, name: str = "item_name", code: str = "item_code",
                      titles: DataFrame | None = None) -> DataFrame:
    """Add each line's title code from :func:`dense_codes`.

    ``titles`` may supply the titles from a cheaper source than ``df`` (the
    raw scan, pruned to one column).  The code table has one row per title;
    adaptive execution broadcasts it when its measured size is small and
    splits the hot titles' partitions otherwise.
    """
    codes = dense_codes(titles if titles is not None else df, name, code)
    return df.join(codes, name, "left").select(*df.columns, code)


CLEAN_LINE_COLUMNS = (
    "line_seq", "shop_id", "upload_id", "order_name", "created_at", "subtotal",
    "shipping", "total", "discount_amount", "shipping_method", "payment_method",
    "province", "province_name", "cancelled_at", "refunded_amount", "order_ref",
    "line_item_id", "email", "phone", "shipping_address", "discount_code", "notes",
    "item_name", "sku", "quantity", "price", "line_discount", "compare_at_price",
)


def clean_order_lines(raw: DataFrame, fill_bucket_width: int = FILL_BUCKET_WIDTH) -> DataFrame:
    """Clean raw export lines, one output row per input row.

    Drops unneeded and all-null columns, carries the nine order fields down
    each shop's lines in ``line_seq`` order (across orders, as the export
    expects), imputes SKUs by title, sets a missing compare-at price to 0 and
    adds ``item_code``.  Other columns pass through unchanged.
    """
    require_columns(raw, REQUIRED_ORDER_LINE_COLUMNS, "order lines")
    df = drop_empty_columns(drop_unneeded_columns(raw))
    df = impute_sku(df)
    df = forward_fill(df, ORDER_FILL_COLUMNS, bucket_width=fill_bucket_width)
    df = df.withColumn("compare_at_price", F.coalesce(F.col("compare_at_price"), F.lit(0.0)))
    df = encode_item_names(df, titles=raw.select("item_name"))
    ordered = [c for c in CLEAN_LINE_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in ordered and c != "item_code"]
    return df.select(*ordered, *rest, "item_code")


def fill_order_fields(raw: DataFrame) -> DataFrame:
    """Lines with their order fields filled, for reports on orders.

    What reports do not show is left out: SKUs stay as exported and titles
    have no codes (``item_code`` is null).
    """
    require_columns(raw, REQUIRED_ORDER_LINE_COLUMNS, "order lines")
    return forward_fill(raw, ORDER_FILL_COLUMNS).withColumn("item_code", F.lit(None).cast("bigint"))


def first_non_null(column: str, order_by: str = "line_seq") -> Column:
    """Aggregate: the value of ``column`` on the first row, by ``order_by``, where it is set."""
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(order_by)))
