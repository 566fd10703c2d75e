"""Data-quality checks on raw export lines.

They find lines that cannot be used, titles whose SKU is ambiguous, orders
that arrive late or more than once, and split a table into valid lines and a
quarantine of problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.operators.clean import ORDER_FILL_COLUMNS, forward_fill
from shopcast.functions.parsing import local_export_date, parse_export_time, parse_number

BAD_QUANTITY = "bad_quantity"
BAD_PRICE = "bad_price"
BAD_CREATED_AT = "bad_created_at"
MISSING_TOTAL = "missing_total"


def line_problems(lines: DataFrame) -> DataFrame:
    """One row per line and problem: ``(line_seq, problem, order_name, upload_id)``.

    Quantity and price must be finite numbers.  On an order's first line in
    a file, the creation time must parse and the total must be present.
    """
    first_in_file = Window.partitionBy("order_name", "upload_id").orderBy("line_seq")
    flagged = lines.select(
        "line_seq", "order_name", "upload_id",
        F.array_compact(F.array(
            F.when(parse_number("quantity").isNull(), F.lit(BAD_QUANTITY)),
            F.when(parse_number("price").isNull(), F.lit(BAD_PRICE)),
            F.when((F.row_number().over(first_in_file) == 1)
                   & parse_export_time("created_at").isNull(), F.lit(BAD_CREATED_AT)),
            F.when((F.row_number().over(first_in_file) == 1)
                   & F.col("total").isNull(), F.lit(MISSING_TOTAL)),
        )).alias("_problems"))
    return flagged.select("line_seq", F.explode("_problems").alias("problem"), "order_name", "upload_id")


def split_valid_lines(lines: DataFrame, problems: DataFrame) -> DataFrame:
    """Lines with no problem."""
    return lines.join(problems.select("line_seq").distinct(), "line_seq", "left_anti")


def sku_name_conflicts(lines: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Titles (exact text) carrying two or more distinct non-null SKUs."""
    grouped = lines.groupBy(*keys, "item_name").agg(
        F.array_sort(F.collect_set("sku")).alias("skus"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("sku").isNull()).cast("bigint").alias("missing_sku_lines"))
    return grouped.where(F.size("skus") >= 2).select(*keys, "item_name", "skus", "lines",
                                                    "missing_sku_lines")


def late_order_arrivals(lines: DataFrame, keys=("shop_id",)) -> DataFrame:
    """Orders dated before the latest order of an earlier file of the same shop.

    Per file and order, the date is that of the first parsable creation time
    in the file.  Each file's latest date is carried forward over the shop's
    files, a window over one row per file.
    """
    d = local_export_date("created_at")
    dated = lines.select(*keys, "upload_id", "order_name", "line_seq", d.alias("_d"))
    per_order = dated.groupBy(*keys, "upload_id", "order_name").agg(
        F.min_by("_d", F.when(F.col("_d").isNotNull(), F.col("line_seq"))).alias("order_date"))
    per_order = per_order.where(F.col("order_date").isNotNull())
    per_file = per_order.groupBy(*keys, "upload_id").agg(F.max("order_date").alias("_file_max"))
    earlier = Window.partitionBy(*keys).orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)
    horizon = per_file.select(*keys, "upload_id", F.max("_file_max").over(earlier).alias("_seen_max"))
    joined = per_order.join(horizon, [*keys, "upload_id"])
    late = joined.where(F.col("order_date") < F.col("_seen_max"))
    return late.select(*keys, "upload_id", "order_name", "order_date",
                       F.datediff("_seen_max", "order_date").alias("late_days"))


def duplicate_order_exports(lines: DataFrame) -> DataFrame:
    """Orders found in two or more export files."""
    grouped = lines.groupBy("order_name").agg(
        F.min("shop_id").alias("shop_id"),
        F.array_sort(F.collect_set("upload_id")).alias("upload_ids"),
        F.count(F.lit(1)).alias("lines"))
    return (grouped.where(F.size("upload_ids") >= 2)
            .select("order_name", "shop_id", "upload_ids",
                    F.size("upload_ids").alias("files"), "lines"))


def order_fill_audit(raw: DataFrame) -> DataFrame:
    """Per shop and upload, the lines that took an order field from a different order.

    Each field's fill is replayed with the order the value comes from in place
    of the value.  ``carried_lines`` have at least one field from another
    order; ``carried_orders`` counts their different order names.
    """
    origin = raw.select("shop_id", "upload_id", "line_seq", "order_name", *[
        F.when(F.col(c).isNotNull(), F.col("order_name")).alias(c) for c in ORDER_FILL_COLUMNS])
    carried = F.lit(False)
    for c in ORDER_FILL_COLUMNS:
        carried = carried | F.coalesce(F.col(c) != F.col("order_name"), F.lit(False))
    marked = forward_fill(origin, ORDER_FILL_COLUMNS).select("shop_id", "upload_id", "order_name", carried.alias("carried"))
    return marked.groupBy("shop_id", "upload_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("carried").alias("carried_lines"),
        F.count_distinct(F.when(F.col("carried"), F.col("order_name"))).alias("carried_orders"))
