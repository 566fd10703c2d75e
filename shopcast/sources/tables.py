"""Table access with declared schemas and column checks.

Every table lives as ``<tables_dir>/<name>.parquet``.  Readers check that the
columns a job needs exist before any work starts, so a malformed upload fails
with a clear message instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = "order_lines"
BUDGET_HISTORY = "budget_history"
BUDGET_PLAN = "budget_plan"
PUBLIC_HOLIDAYS = "public_holidays"
OBSERVANCES = "observances"
CATEGORY_TERMS = "category_terms"
CATEGORY_SYNONYMS = "category_synonyms"
TRAINING_RUNS = "training_runs"

# The order-line export as the shop writes it, in file-column order.
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("subtotal", T.DoubleType()),
    T.StructField("shipping", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("shipping_method", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("cancelled_at", T.StringType()),
    T.StructField("refunded_amount", T.DoubleType()),
    T.StructField("order_ref", T.LongType()),
    T.StructField("line_item_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("discount_code", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("line_discount", T.StringType()),
    T.StructField("compare_at_price", T.DoubleType()),
    T.StructField("billing_name", T.StringType()),
    T.StructField("billing_city", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("financial_status", T.StringType()),
    T.StructField("lineitem_taxable", T.BooleanType()),
    T.StructField("lineitem_requires_shipping", T.BooleanType()),
    T.StructField("fulfilled_at", T.StringType()),
])

# Columns every cleaning and roll-up job reads from an export.
REQUIRED_ORDER_LINE_COLUMNS = (
    "line_seq", "upload_id", "shop_id", "order_name", "created_at", "subtotal",
    "shipping", "total", "discount_amount", "shipping_method", "payment_method",
    "province", "province_name", "cancelled_at", "refunded_amount", "item_name",
    "sku", "quantity", "price", "line_discount", "compare_at_price",
)


def require_columns(df: DataFrame, columns, what: str = "table") -> DataFrame:
    """Raise ``ValueError`` naming every missing column; return ``df`` unchanged."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines, checked for the columns the jobs need."""
    df = read_table(spark, tables_dir, ORDER_LINES)
    return require_columns(df, REQUIRED_ORDER_LINE_COLUMNS, ORDER_LINES)
