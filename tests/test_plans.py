"""Physical plans: table jobs stay in the JVM, line-level work never funnels into one partition,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopcast.operators.clean import clean_order_lines
from shopcast.operators.orders import build_order_features, build_order_table
from shopcast.operators.series import build_daily_features
from shopcast.plans import series, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    tables.categorize_products, tables.top_products, tables.box_stats, tables.histogram,
    tables.correlation_matrix, tables.price_yoy, tables.category_revenue_by_month,
    tables.late_order_arrivals, tables.validate_order_lines, series.sales_features,
    series.next_step_features, series.adjust_demand,
])
def test_table_jobs_run_without_python(spark, data_root, job):
    text = plan_text(job(spark, str(data_root / "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_line_level_cleaning_never_uses_a_single_partition(spark, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.001" / "order_lines.parquet"))
    text = plan_text(clean_order_lines(raw))
    assert "SinglePartition" not in text


def test_orders_and_days_do_not_depend_on_partitioning(spark, data_root):
    folder = data_root / "odd"
    raw = spark.read.parquet(str(folder / "order_lines.parquet"))
    holidays = spark.read.parquet(str(folder / "public_holidays.parquet"))

    def days(lines):
        feats = build_order_features(build_order_table(clean_order_lines(lines)), holidays)
        return build_daily_features(feats)

    shuffled = raw.repartition(5, F.col("order_name")).sortWithinPartitions(F.rand(11))
    a, b = days(raw), days(shuffled)
    cols = ["shop_id", "date", "total", "subtotal", "item_count", "total_30d_std", "avg_order_value"]
    round_all = [F.round(c, 6).alias(c) if c not in ("shop_id", "date", "item_count") else F.col(c) for c in cols]
    assert sorted(map(tuple, a.select(round_all).collect())) == sorted(map(tuple, b.select(round_all).collect()))
