"""Results must not depend on the session time zone: shop time is fixed UTC+2."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_result
from shopcast.plans import tables
from shopcast.plans.reference_sql import statement


@pytest.mark.parametrize("name", ["build_order_table", "orders_in_date_range", "table_extent",
                                  "late_order_arrivals", "daily_category_demand"])
def test_same_result_in_another_session_zone(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(tables, name)(spark, folder)
        rows = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    cols, ref = duckdb_result(folder, statement(name))
    assert diff(df.columns, rows, cols, ref) is None
