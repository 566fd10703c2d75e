"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

from shopcast.operators import reports
from shopcast.plans import tables


def test_quantiles_are_values_with_ranks_near_target(spark, data_root):
    folder = str(data_root / "odd")
    got = tables.approx_order_value_quantiles(spark, folder).collect()
    orders = tables.build_order_table(spark, folder).select("shop_id", "total").toPandas()
    for row in got:
        values = sorted(orders.loc[(orders.shop_id == row["shop_id"]) & orders.total.notna(), "total"])
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_customers_within_five_percent(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {(r["shop_id"], r["year_month"]): r for r in tables.approx_distinct_customers(spark, folder).collect()}
    lines = pq.read_table(f"{folder}/order_lines.parquet", columns=["order_name", "email"]).to_pandas()
    months = tables.build_order_features(spark, folder).select("order_name", "year_month").toPandas()
    shops = tables.build_order_table(spark, folder).select("order_name", "shop_id").toPandas()
    df = lines[lines.email.notna()].merge(months, on="order_name").merge(shops, on="order_name")
    df = df[df.year_month.notna()]
    df["customer"] = df.email.str.strip(" ").str.lower()
    exact = df.groupby(["shop_id", "year_month"]).agg(c=("customer", "nunique"), o=("order_name", "nunique"))
    assert len(exact) == len(got)
    for key, row in exact.iterrows():
        assert abs(got[key]["customers"] - row.c) <= 0.05 * row.c
        assert got[key]["orders"] == row.o


def test_customers_are_estimated_per_month_not_per_order(spark):
    # Made-up orders: the first customer comes back, one order has two contacts.
    rows = [(1, f"#{i}", f" C{i % 3}@shop.example", "2024-01") for i in range(4)] + [(1, "#0", "d@shop.example", "2024-01"), (2, None, "e@shop.example", "2024-02")]
    found = reports.approx_distinct_customers(spark.createDataFrame(rows, "shop_id bigint, order_name string, email string, year_month string"))
    assert {tuple(r) for r in found.collect()} == {(1, "2024-01", 4.0, 4), (2, "2024-02", 1.0, 0)}
    sketches = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert sketches and all(re.search(r"keys=\[shop_id#\d+L?, year_month#\d+\]", line) for line in sketches)


def test_heavy_hitters_bounds(spark, data_root):
    folder = str(data_root / "odd")
    got = {(r["shop_id"], r["product"]): r["est_lines"] for r in tables.approx_top_products(spark, folder).collect()}
    lines = pq.read_table(f"{folder}/order_lines.parquet", columns=["shop_id", "item_name"]).to_pandas()
    lines["product"] = lines.item_name.str.strip().str.lower()
    counts = lines.groupby(["shop_id", "product"]).size()
    totals = lines.groupby("shop_id").size()
    for (shop, product), c in counts.items():
        if c >= 0.01 * totals[shop]:
            assert abs(got[(shop, product)] - c) <= 0.001 * totals[shop]
    for (shop, product) in got:
        assert counts[(shop, product)] >= 0.009 * totals[shop]
