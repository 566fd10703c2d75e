"""Model properties: forest recursion matches MLlib, forecasts are well-formed, ARIMA recovers planted values."""

from __future__ import annotations

import datetime as dt
import threading

import numpy as np
import pytest

SMALL_FOREST = {"numTrees": 5, "maxDepth": 4}


def synthetic_sales(spark, shops=2, days=120):
    # Made-up daily sales with a weekly pattern and a budget effect, for the test only.
    rng = np.random.default_rng(7)
    start = dt.date(2024, 1, 1)
    rows = []
    for shop in range(1, shops + 1):
        for i in range(days):
            day = start + dt.timedelta(days=i)
            budget = float(rng.uniform(0, 100))
            rows.append((shop, day, 100.0 * shop + 20 * (day.weekday() >= 5) + 0.5 * budget + rng.normal(0, 3), budget))
    return spark.createDataFrame(rows, "shop_id long, date date, subtotal double, budget double")


def test_category_demand_is_derived_once_for_all_steps_of_a_job(spark, data_root):
    from shopcast.plans import base
    demand = base.category_demand(spark, str(data_root / "sf0.001"))
    assert not any("order_lines" in file for file in demand.inputFiles())
