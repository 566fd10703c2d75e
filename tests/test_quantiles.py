"""Exact quantiles by rank."""

from __future__ import annotations

import numpy as np
import pytest
from shopcast.operators.reports import box_stats


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = np.random.default_rng(1)
    return {1: rng.normal(0, 100, 5000).round(2), 2: np.repeat(7.5, 40), 3: np.array([-3.0]), 4: rng.integers(0, 4, 999) / 2}


def table(spark, groups):
    rows = [(shop, float(v)) for shop, values in groups.items() for v in values] + [(1, None), (5, None)]
    return spark.createDataFrame(rows, "shop_id long, total double").repartition(7)


def test_box_stats_follow_from_the_values(spark, groups):
    for r in box_stats(table(spark, groups)).collect():
        values = groups[r.shop_id]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        assert (r.n, r.outliers) == (len(values), len(values) - len(inside))
        assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == pytest.approx(
            (q1, median, q3, inside.min(), inside.max()))
