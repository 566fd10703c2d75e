"""Companions in shared orders and the newest-first stack, on small made-up orders of several shops."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shopcast.operators.baskets import bought_together


def test_companions_equal_a_count_over_all_pairs(spark):
    rng = random.Random(3)
    titles = ["Towel", "towel ", "Bath  Mat", "bath mat", "Curtain", "Éclair", "zip", "Soap", "Rug"]
    lines = [(rng.randint(1, 3), f"#{rng.randint(1, 12)}", rng.choice(titles)) for _ in range(150)]
    orders = defaultdict(set)
    for shop, order, title in lines:
        orders[shop, order].add(" ".join(title.lower().split()))
    expected = {}
    for shop in {s for s, _ in orders}:
        sets = [p for (s, _), p in orders.items() if s == shop]
        products = set().union(*sets)
        for a in products:
            counts = {b: sum(a in s and b in s for s in sets) for b in products - {a}}
            top = sorted((b for b in counts if counts[b]), key=lambda b: (-counts[b], b))[:3]
            for rank, b in enumerate(top, 1):
                share = counts[b] / sum(a in s for s in sets)
                expected[shop, a, rank] = (b, counts[b], share, share / (sum(b in s for s in sets) / len(sets)))
    df = spark.createDataFrame(lines, "shop_id long, order_name string, item_name string")
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in bought_together(df, companions=3).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key][:2] == row[:2] and got[key][2:] == pytest.approx(row[2:])
