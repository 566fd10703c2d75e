"""Operators on small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopcast.functions.calendar import black_friday, shopping_events
from shopcast.functions.parsing import (local_export_time, parse_budget, parse_number,
                                        parse_quantity, utc_export_date)
from shopcast.operators import  reports
from shopcast.operators.categories import categorize_products
from shopcast.operators.clean import dense_codes, forward_fill, impute_sku
from shopcast.operators.series import build_daily_features, gap_fill, next_shopping_event

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.mark.parametrize("width", [1, 2, 3, 1 << 20])
def test_forward_fill_carries_across_orders_and_buckets(spark, width):
    df = spark.createDataFrame(
        [(1, 1, "A", 10.0), (2, 1, "A", None), (3, 1, "B", None), (4, 1, "C", 7.0), (5, 1, "C", None),
         (6, 2, "D", None), (7, 2, "D", 3.0), (9, 2, "E", None)],
        "line_seq long, shop_id long, order_name string, total double")
    out = forward_fill(df, ["total"], bucket_width=width).orderBy("line_seq")
    assert rows(out, "total") == [(10.0,), (10.0,), (10.0,), (7.0,), (7.0,), (None,), (3.0,), (3.0,)]


def test_forward_fill_within_orders(spark):
    df = spark.createDataFrame([(1, "A", 10.0), (2, "A", None), (3, "B", None)],
                               "line_seq long, order_name string, total double")
    out = forward_fill(df, ["total"], partition_by=("order_name",), bucket_width=1).orderBy("line_seq")
    assert rows(out, "total") == [(10.0,), (10.0,), (None,)]


def test_impute_sku_takes_last_sku_of_same_title(spark):
    df = spark.createDataFrame(
        [(1, 1, "x", "s1"), (2, 1, "x", None), (3, 1, "x", "s2"), (4, 1, "y", None), (5, 1, "X", None)],
        "line_seq long, shop_id long, item_name string, sku string")
    out = impute_sku(df).orderBy("line_seq")
    assert rows(out, "sku") == [("s1",), ("s2",), ("s2",), ("Unknown",), ("Unknown",)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_codes_rank_in_code_point_order(spark, parts):
    names = ["b", "a", "B", "a", "é", "Z", "a b", "ab"]
    df = spark.createDataFrame([(n,) for n in names], "item_name string")
    codes = dict(rows(dense_codes(df, "item_name", "code", partitions=parts), "item_name", "code"))
    expected = {n: i for i, n in enumerate(sorted(set(names)))}
    assert codes == expected


def test_number_parsing(spark):
    df = spark.createDataFrame([("2.7",), ("x",), ("1",), (" 2.0 ",), ("1,250.00",), ("N/A",), ("inf",),
                                ("NaN",), (None,), ("-1.5",), ("2.0d",), ("1e3",)], "s string")
    out = rows(df.select(parse_number("s").alias("n"), parse_quantity("s").alias("q")), "n", "q")
    assert out == [(2.7, 2), (None, None), (1.0, 1), (2.0, 2), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (-1.5, -1), (None, None), (1000.0, 1000)]


def test_budget_text(spark):
    df = spark.createDataFrame([("2,500",), ("abc",), (None,), ("inf",), ("9,745.50",), ("1-17-2024",), ("",)],
                               "s string")
    assert rows(df.select(parse_budget("s").alias("b")), "b") == [
        (2500.0,), (0.0,), (0.0,), (0.0,), (9745.5,), (0.0,), (0.0,)]


def test_local_time_is_fixed_utc_plus_two(spark):
    df = spark.createDataFrame([("2024-07-01 00:30:00 +0300",), ("2024-07-01 23:30:00 +0000",),
                                ("01/07/2024 10:00",), (None,)], "s string")
    out = rows(df.select(local_export_time("s").alias("t"), utc_export_date("s").alias("d")), "t", "d")
    assert out == [(dt.datetime(2024, 6, 30, 23, 30), D(2024, 6, 30)),
                   (dt.datetime(2024, 7, 2, 1, 30), D(2024, 7, 1)), (None, None), (None, None)]


def test_gap_fill_and_growth(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10), 10.0, 10.0, 1), (1, dt.datetime(2024, 1, 3, 9), 30.0, 30.0, 2)],
        "shop_id long, created_local timestamp_ntz, total double, subtotal double, item_count long")
    daily = build_daily_features(orders).orderBy("date")
    assert rows(daily, "date", "subtotal", "total_growth_1d") == [
        (D(2024, 1, 1), 10.0, None), (D(2024, 1, 2), 0.0, -1.0), (D(2024, 1, 3), 30.0, None)]
    assert rows(daily, "avg_order_value") == [(10.0,), (None,), (30.0,)]


def test_rolling_window_waits_for_full_frame(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, i, 12), float(i), float(i), i) for i in range(1, 8)],
        "shop_id long, created_local timestamp_ntz, total double, subtotal double, item_count long")
    daily = build_daily_features(orders).orderBy("date")
    got = rows(daily, "total_7d_avg", "total_7d_std")
    assert got[:6] == [(None, None)] * 6
    assert got[6][0] == 4.0 and abs(got[6][1] - 2.1602) < 1e-4


def test_black_friday_is_day_after_fourth_thursday(spark):
    years = spark.createDataFrame([(2022,), (2023,), (2024,), (2025,)], "year int")
    got = rows(years.select(black_friday(F.col("year")).alias("d")), "d")
    assert got == [(D(2022, 11, 25),), (D(2023, 11, 24),), (D(2024, 11, 29),), (D(2025, 11, 28),)]


def test_next_shopping_event(spark):
    days = spark.createDataFrame([(D(2024, 2, 6),), (D(2024, 2, 7),), (D(2024, 2, 14),), (D(2024, 12, 26),)],
                                 "date date")
    event = next_shopping_event(F.col("date"))
    out = days.select("date", event["event"].alias("next_shopping_holiday"),
                      F.datediff(event["date"], "date").alias("n")).orderBy("date")
    assert rows(out, "next_shopping_holiday", "n") == [
        ("Valentine's Day", 8), ("Valentine's Day", 7), ("Valentine's Day", 0), ("Valentine's Day", 50)]


def test_shopping_events_per_year(spark):
    events = shopping_events(spark.createDataFrame([(2024,)], "year int"))
    assert sorted(rows(events, "event", "date")) == sorted([
        ("Valentine's Day", D(2024, 2, 14)), ("Mother's Day", D(2024, 3, 21)),
        ("Black Friday", D(2024, 11, 29)), ("Christmas", D(2024, 12, 25))])


TERMS = ["hand towel", "face towel", "bath towel", "towel", "bath mat", "bathmat", "robe", "pillowcase",
         "pillow case", "pillow", "throw", "set", "candle", "mat"]
SYNONYMS = {"towels": "towel", "throw": "coverlet", "pillowcase": "pillow case", "bathmat": "bath mat",
            "robe": "bathrobe", "sets": "set"}


@pytest.mark.parametrize("title, category, group", [
    ("Hand Towel", "hand towel", "hand towel"),
    ("Set of towels", "set", "set"),
    ("Pillow Case", "pillow case", "pillow case"),
    ("Pillowcase", "pillow case", "pillow case"),
    ("Bath Mat", "bath mat", "bath mat"),
    ("Bathmat", "bath mat", "bath mat"),
    ("Throw", "coverlet", "coverlet"),
    ("Candle", "candle", "other"),
    ("Lamp", None, "other"),
    ("HANDTOWEL", "handtowel", "handtowel"),
    ("Se of 2", "se", "se"),
    ("Bamboopillow", None, "other"),
    ("Towel_x", None, "other"),
    ("Robes, Towels", "robes", "robes"),
])
def test_categories(spark, title, category, group):
    terms = spark.createDataFrame(list(enumerate(TERMS, start=1)), "priority int, term string")
    synonyms = spark.createDataFrame(list(SYNONYMS.items()), "variant string, category string")
    df = spark.createDataFrame([(title,)], "item_name string")
    assert rows(categorize_products(df, terms, synonyms), "category", "category_group") == [(category, group)]


def test_categories_of_a_large_vocabulary(spark):
    terms = spark.range(12_000).select((F.col("id") + 1).cast("int").alias("priority"),
                                       F.concat(F.lit("item"), F.col("id").cast("string"), F.lit(" kind")).alias("term"))
    synonyms = spark.range(12_000).select(F.concat(F.lit("item"), F.col("id").cast("string"), F.lit("kind")).alias("variant"),
                                          F.lit("joined").alias("category"))
    titles = spark.createDataFrame([("A Item7 Kinds, item3 kind",), ("item11999kind",), ("item12000 kind",)], "item_name string")
    assert sorted(rows(categorize_products(titles, terms, synonyms), "item_name", "category"), key=str) == [
        ("A Item7 Kinds, item3 kind", "item7 kinds"), ("item11999kind", "joined"), ("item12000 kind", None)]


def test_title_codes_follow_a_table_that_grows_behind_the_session(spark, scratch):
    import shutil
    for name, titles in (("a", ["m", "z"]), ("b", ["a", "n"])):
        spark.createDataFrame([(t,) for t in titles], "item_name string").coalesce(1).write.parquet(f"{scratch}/{name}")
    table = f"{scratch}/a"
    assert sorted(rows(dense_codes(spark.read.parquet(table), "item_name", "code"), "item_name", "code")) == [("m", 0), ("z", 1)]
    for part in Path(f"{scratch}/b").glob("part-*"):
        shutil.copy(part, table)
    assert sorted(rows(dense_codes(spark.read.parquet(table), "item_name", "code"), "item_name", "code")) == [
        ("a", 0), ("m", 1), ("n", 2), ("z", 3)]


def test_fragments_each_get_full_quantity(spark):
    lines = spark.createDataFrame([(1, "Towel, Blue", "3"), (1, "Towel", "x"), (1, "Towel", "2.9")],
                                  "shop_id long, item_name string, quantity string")
    out = reports.top_products(lines)
    assert sorted(rows(out, "fragment", "units")) == [(" Blue", 3), ("Towel", 5)]


def test_price_change_between_listed_years(spark):
    priced = spark.createDataFrame(
        [(1, "a", 10.0, 2023), (1, "a", 12.0, 2024), (1, "b", 10.0, 2023), (1, "c", 5.0, 2024)],
        "shop_id long, item string, price double, year int")
    yoy = reports.price_yoy(reports.product_yearly_price(priced))
    assert sorted(rows(yoy, "item", "year", "pct_change")) == [
        ("a", 2024, pytest.approx(20.0)), ("b", 2024, -100.0), ("c", 2024, None)]


def test_box_stats(spark):
    orders = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 100)] + [(1, None)],
                                   "shop_id long, total double")
    out = rows(reports.box_stats(orders), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
               "outliers")
    assert out == [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]


def test_histogram_constant_column(spark):
    orders = spark.createDataFrame([(1, 5.0), (1, 5.0)], "shop_id long, total double")
    out = reports.histogram(orders).orderBy("bin").collect()
    assert len(out) == 30 and sum(r["count"] for r in out) == 2
    assert out[0]["lower"] == 4.5 and abs(out[-1]["upper"] - 5.5) < 1e-12 and out[15]["count"] == 2


def test_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.5, 5.0)],
                               "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in reports.correlation_matrix(df, ("a", "b", "c")).collect()}
    assert len(got) == 9 and got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")]) and got[("a", "b")] > 0.99


def test_gap_fill_keeps_nulls_of_other_columns(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 2, "x"), (1, D(2024, 1, 3), 5, None)],
                               "k long, date date, q long, note string")
    out = gap_fill(df, ["k"], ("q",)).orderBy("date")
    assert rows(out, "date", "q", "note") == [(D(2024, 1, 1), 2, "x"), (D(2024, 1, 2), 0, None),
                                              (D(2024, 1, 3), 5, None)]


def test_cleaning_is_partition_independent(spark, data_root):
    from shopcast.operators.clean import clean_order_lines
    raw = spark.read.parquet(str(data_root / "odd" / "order_lines.parquet"))
    a = clean_order_lines(raw, fill_bucket_width=97)
    b = clean_order_lines(raw.repartition(7, "item_name").sortWithinPartitions(F.rand(3)))
    cols = a.columns
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == sorted(map(tuple, b.select(cols).collect()), key=str)


def test_trim_space_removes_unicode_edges(spark):
    from shopcast.functions.parsing import trim_space
    df = spark.createDataFrame([("\u00a0 Hand Towel \t\u2009",), ("  ",), (None,)], "s string")
    assert rows(df.select(trim_space("s").alias("t")), "t") == [("Hand Towel",), ("",), (None,)]


def test_top_price_increases_only_latest_year(spark):
    yoy = spark.createDataFrame(
        [(1, "a", 2024, 5.0), (1, "b", 2024, None), (1, "c", 2023, 50.0), (1, "d", 2023, 40.0),
         (2, "x", 2023, 1.0)],
        "shop_id long, item string, year int, pct_change double")
    out = reports.top_price_increases(yoy, n=3).orderBy("shop_id", "rank")
    assert rows(out, "shop_id", "rank", "item", "pct_change") == [
        (1, 1, "a", 5.0), (1, 2, "b", None), (2, 1, "x", 1.0)]


def test_fields_carried_from_another_order_are_counted(spark):
    from shopcast.operators.clean import ORDER_FILL_COLUMNS
    from shopcast.operators.quality import order_fill_audit
    given = [(1, 1, 1, "#1", None), (1, 1, 2, "#1", "x"), (1, 1, 3, "#1", None), (1, 1, 4, "#2", None), (1, 2, 5, "#2", None),
             (1, 2, 6, "#3", None), (1, 2, 7, "#3", ""), (1, 2, 8, "#3", None), (2, 3, 9, "#3", None)]
    lines = spark.createDataFrame(given, "shop_id long, upload_id long, line_seq long, order_name string, province string")
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in ORDER_FILL_COLUMNS if c != "province"})
    assert sorted(rows(order_fill_audit(lines), "shop_id", "upload_id", "lines", "carried_lines", "carried_orders")) == [
        (1, 1, 4, 1, 1), (1, 2, 4, 2, 2), (2, 3, 1, 0, 0)]
