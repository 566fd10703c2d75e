"""Daily features kept current file by file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopcast.operators.series import build_daily_features
from shopcast.plans import updates
from shopcast.sources import tables as T


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    """Two shops' lines: the given shop's first files, and a copy of some of them as another shop."""
    folder = str(data_root / "sf0.001")
    lines = T.read_order_lines(spark, folder)
    first = [r[0] for r in lines.select("upload_id").distinct().orderBy("upload_id").limit(4).collect()]
    own = lines.where(F.col("upload_id").isin(first))
    shop = own.first()["shop_id"]
    other = own.where(F.col("upload_id").isin(first[:2])).withColumns({
        "shop_id": F.lit(shop + 1), "order_name": F.concat("order_name", F.lit("b")), "line_seq": F.col("line_seq") + 10 ** 7, "line_item_id": F.col("line_item_id") + 10 ** 15})
    return own.union(other.select(own.columns)), T.read_table(spark, folder, T.PUBLIC_HOLIDAYS), shop, first


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def full_rebuild(lines, holidays):
    orders = updates.build_order_features(updates.build_order_table(updates.fill_order_fields(lines)), holidays, period_counts=False)
    return build_daily_features(orders)


def test_saved_features_equal_a_full_rebuild_and_only_new_shops_move(spark, inputs, scratch, monkeypatch):
    lines, holidays, shop, files = inputs
    saved = updates.DailyFeatures(spark, scratch, holidays)
    early = lines.where(F.col("upload_id") <= files[1])
    changes = saved.update(early)
    assert changes.count() == 4 and rows(saved.current()) == rows(full_rebuild(early, holidays))
    before = {r.shop_id: r.state for r in changes.orderBy("upload_id").collect()}

    series = updates.DailyFeatures._series

    def stop(self, files):
        raise RuntimeError("stopped")

    monkeypatch.setattr(updates.DailyFeatures, "_series", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        saved.update(lines)
    assert rows(saved.current()) == rows(full_rebuild(early, holidays))
    monkeypatch.setattr(updates.DailyFeatures, "_series", series)

    changes = saved.update(lines)
    assert rows(saved.current()) == rows(full_rebuild(lines, holidays))
    after = {r.shop_id: r.state for r in changes.orderBy("upload_id").collect()}
    assert after[shop + 1] == before[shop + 1] and after[shop] != before[shop]
    assert saved.update(lines).count() == changes.count() == 6
    sums = {r.shop_id: r.s for r in saved.current().groupBy("shop_id").agg(F.sum("subtotal").alias("s")).collect()}
    total = {r.shop_id: r.s for r in changes.groupBy("shop_id").agg(F.sum("subtotal_change").alias("s")).collect()}
    assert total == pytest.approx(sums, abs=0.05)


def test_each_line_is_filled_once_however_many_files_follow(spark, inputs, scratch, monkeypatch):
    lines, holidays, _, _ = inputs
    fill, handled = updates.fill_order_fields, []
    monkeypatch.setattr(updates, "fill_order_fields", lambda rows: handled.append(rows.count()) or fill(rows))
    updates.DailyFeatures(spark, scratch, holidays).update(lines)
    assert sum(handled) == lines.count()


def test_series_after_every_file_equals_a_rebuild_when_files_overlap(spark, inputs, scratch):
    """Made-up overlap: the third file's lines come before all others, and the last one exports the first one's orders again."""
    lines, holidays, shop, files = inputs
    own = lines.where(F.col("shop_id") == shop)
    again = own.where(F.col("upload_id") == files[0]).withColumns({
        "upload_id": F.lit(files[3]), "line_seq": F.col("line_seq") + 10 ** 8, "line_item_id": F.col("line_item_id") + 10 ** 16,
        "quantity": F.lit("7").cast(own.schema["quantity"].dataType)})
    moved = F.when(F.col("upload_id") == files[2], F.col("line_seq") - 10 ** 7).otherwise(F.col("line_seq"))
    own = own.unionByName(again.select(own.columns)).withColumn("line_seq", moved.cast(own.schema["line_seq"].dataType))
    saved = updates.DailyFeatures(spark, scratch, holidays)
    saved.lines.load(own)
    series = saved._series(saved.lines.files().select("shop_id", "upload_id")).localCheckpoint()
    for file in files:
        expected = full_rebuild(own.where(F.col("upload_id") <= file), holidays)
        assert rows(series.where(F.col("upload_id") == file).drop("upload_id")) == rows(expected)


def test_changes_name_new_and_revised_days(spark):
    """Made-up series: one day revised, one unchanged, one new; another shop whose file brought nothing."""
    table = lambda values: spark.createDataFrame(
        [(1, 5, n, t, t, 1.0) for n, t in values],
        "shop_id long, upload_id long, n int, total double, subtotal double, item_count double").withColumn(
        "date", F.make_date(F.lit(2024), F.lit(1), F.col("n")))
    files = spark.createDataFrame([(1, 5), (2, 6)], "shop_id long, upload_id long")
    got = {r.shop_id: r for r in updates.daily_changes(files, table([(1, 10.0), (2, 20.0)]), table([(1, 10.001), (2, 25.0), (3, 1.0)])).collect()}
    assert (got[1].dates, got[1].new_dates, got[1].revised_dates, str(got[1].first_changed), got[1].subtotal_change) == (3, 1, 1, "2024-01-02", 6.0)
    assert tuple(got[2])[2:] == (0, 0, 0, None, 0.0)
