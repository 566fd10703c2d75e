"""Daily features kept current as export files arrive.

Each file redoes the series of its own shop only, from that shop's stored
lines, and notes which days it changed.  New series are written beside the old
ones and take their place when their files' records are appended, in one file:
a run stopped at any point changes nothing and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.operators.clean import fill_order_fields
from shopcast.operators.orders import build_order_features, build_order_table
from shopcast.operators.series import DAY_SUMS, gap_fill, sales_by_day, with_daily_features
from shopcast.session import new_work_dir
from shopcast.sources import tables as T
from shopcast.sources.versions import LineStore, read_or_none

LEAST_CHANGE = 0.005   # of a day's money or item count that counts as a revision
COMPARED = ("total", "subtotal", "item_count")
CHANGES = ("shop_id bigint, upload_id bigint, dates bigint, new_dates bigint, revised_dates bigint, first_changed date, "
           "subtotal_change double, state string")
FILE = ["shop_id", "upload_id"]
USED = ("shop_id", "order_name", "line_seq", "created_at", "subtotal", "total", "quantity")   # what a day's sales derive from
REPORTED = ("shop_id", "upload_id", "dates", "new_dates", "revised_dates", "first_changed", "subtotal_change")


def daily_changes(files: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """For each of ``files`` (``shop_id``, ``upload_id``), how the daily series after it (``new``) differs from that before (``old``)."""
    days = [*FILE, "date"]
    before = old.select(*days, F.lit(True).alias("had"), *[F.col(c).alias(f"old_{c}") for c in COMPARED])
    after = new.select(*days, F.lit(True).alias("has"), *COMPARED)
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | F.coalesce(F.abs(F.col(c) - F.col(f"old_{c}")) > LEAST_CHANGE, F.col(c).isNull() != F.col(f"old_{c}").isNull())
    added, revised = F.col("has") & F.col("had").isNull(), F.col("has") & F.col("had") & differs
    sums = before.join(after, days, "full").groupBy(*FILE).agg(
        F.count("has").alias("dates"), F.count_if(added).alias("new_dates"), F.count_if(revised).alias("revised_dates"),
        F.min(F.when(added | revised, F.col("date"))).alias("first_changed"),
        (F.coalesce(F.sum("subtotal"), F.lit(0.0)) - F.coalesce(F.sum("old_subtotal"), F.lit(0.0))).alias("change"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return files.select(*FILE).join(sums, FILE, "left").select(
        *FILE, none("dates"), none("new_dates"), none("revised_dates"), "first_changed",
        F.round(F.coalesce("change", F.lit(0.0)), 2).alias("subtotal_change"))


class DailyFeatures:
    """The saved daily features of all shops under ``root``, with the lines they come from."""

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame):
        self.spark, self.root, self.holidays = spark, root.rstrip("/"), holidays
        self.lines = LineStore(spark, f"{self.root}/lines")

    def changes(self) -> DataFrame | None:
        """What every processed file changed; ``state`` names the folder of the series it left."""
        return read_or_none(self.spark, f"{self.root}/changes", CHANGES)

    def current(self) -> DataFrame | None:
        """The daily features of every shop as its newest processed file left them."""
        changes = self.changes()
        if changes is None:
            return None
        newest = changes.groupBy("shop_id").agg(F.max_by("state", "upload_id").alias("state"))
        states = [r["state"] for r in newest.select("state").distinct().collect()]
        saved = self.spark.read.option("basePath", f"{self.root}/series").parquet(*[f"{self.root}/series/state={s}" for s in states])
        return saved.join(newest, ["shop_id", "state"], "left_semi").drop("state")

    def _reach(self, lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``files`` with their ``_run``, and the first file of each run that holds the lines of a stored file.

        A run is a row of files that each only add lines after all earlier
        ones, so what is carried down to a line is the same after any of them.
        """
        in_order = Window.partitionBy("shop_id").orderBy("upload_id")
        earlier = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        spans = lines.groupBy(*FILE).agg(F.min("line_seq").alias("_first"), F.max("line_seq").alias("_last"))
        stored = spans.withColumn("_back", F.coalesce(F.col("_first") <= earlier, F.lit(False)).cast("int"))
        runs = files.select(*FILE).join(stored.select(*FILE, F.sum("_back").over(in_order).alias("_run")), FILE)
        reach = (stored.select(*FILE).join(runs.withColumnRenamed("upload_id", "_from"), "shop_id")
                 .where(F.col("upload_id") <= F.col("_from")).groupBy(*FILE, "_run").agg(F.min("_from").alias("_from")))
        return runs, reach

    def _series(self, files: DataFrame) -> DataFrame:
        """Daily features after each of ``files``, from its shop's lines up to it.

        Lines are read once per run of files.  Only an order that several
        files export is built again for each of them; what an order adds to
        its day is then summed for all files that see the order in that form.
        """
        lines = self.lines.lines()
        runs, reach = self._reach(lines, files)
        unused = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in lines.columns if c not in (*USED, "version")]
        # The operators keep shops and orders apart, so a run's lines are handled as those of a shop of its own.
        own = F.struct("shop_id", "_run").alias("shop_id")
        filled = fill_order_fields(lines.join(F.broadcast(reach), FILE).select(own, *[c for c in USED if c != "shop_id"], *unused, "_from"))
        forms = F.array_sort(F.collect_set("_from").over(Window.partitionBy("shop_id", "order_name")))
        later = filled.withColumn("_forms", forms).withColumn("_form", F.explode(F.filter("_forms", lambda f: f >= F.col("_from"))))
        until = F.array_min(F.filter("_forms", lambda f: f > F.col("_form")))
        seen = later.withColumn("shop_id", F.struct("shop_id.*", F.col("_form").alias("_from"), until.alias("_until")))
        named = seen.withColumn("order_name", F.concat_ws(" ", "order_name", "shop_id.shop_id", "shop_id._run", "_form"))
        orders = build_order_features(build_order_table(named.drop("_from", "_forms", "_form")), self.holidays, period_counts=False)
        parts = sales_by_day(orders).select("shop_id.*", "date", *DAY_SUMS)
        sees = (F.col("upload_id") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("upload_id") < F.col("_until")))
        days = parts.join(runs, ["shop_id", "_run"]).where(sees).groupBy(*FILE, "date").agg(*[F.sum(c).alias(c) for c in DAY_SUMS])
        return with_daily_features(gap_fill(days, FILE, DAY_SUMS), FILE)

    def update(self, uploads: DataFrame) -> DataFrame:
        """Take in the files of ``uploads`` that are new, each shop's in ascending order, and return all changes."""
        self.lines.load(uploads)
        done = self.changes()
        files = self.lines.files().select(*FILE)
        if done is not None:
            files = files.join(done.select(*FILE), FILE, "left_anti")
        # Settled, because the record that they derive from changes below.
        in_order = Window.partitionBy("shop_id").orderBy("upload_id")
        work = new_work_dir(self.spark, "updates")
        (files.withColumn("place", F.row_number().over(in_order)).withColumn("next", F.lead("upload_id").over(in_order))
         .write.parquet(f"{work}/files"))
        files = self.spark.read.parquet(f"{work}/files")
        if files.isEmpty():
            return done
        self._series(files).write.parquet(f"{work}/series")
        new = self.spark.read.parquet(f"{work}/series")
        # A file's old series is what the file before it left.
        old = new.join(files.where("next IS NOT NULL"), FILE).drop("upload_id", "place").withColumnRenamed("next", "upload_id")
        saved = self.current()
        if saved is not None:
            old = old.unionByName(saved.join(files.where("place = 1").select(*FILE), "shop_id"))
        state = uuid.uuid4().hex
        newest = files.where("next IS NULL").select(*FILE)
        new.join(newest, FILE, "left_semi").drop("upload_id").write.parquet(f"{self.root}/series/state={state}")
        (daily_changes(files, old, new).withColumn("state", F.lit(state)).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/changes"))
        return self.changes()


def update_daily_features(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the saved daily features up to date with the export files; one row per shop and file with what it changed."""
    saved = DailyFeatures(spark, root or new_work_dir(spark, "daily_updates"), T.read_table(spark, tables_dir, T.PUBLIC_HOLIDAYS))
    return saved.update(T.read_order_lines(spark, tables_dir)).select(*REPORTED)
