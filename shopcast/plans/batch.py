"""Batch jobs that write tables: preparation, dataset versions, line upserts, retraining.

Each stage reads the table the previous stage wrote, which cuts the lineage
and lets a rerun after a failure start from complete inputs.  Outputs are
written with overwrite to fixed locations under the output folder, so a
rerun replaces a partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import forest, profile
from shopcast.operators.categories import with_category_group
from shopcast.operators.clean import clean_order_lines, forward_fill, impute_sku
from shopcast.operators.orders import build_order_features, build_order_table
from shopcast.operators.series import build_daily_features, daily_category_demand
from shopcast.plans import base, models
from shopcast.plans.base import job
from shopcast.session import at_once, new_work_dir
from shopcast.sources import store
from shopcast.sources import tables as T
from shopcast.sources.files import read_uploads, read_written_csv, write_csv
from shopcast.sources.versions import LineStore, read_export, read_or_none, save_snapshot, stack_newest_first


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_profile(spark: SparkSession, raw: DataFrame, out: str) -> None:
    """Profile raw lines: columns, repeated rows and summaries."""
    _write(spark, profile.profile_columns(raw), f"{out}/profile/columns")
    _write(spark, profile.profile_duplicates(raw), f"{out}/profile/duplicates")
    _write(spark, profile.profile_describe(raw), f"{out}/profile/describe")


def write_features(spark: SparkSession, clean: DataFrame, holidays: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the order features and daily features of clean lines."""
    feats = _write(spark, build_order_features(build_order_table(clean), holidays), f"{out}/order_features")
    daily = _write(spark, build_daily_features(feats), f"{out}/daily_features")
    return {"clean_lines": clean, "order_features": feats, "daily_features": daily}


def prepare_tables(spark: SparkSession, raw: DataFrame, holidays: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Profile raw lines, and write clean lines, order features and daily features meanwhile."""
    out = out_dir.rstrip("/")

    def tables() -> dict[str, DataFrame]:
        return write_features(spark, _write(spark, clean_order_lines(raw), f"{out}/clean_lines"), holidays, out)
    return at_once(spark, tables, lambda: write_profile(spark, raw, out))[0]


@job
def prepare_sales_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw export to profile, clean lines, order features and daily features; rows written per output."""
    out = out_dir or new_work_dir(spark, "prepare")
    written = prepare_tables(spark, base.raw_lines(spark, tables_dir),
                             T.read_table(spark, tables_dir, T.PUBLIC_HOLIDAYS), out)
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "output string, rows bigint")


EXPORTED_ORDER_COLUMNS = (
    "order_name", "shop_id", "created_local", "subtotal", "total", "shipping_method", "payment_method",
    "item_names", "skus", "prices", "quantities", "year_month", "season", "is_holiday", "item_count",
)


def prepare_export_files(spark: SparkSession, paths: list[str], holidays: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """Uploaded CSV and JSON exports to prepared tables, each also written as headed CSV.

    Returns the orders as read back from their CSV.
    """
    out = out_dir or new_work_dir(spark, "exports")
    tables = prepare_tables(spark, read_uploads(spark, paths, new_work_dir(spark, "uploads")), holidays, out)
    for name, table in tables.items():
        write_csv(table, f"{out}/csv/{name}")
    orders = read_written_csv(spark, f"{out}/csv/order_features", tables["order_features"].schema)
    return orders.select(*EXPORTED_ORDER_COLUMNS)


@job
def ingest_order_upload(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every export file as its shop's next dataset version; lines with version and snapshot position.

    The export is read with the declared line schema after its columns are
    checked; files already in the store are skipped, and the latest version
    and version count per shop are written as a report beside the store.
    """
    root = store_root or new_work_dir(spark, "dataset")
    line_store = LineStore(spark, root)
    line_store.load(read_export(spark, T.table_path(tables_dir, T.ORDER_LINES)))
    line_store.versions().write.mode("overwrite").parquet(f"{root}/version_report")
    return line_store.positions()


@job
def merge_order_upload(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Add the export files to the line table and return its current lines, one per line item.

    Files are only ever added, so merging one again changes nothing, and the order of merges does not matter.
    """
    table = LineStore(spark, table_root or new_work_dir(spark, "current_lines"))
    table.load(base.raw_lines(spark, tables_dir))
    return table.current()


RETRAINING_FILLS = ("created_at", "subtotal", "total")


@job
def build_retraining_lines(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Each shop's lines as a retraining reads them: newest upload first, cleaned in that order.

    The stacked raw lines are saved as the shop's next snapshot version first.
    """
    root = snapshot_root or new_work_dir(spark, "snapshots")
    stacked = save_snapshot(spark, stack_newest_first(base.raw_lines(spark, tables_dir)), root)
    lines = stacked.select("line_seq", "shop_id", "version", "snapshot_pos", *RETRAINING_FILLS,
                           "item_name", "sku", "quantity")
    filled = forward_fill(impute_sku(lines, order_by="snapshot_pos"), RETRAINING_FILLS, order_by="snapshot_pos")
    return base.categorised_lines(spark, tables_dir, filled).drop("item_name")


RETRAIN_COLUMNS = "shop_id bigint, task string, category string, n_train_rows bigint, status string, " \
                  "rmse double, mae double, r2 double, mape double"
RETRAINED = tuple(c.split()[0] for c in RETRAIN_COLUMNS.split(", "))
FITS = f"{RETRAIN_COLUMNS}, snapshot_version int, run bigint"


class Retraining:
    """Dataset versions, prepared tables and fits of every shop under ``root``.

    A run handles only shops with files that they were not yet trained on.
    What it prepares lies in a folder of its own, and the run counts once its
    fits are recorded, in one file, so a stopped run is simply done again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.lines = LineStore(spark, f"{self.root}/dataset")

    def fits(self) -> DataFrame | None:
        """The fits of each shop's newest run."""
        fits = read_or_none(self.spark, f"{self.root}/fits", FITS)
        return None if fits is None else fits.join(fits.groupBy("shop_id").agg(F.max("run").alias("run")), ["shop_id", "run"])

    def due(self) -> DataFrame:
        """``shop_id`` and ``snapshot_version`` of shops with new files or with a fit that failed."""
        newest = self.lines.versions().select("shop_id", F.col("latest_version").alias("snapshot_version"))
        fits = self.fits()
        if fits is None:
            return newest
        trained = fits.groupBy("shop_id", "snapshot_version").agg(F.count_if(F.col("status") == forest.FAILED).alias("failed"))
        return newest.join(trained.where("failed = 0"), ["shop_id", "snapshot_version"], "left_anti")

    def record(self, rows: list[tuple], due: DataFrame, run: int) -> None:
        (self.spark.createDataFrame(rows, RETRAIN_COLUMNS).join(due, "shop_id").withColumn("run", F.lit(run).cast("bigint"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/fits"))

    def folder(self, run: int) -> str:
        return f"{self.root}/prepared/run={run}"

    def prepared(self, name: str) -> DataFrame:
        """A prepared table such as ``daily_features`` of all shops, each as its newest run left it."""
        newest = self.fits().select("shop_id", "run").distinct()
        runs = [r["run"] for r in newest.select("run").distinct().collect()]
        saved = self.spark.read.option("basePath", f"{self.root}/prepared").parquet(*[f"{self.folder(r)}/{name}" for r in runs])
        return saved.join(newest, ["shop_id", "run"], "left_semi").drop("run")


@job
def retrain_models(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                   forest_params: dict | None = None) -> DataFrame:
    """Append the newest uploads, then rebuild features and fit, save and log the forests of shops that have new ones.

    The new files become dataset versions first; training reads the latest
    snapshot of each shop.  The run log is appended in one write after all
    models are saved.  Returns the newest fits of every shop.

    Runs with the same ``work_root`` continue each other.  Changed holidays,
    budgets, category terms or forest settings reach a shop with its next
    file; a new ``work_root`` trains every shop.  Without one every shop is
    trained, and the models go to the folder that forecasts for these tables
    read.
    """
    saved = Retraining(spark, work_root or new_work_dir(spark, "retrain"))
    saved.lines.load(base.raw_lines(spark, tables_dir))
    due = _write(spark, saved.due(), f"{new_work_dir(spark, 'due')}/shops")
    if due.isEmpty():
        return saved.fits().select(*RETRAINED)
    run = store.new_stamp()
    lines = saved.lines.snapshot(due).drop("version", "snapshot_version")
    out = saved.folder(run)
    model_root = f"{saved.root}/models" if work_root else store.shared_root(spark, tables_dir)
    pending: list = []

    def fit_sales(clean: DataFrame) -> list[dict]:
        tables = write_features(spark, clean, T.read_table(spark, tables_dir, T.PUBLIC_HOLIDAYS), out)
        return models.train_sales_from(spark, tables["daily_features"], models._history_budget(spark, tables_dir),
                                       model_root, forest_params, pending=pending)

    def fit_demand(clean: DataFrame) -> list[dict]:
        terms = T.read_table(spark, tables_dir, T.CATEGORY_TERMS)
        synonyms = T.read_table(spark, tables_dir, T.CATEGORY_SYNONYMS)
        demand = _write(spark, daily_category_demand(with_category_group(clean, terms, synonyms)), f"{out}/category_demand")
        return models.train_demand_from(spark, demand, model_root, forest_params, pending=pending)

    def fit() -> list[list[dict]]:
        clean = _write(spark, clean_order_lines(lines), f"{out}/clean_lines")
        return at_once(spark, lambda: fit_demand(clean), lambda: fit_sales(clean))

    (demand_fits, sales), _ = at_once(spark, fit, lambda: write_profile(spark, lines, out))
    store.append_run_rows(spark, model_root, pending)
    rows = [(r["shop_id"], models.SALES, None, r["n_train_rows"], r["status"], r["rmse"], r["mae"],
             r["r2"], r["mape"]) for r in sales]
    rows += [(r["shop_id"], models.DEMAND, r["category_group"], r["n_train_rows"], r["status"], r["rmse"],
              r["mae"], r["r2"], None) for r in demand_fits]
    saved.record(rows, due, run)
    return saved.fits().select(*RETRAINED)
