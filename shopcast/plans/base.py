"""Shared stages that the table-level jobs build on.

Within one job (a function decorated with :func:`job`) every shared stage is
built once and reused by every branch of the job's plan.  The daily series of
sales and of demand, small (one row per series and day) but at the end of a
long lineage, are written to the job's work folder the first time they are
needed and read back, so neither a later step nor a lost executor recomputes
them from the raw export.
Line-level stages stay lazy: rewriting the wide line table for every report
would cost more than Spark's pruned recomputation, and the preparation job
is the place where they are written once for downstream use.
"""

from __future__ import annotations

import functools
import threading

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators.categories import with_category_group
from shopcast.operators.clean import clean_order_lines, fill_order_fields
from shopcast.operators.orders import build_order_features, build_order_table
from shopcast.operators.series import build_daily_features, daily_category_demand
from shopcast.session import new_work_dir
from shopcast.sources import tables as T

_scope = threading.local()


def job(fn):
    """Run ``fn(spark, tables_dir, ...)`` with its own stage cache."""
    @functools.wraps(fn)
    def run(spark, tables_dir, *args, **kwargs):
        if getattr(_scope, "cache", None) is not None:
            return fn(spark, tables_dir, *args, **kwargs)
        _scope.cache = {}
        try:
            return fn(spark, tables_dir, *args, **kwargs)
        finally:
            _scope.cache = None
    return run


def _stage(name: str, tables_dir: str, build):
    cache = getattr(_scope, "cache", None)
    if cache is None:
        return build()
    key = (name, tables_dir)
    if key not in cache:
        cache[key] = build()
    return cache[key]


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_work_dir(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage("raw", tables_dir, lambda: T.read_order_lines(spark, tables_dir))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage("clean", tables_dir, lambda: clean_order_lines(raw_lines(spark, tables_dir)))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with filled order fields only, which is all that reports and daily series need."""
    return _stage("report_lines", tables_dir, lambda: fill_order_fields(raw_lines(spark, tables_dir)))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders for reports: without imputed SKUs and title codes."""
    return _stage("orders", tables_dir, lambda: build_order_table(report_lines(spark, tables_dir)))


def order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order features for reports: without the counts per year and month."""
    def build():
        holidays = T.read_table(spark, tables_dir, T.PUBLIC_HOLIDAYS)
        return build_order_features(orders(spark, tables_dir), holidays, period_counts=False)
    return _stage("order_features", tables_dir, build)


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage("daily", tables_dir, lambda: written(
        spark, build_daily_features(order_features(spark, tables_dir)), "daily_features"))


def categorised_lines(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    terms = T.read_table(spark, tables_dir, T.CATEGORY_TERMS)
    synonyms = T.read_table(spark, tables_dir, T.CATEGORY_SYNONYMS)
    if lines is not None:
        return with_category_group(lines, terms, synonyms)
    return _stage("categorised", tables_dir,
                  lambda: with_category_group(report_lines(spark, tables_dir), terms, synonyms))


def category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage("category_demand", tables_dir, lambda: written(
        spark, daily_category_demand(categorised_lines(spark, tables_dir)), "category_demand"))
