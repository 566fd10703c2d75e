"""Jobs over the daily series: budgets, feature matrices and simple forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import budget as B
from shopcast.operators import evaluate, features
from shopcast.operators.series import series_tail as _series_tail
from shopcast.plans import base
from shopcast.plans.base import job
from shopcast.session import new_work_dir
from shopcast.sources import tables as T


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.BUDGET_HISTORY)


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.BUDGET_PLAN)


@job
def ingest_budget_upload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """History and plan uploads as one daily budget table, written with a quarantine of undated rows."""
    out = out_dir or new_work_dir(spark, "budgets")
    normalised = B.normalise_budgets(_history(spark, tables_dir), _plan(spark, tables_dir))
    usable, undated = B.split_budget_rows(normalised)
    undated.write.mode("overwrite").parquet(f"{out}/quarantine")
    usable.write.mode("overwrite").parquet(f"{out}/budget")
    return spark.read.parquet(f"{out}/budget")


@job
def forward_fill_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A budget for every sales day, carried over gaps and bad values."""
    days = base.daily_features(spark, tables_dir).select("shop_id", "date")
    return B.forward_fill_budget(days, _history(spark, tables_dir))


@job
def align_budget_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales days that also have a history budget, with both values."""
    days = base.daily_features(spark, tables_dir).select("shop_id", "date", "subtotal")
    return B.align_budget(days, B.daily_history_budget(_history(spark, tables_dir)), "inner")


@job
def monthly_budget_vs_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subtotal revenue against marketing spend per shop."""
    days = base.daily_features(spark, tables_dir).select("shop_id", "date", "subtotal")
    aligned = B.align_budget(days, B.daily_history_budget(_history(spark, tables_dir)), "left")
    monthly = aligned.groupBy("shop_id", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum("subtotal").alias("revenue"), F.sum("budget").alias("budget"))
    return monthly.withColumn("revenue_per_budget",
                              F.when(F.col("budget") != 0, F.col("revenue") / F.col("budget")))


@job
def sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrix of the sales model."""
    return features.sales_features(base.daily_features(spark, tables_dir),
                                   B.daily_history_budget(_history(spark, tables_dir)))


@job
def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrix of the demand models."""
    return features.demand_features(base.category_demand(spark, tables_dir))


@job
def next_step_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the day after each shop's history, from its last 30 days."""
    tail = _series_tail(base.daily_features(spark, tables_dir))
    return features.next_step_features(tail, B.daily_plan_budget(_plan(spark, tables_dir)))


@job
def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of the seven-day seasonal-naive forecast of daily subtotal."""
    return evaluate.regression_metrics(base.daily_features(spark, tables_dir),
                                       "subtotal", "total_prev_week")


@job
def adjust_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend, season and weekly-wave multipliers on a flat recent-mean demand forecast."""
    flat = evaluate.flat_recent_mean_forecast(base.category_demand(spark, tables_dir))
    return flat.select("shop_id", "category_group", "date", "step", "base",
                       evaluate.adjust_demand(flat).alias("adjusted"))


@job
def actual_vs_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out daily demand beside its seven-day seasonal-naive forecast."""
    return evaluate.seasonal_naive_holdout(base.category_demand(spark, tables_dir))
