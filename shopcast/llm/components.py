"""Connected components of links between integer nodes, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """Relink every neighbour ``v`` of ``u`` to the smallest node around ``u``."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (``a``, ``b``).

    Returns ``node`` and ``component``; nodes without a link are absent.
    Each round alternates a large-star and a small-star step, writes its links
    to ``work_dir`` (so a lost executor costs one round at most) and ends when
    the links no longer change: every node then links to its component's
    smallest node.  Per-node minima combine before the shuffle, and adaptive
    execution splits the join of a node with very many links.
    """
    spark = links.sparkSession
    now = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    seen, step = None, 0
    while True:
        path = f"{work_dir}/links-{step}"
        now.write.mode("overwrite").parquet(path)
        now = spark.read.parquet(path)
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, step = mark, step + 1
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = _toward_minimum(large).select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        now = small.where("u <> v").distinct()
