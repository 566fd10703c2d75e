"""Boilerplate: lines that many different sites share, and long passages that recur at all.

The longer a line, the fewer sites it takes: a sentence of a few words can be
written twice by chance, a passage of more than fifty words cannot.  Short
lines need a wider spread, and long passages count from their second document
on, also within one site.

Each line hash gets a HyperLogLog sketch of the sites it occurs on; sketches
merge as they are aggregated, so a line on a third of all pages costs no more
than any other.  Where the estimate is close to the limit, the distinct sites
are counted exactly.  Boilerplate lines are then removed everywhere but in the
document with the smallest id, so no content is lost altogether.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10     # sites from which a line is boilerplate
SITE_SHARE = 0.2   # or this share of all sites, where that is fewer
LEAST_SITES = 3    # but no fewer than these
MIN_CHARS = 15     # shorter lines need more sites, in inverse proportion to their length
LONG_WORDS = 50    # a passage of more words is boilerplate wherever it recurs
LONG_CHARS = 400   # as is one of so many characters, for scripts without spaces
LOG_K = 12         # sketch size: 2 ** LOG_K registers


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\f"))


def line_hash(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """Hash of a line without the white space around it; null for blank lines and short ones without a letter.

    Short lines without letters are brackets, rules and table cells, which
    belong to the text they stand in.
    """
    bare = _bare(line)
    return F.when((F.length(bare) >= min_chars) | bare.rlike(r"\p{L}"), F.xxhash64(bare))


def line_size(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """Characters of a line, at most ``min_chars``; 0 for long passages."""
    bare = _bare(line)
    chars = F.length(bare)
    long = (chars >= LONG_CHARS) | ((chars > 2 * LONG_WORDS) & (F.size(F.split(bare, r"\s+")) > LONG_WORDS))
    return F.when(long, 0).otherwise(F.least(chars, F.lit(min_chars)))


def site_limit(size: Column, min_sites: int, n_sites: int, min_chars: int = MIN_CHARS) -> Column:
    """Sites from which a line of ``size`` is boilerplate: ``min_sites``, more for short lines, 0 for long passages.

    No line needs more than all ``n_sites``, unless ``min_sites`` itself does.
    """
    wider = F.least(F.ceil(F.lit(min_sites * min_chars) / size), F.lit(max(n_sites, min_sites)))
    return F.when(size == 0, 0).when(size >= min_chars, min_sites).otherwise(wider).cast("long")


def boilerplate_lines(lines: DataFrame, min_sites: int | Column = MIN_SITES, log_k: int = LOG_K) -> DataFrame:
    """``line`` and ``keeper`` (smallest ``doc_id``) of lines on at least ``min_sites`` sites and in two documents.

    ``lines`` has ``doc_id``, ``site`` and ``line``; a null site is no site.
    ``min_sites`` may depend on the line; from 0 on, the second document is enough.
    """
    limit = min_sites if isinstance(min_sites, Column) else F.lit(min_sites)
    margin = F.when(F.col("limit") > 0, F.greatest(F.lit(1.0), 3 * 1.04 / math.sqrt(2 ** log_k) * F.col("limit"))).otherwise(0.0)
    spread = lines.groupBy("line", limit.alias("limit")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(log_k))).alias("sites"), F.min("doc_id").alias("keeper"),
        F.max("doc_id").alias("last")).where("last > keeper").withColumn("margin", margin)
    clear = (F.col("limit") == 0) | (F.col("sites") > F.col("limit") + F.col("margin"))
    near = spread.where(~clear & (F.col("sites") >= F.col("limit") - F.col("margin")))
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("counted")))
    return spread.where(clear).select("line", "keeper").union(
        near.join(exact, "line").where("counted >= limit").select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, work_dir: str, min_sites: int | None = None,
                       min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) without boilerplate lines.

    Lines of ``min_chars`` characters are boilerplate from ``min_sites`` sites
    on; by default ``MIN_SITES``, or fewer where there are few sites at all.

    Adds ``n_lines`` (lines before) and ``n_removed``.  ``source`` names the
    site.  Null texts stay null and have no lines; texts without boilerplate
    stay as they are.  Rows with the same ``doc_id`` are cleaned alike.
    """
    spark = docs.sparkSession
    hashes = F.array_distinct(F.transform(split_lines(F.col("text")), lambda x: F.struct(
        line_hash(x, min_chars).alias("line"), line_size(x, min_chars).alias("size"))))
    path = f"{work_dir}/lines"
    (docs.select("doc_id", F.col("source").cast("string").alias("site"), F.explode(hashes).alias("at"))
     .where("at.line is not null").select("doc_id", "site", "at.line", "at.size").write.mode("overwrite").parquet(path))
    lines = spark.read.parquet(path)
    n_sites = lines.select("site").distinct().agg(F.count("site")).first()[0]
    if min_sites is None:
        min_sites = min(MIN_SITES, max(LEAST_SITES, math.ceil(SITE_SHARE * n_sites)))
    common = f"{work_dir}/boilerplate"
    boilerplate_lines(lines, site_limit(F.col("size"), min_sites, n_sites, min_chars)).write.mode("overwrite").parquet(common)
    removed = (lines.join(spark.read.parquet(common), "line").where("doc_id <> keeper")
               .groupBy("doc_id").agg(F.collect_set("line").alias("_removed")))
    split = split_lines(F.col("text"))
    kept = F.filter(split, lambda x: ~F.coalesce(F.array_contains("_removed", line_hash(x, min_chars)), F.lit(False)))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    cleaned = docs.drop("_removed").join(removed, "doc_id", "left")
    found = F.col("_removed").isNotNull()
    return (cleaned.withColumn("_kept", F.when(found, kept))
            .withColumns({"n_lines": F.when(F.col("text").isNull(), 0).otherwise(n_lines),
                          "n_removed": F.when(found, F.size(split) - F.size("_kept")).otherwise(0),
                          "text": F.when(found, F.array_join("_kept", "\n")).otherwise(F.col("text"))})
            .drop("_removed", "_kept"))
