"""Prepare a corpus for training: from raw documents to a mixed, clean set.

``STAGES`` run in order.  Each takes the documents its predecessor kept, and the
table it returns is written and read again before the next one starts, so a
lost executor or a stopped run costs one stage at most.

Columns beyond ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` pass
through; only the last stage replaces ones that have its results' names.
Documents with a null text are dropped by the first stage, as they have no letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm import boilerplate, contamination, language, mixing, simhash
from shopcast.session import new_work_dir

LEAST_LANGUAGE_SCORE = 0.3   # a document below it is in none of the known languages


def _own(docs: DataFrame, taken: tuple[str, ...]) -> tuple[DataFrame, list]:
    """``docs`` with columns that share a name with ``taken`` set aside, and the columns that bring them back."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in taken}
    return docs.withColumnsRenamed(aside), [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language."""
    own, columns = _own(docs, ("language",))
    named = language.identify_languages(own, language.fit_language_model(docs))
    known = (F.col("language.lang_pred") != language.UNDETERMINED) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)
    return named.where(known).select(columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut cross-site boilerplate; a document that was nothing else goes."""
    own, columns = _own(docs, ("n_lines", "n_removed"))
    cleaned = boilerplate.remove_boilerplate(own, new_work_dir(spark, "boilerplate"))
    cleaned = cleaned.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, new_work_dir(spark, "simhash")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in the mix of sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the mixed corpus."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
