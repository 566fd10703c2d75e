"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``,
``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``, ``label``) as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm import boilerplate, contamination, exact, language, main_text, mixing, quality, secrets, simhash, vector_codes
from shopcast.llm.arrays import held_out
from shopcast.llm.neighbour_graph import NeighbourGraph
from shopcast.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from a score of 0.3."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.predict_quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact.group_exact_duplicates(_table(spark, tables_dir, "documents"), new_work_dir(spark, "exact"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    model = main_text.fit_main_text_model()
    pages = _table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", main_text.main_text(model, F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by known shape, a digest of those spans, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _sha256(secrets.written_spans(F.col("base"))).alias("base_sha256"),
                        secrets.written_spans(F.col("spans")).alias("spans"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items they come from."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", contamination.find_passages(
        F.col("text"), _table(spark, tables_dir, "benchmark")).alias("found"))
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("doc_id", "found.n_words", contamination.count_hit_words(F.col("found")).alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        _sha256(F.array_join(items, ",")).alias("items_sha256"),
                        (F.size("found.hits") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, tables_dir, "documents")
    named = language.identify_languages(docs.select("doc_id", "text"), language.fit_language_model(docs))
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share and long passages that recur."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, new_work_dir(spark, "boilerplate"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(_table(spark, tables_dir, "documents"), new_work_dir(spark, "simhash"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


COMMON_LABEL = 1000   # a label on more than one row in so many is joined by broadcast


def _with_label_totals(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: its ``error`` summed over equal labels, nulls together."""
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    common = F.col("n") * COMMON_LABEL > F.lit(coded.count())
    same = F.col("label").eqNullSafe(F.col("of"))
    # There are fewer than COMMON_LABEL common labels, so they fit a broadcast; no other label can fill a task.
    return coded.join(F.broadcast(totals.where(common)), same).union(coded.join(totals.where(~common), same)).drop("of", "n")


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector, with a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    work = new_work_dir(spark, "vector_codes")
    books = vector_codes.fit_codebooks(vectors, work)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = vectors.select("vec_id", "label", vector_codes.encode(F.col("embedding"), books).alias("coded"))
    (coded.where(F.col("coded").isNotNull()).select("vec_id", "label", F.lower(F.hex("coded.code")).alias("code"), "coded.error")
     .write.parquet(f"{work}/coded"))
    return _with_label_totals(spark.read.parquet(f"{work}/coded")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return NeighbourGraph(vectors, new_work_dir(spark, "neighbours")).search(vectors.where("vec_id % 20 = 0"))
