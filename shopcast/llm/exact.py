"""Exact duplicate documents by content-defined chunk recipes.

A normalised text is cut where its own characters say so, so equal texts get
equal chunks.  Each chunk gets a 64-bit identifier, and the identifiers are
verified: all different chunks meet once by identifier, and should two share
one, both get an identifier of their own.  From then on a document is the
ordered list of its chunk identifiers.  Documents are equal when their lists
are, so grouping them moves lists of numbers, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = (512, 4096)   # least and most characters of a chunk


def _cut_characters() -> str:
    """Class of about one character in eight of every script, so that texts without spaces have some, too.

    Alphabets are small, so they are divided finely; ideographs and syllables
    coarsely.  Nested blocks spare a character the ranges of other scripts.
    """
    def block(low: int, size: int, step: int) -> str:
        chosen = "".join(f"\\x{{{a:x}}}-\\x{{{a + step // 8 - 1:x}}}" for a in range(low + step // 2, low + size, step))
        return f"[\\x{{{low:x}}}-\\x{{{low + size - 1:x}}}&&[{chosen}]]"

    blocks = [block(low, 512, 32) for low in [*range(0x80, 0x1880, 512), 0x3000]]
    blocks += [block(low, 0x2000, 1024) for low in (0x3400, 0x5400, 0x7400, 0x9400, 0xB400)]
    return f"[0-3P-Sp-s[\\x{{80}}-\\x{{ffff}}&&[{''.join(blocks)}]]]"


# A chunk ends after the first match beyond its least size.  With single characters, cuts
# would lie so close together that edited copies take long to be cut alike again.
CUT_AFTER = _cut_characters() * 2


def normalise_space(text: Column) -> Column:
    """Text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def cut_chunks(text: Column, sizes: tuple[int, int] = CHUNK_CHARS) -> Column:
    """Ordered chunks of a text; together they are the whole text."""
    least, most = sizes
    pattern = f"(?s).{{{least},{most - 2}}}?{CUT_AFTER}|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column, bits: int = 64) -> Column:
    """Unverified identifier: the chunk's hash, of which ``bits`` bits count."""
    return F.xxhash64(chunk) if bits == 64 else F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)


def ambiguous_identifiers(texts: DataFrame, bits: int = 64) -> list[int]:
    """Identifiers that different chunks of ``texts`` (``body``) share.

    Every different chunk is compared in full with the others of its identifier.
    With 64-bit hashes even 100 billion different chunks share only some
    hundred identifiers, so the list stays small at any size.
    """
    chunks = texts.select(F.explode(cut_chunks(F.col("body"))).alias("chunk"))
    different = chunks.select(chunk_id(F.col("chunk"), bits).alias("id"), "chunk").distinct()
    shared = different.groupBy("id").count().where("count > 1").select("id")
    return sorted(r["id"] for r in shared.collect())


def group_exact_duplicates(docs: DataFrame, work_dir: str, bits: int = 64) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the document that stays for its text.

    Texts are equal when they agree after every run of white space becomes one
    space; null counts as empty.  Returns ``doc_id``, ``keep_id`` (smallest
    ``doc_id`` with the text), ``group_size`` (rows with it), ``kept`` and
    ``text_sha256`` of the normalised text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", normalise_space(F.col("text")).alias("body"))
    ambiguous = ambiguous_identifiers(texts, bits)

    def entry(chunk: Column) -> Column:
        plain = chunk_id(chunk, bits)
        # An ambiguous identifier is told apart by the chunk itself.
        spelt = F.when(plain.isin(ambiguous), chunk) if ambiguous else F.lit(None).cast("string")
        return F.struct(plain.alias("id"), spelt.alias("chunk")) if ambiguous else plain

    recipes = texts.select("doc_id", F.transform(cut_chunks(F.col("body")), entry).alias("recipe"),
                           F.unhex(F.sha2("body", 256)).alias("sha"))
    recipes.write.mode("overwrite").parquet(f"{work_dir}/recipes")
    recipes = spark.read.parquet(f"{work_dir}/recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each text."""
    kept = group_exact_duplicates(docs, work_dir).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
