"""Conversations rebuilt from messages that quote each other.

Replies carry what they answer as quoted lines (``>``, ``>>`` and so on).  Each
message is split into its own words and its quoted levels, every level is
normalised and hashed, and the quotation is joined to the message it came from.
Following the links upward gives the conversation and the reply level of every
message; the text keeps no quotes.

The same words can occur in many messages.  A quotation refers to the latest
earlier message with that text, and where it shows what that message itself
quoted, that has to agree as well.

Most replies quote only part of a message.  Where no whole text fits, the
quoted lines and sentences are looked up one by one, and of the messages found
the one that holds most of them is the parent.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shopcast.functions.shipping import ship_by_value

ship_by_value(__name__)

SPLIT = T.StructType([T.StructField("body", T.StringType()), T.StructField("levels", T.ArrayType(T.LongType())),
                      T.StructField("passages", T.ArrayType(T.ArrayType(T.LongType())))])
BUCKET_ROWS = 20_000    # messages matched together in order

QUOTED = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
# The line mail programs put above a quotation.
ATTRIBUTION = re.compile(r"^[ \t]*(On|Am|Le|El)\b.{0,200}(wrote|schrieb|écrit|escribió)[^\n]{0,80}:[ \t]*$")


SENTENCE_END = re.compile(r"(?<=[.!?…。！？])\s+|(?<=[。！？])")
PARAGRAPH_END = re.compile(r"\n\s*\n")


def _signature(lines: list[str]) -> int | None:
    """64-bit hash of a passage without case and white-space differences; None if nothing is left."""
    text = " ".join(" ".join(lines).lower().split())
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63) if text else None


def _passages(lines: list[str]) -> list[int]:
    """Hashes of the lines and sentences of a text and of runs of 2, 4, 8 and so on of them.

    Those without a letter or digit are left out.  Runs tell the message that
    was quoted from later ones that repeat a single line of it.
    """
    sentences = [s for p in PARAGRAPH_END.split("\n".join(lines)) for s in SENTENCE_END.split(p)]
    found = set()
    for parts in (lines, sentences):
        runs, size = [_signature([p]) for p in parts if any(c.isalnum() for c in p)], 1
        while runs:
            found.update(runs)
            runs = [xxhash.xxh64_intdigest(f"{a} {b}") - (1 << 63) for a, b in zip(runs, runs[size:])]
            size *= 2
    return sorted(found)


def split_message(text: str) -> tuple[str, list[int], list[list[int]]]:
    """Own text of a message, and for its own text and each quoted level in turn a hash and those of its passages.

    Passages are given for the own text and two levels.
    """
    levels: dict[int, list[str]] = {}
    lines = text.split("\n")
    for i, line in enumerate(lines):
        mark = QUOTED.match(line)
        if not mark and ATTRIBUTION.match(line) and i + 1 < len(lines) and QUOTED.match(lines[i + 1]):
            continue
        levels.setdefault(mark[1].count(">") if mark else 0, []).append(line[mark.end():] if mark else line)
    hashes = []
    for level in range(max(levels) + 1):
        signature = _signature(levels.get(level, []))
        if signature is None and level:
            break
        hashes.append(signature or 0)
    return ("\n".join(levels.get(0, [])).strip(), hashes,
            [_passages(levels.get(level, [])) for level in range(min(3, len(hashes)))])


@F.arrow_udf(SPLIT)
def split_quotes(texts: pa.Array) -> pa.Array:
    """``body`` without quotes, ``levels`` (hashes of the body and of each quoted level) and their ``passages``."""
    rows = [split_message(t or "") for t in texts.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                       pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                                       pa.array([r[2] for r in rows], pa.list_(pa.list_(pa.int64())))],
                                      ["body", "levels", "passages"])


def _latest_earlier(rows: DataFrame, n_buckets: int, low: int, high: int) -> DataFrame:
    """For each asking row, the largest offered ``message_id`` below its own with the same ``key``.

    ``rows`` has ``key``, ``message_id`` and ``asks``.  Ids are cut into ranges; a
    window runs within each range, and what came before a range is carried over
    from one row per key and range, so a frequent key is shared by many tasks.
    """
    width = max(1, -(-(high - low + 1) // n_buckets))
    rows = rows.withColumn("range", F.floor((F.col("message_id") - low) / width))
    offered = F.when(~F.col("asks"), F.col("message_id"))
    within = (Window.partitionBy("key", "range").orderBy("message_id")
              .rangeBetween(Window.unboundedPreceding, -1))
    near = rows.withColumn("near", F.max(offered).over(within)).where("asks")
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("key", "range").agg(F.max(offered).alias("last")).select(
        "key", "range", F.max("last").over(before).alias("far")).where("far is not null")
    return (near.join(carried, ["key", "range"], "left")
            .select("message_id", F.coalesce("near", "far").alias("parent_id")).where("parent_id is not null"))


def link_quotations(split: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of messages that quote the whole text of another.

    ``split`` has ``message_id`` and ``levels``.  A message offers its own text,
    alone and together with what it quotes; a reply asks for what it quotes,
    together with the next level where it shows one.
    """
    n, low, high = split.agg(F.count("*"), F.min("message_id"), F.max("message_id")).first()

    def key(*parts: Column) -> Column:
        return F.xxhash64(F.lit(len(parts)), *parts)

    level = lambda i: F.get("levels", F.lit(i))
    offers = F.array(key(level(0)), F.when(level(1).isNotNull(), key(level(0), level(1))))
    asks = F.when(level(2).isNotNull(), key(level(1), level(2))).otherwise(key(level(1)))
    rows = (split.where(level(0) != 0).select("message_id", F.explode(offers).alias("key"), F.lit(False).alias("asks"))
            .union(split.where(level(1).isNotNull()).select("message_id", asks.alias("key"), F.lit(True).alias("asks")))
            .where("key is not null"))
    found = _latest_earlier(rows, max(1, -(-(n or 0) // BUCKET_ROWS)), low or 0, high or 0)
    return found.groupBy("message_id").agg(F.max("parent_id").alias("parent_id"))


def link_passages(split: DataFrame, linked: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of messages not in ``linked`` that quote part of another.

    ``split`` has ``message_id``, ``levels`` and ``passages``.  A quoted passage is
    looked up alone and, where the reply shows a second level, together with
    the whole or a passage of the other level.  Every message found is then
    compared with all that the reply quotes; one that quotes nothing of a shown
    second level is not the parent.
    """
    n, low, high = split.agg(F.count("*"), F.min("message_id"), F.max("message_id")).first()
    whole = lambda i: F.get("levels", F.lit(i))
    parts = lambda i: F.coalesce(F.get("passages", F.lit(i)), F.array().cast("array<bigint>"))

    def keys(own: int) -> Column:
        """Keys of level ``own`` and what it quotes: offered from level 0, asked for from level 1."""
        return F.array_distinct(F.filter(F.concat(
            F.transform(parts(own), lambda p: F.xxhash64(F.lit("part"), p)),
            F.array(F.xxhash64(F.lit("whole"), whole(own))),
            F.transform(parts(own), lambda p: F.when(whole(own + 1).isNotNull(), F.xxhash64(F.lit("above"), p, whole(own + 1)))),
            F.transform(parts(own + 1), lambda p: F.xxhash64(F.lit("below"), whole(own), p))), lambda k: k.isNotNull()))

    replies = split.where(whole(1).isNotNull()).join(linked, "message_id", "left_anti")
    asked = replies.select("message_id", F.explode(keys(1)).alias("key"), F.lit(True).alias("asks"))
    offered = split.where(whole(0) != 0).select("message_id", F.explode(keys(0)).alias("key"), F.lit(False).alias("asks"))
    rows = offered.join(asked.select("key").distinct(), "key", "left_semi").select("message_id", "key", "asks").union(asked)
    found = _latest_earlier(rows, max(1, -(-(n or 0) // BUCKET_ROWS)), low or 0, high or 0).distinct()
    theirs = split.select(F.col("message_id").alias("parent_id"), whole(0).alias("text"), parts(0).alias("own"),
                          parts(1).alias("quoted"))
    common = lambda a, b: F.size(F.array_intersect(a, b))
    compared = (found.join(replies.select("message_id", whole(1).alias("asked"), parts(1).alias("first"), parts(2).alias("second")),
                           "message_id").join(theirs, "parent_id")
                .withColumns({"near": common("first", "own"), "far": common("second", "quoted")})
                .where(((F.col("near") > 0) | (F.col("asked") == F.col("text"))) & ((F.size("second") == 0) | (F.col("far") > 0))))
    best = F.max(F.struct((F.col("asked") == F.col("text")).alias("whole"), "near", "far", "parent_id"))
    return compared.groupBy("message_id").agg(best.alias("best")).select("message_id", "best.parent_id")


def _follow(links: DataFrame, work_dir: str) -> DataFrame:
    """Root and distance of every linked message, doubling the distance looked back each round."""
    spark, step = links.sparkSession, 0
    now = links.select("message_id", F.col("parent_id").alias("top"), F.lit(1).cast("long").alias("level"),
                       F.lit(False).alias("ended"))
    while True:
        path = f"{work_dir}/reply-levels-{step}"
        now.write.mode("overwrite").parquet(path)
        now, step = spark.read.parquet(path), step + 1
        if now.where("not ended").isEmpty():
            return now.select("message_id", "top", "level")
        above = now.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("level").alias("more"),
                           F.col("ended").alias("above_ended"))
        # Messages that reached their conversation's first message take no further part.
        moved = now.where("not ended").join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"),
            F.coalesce("above_ended", F.lit(True)).alias("ended"))
        now = now.where("ended").union(moved)


def build_conversations(messages: DataFrame, work_dir: str) -> DataFrame:
    """One row per row of ``messages`` (``message_id``, ``text``), placed in its conversation.

    Returns ``conversation_id`` (the first message's id), ``reply_level`` (0 for
    it), ``message_id``, ``parent_id``, ``role`` and ``text`` without quotes.
    Sorted by the first three columns, every reply follows what it answers.
    Roles are those of a ``role`` column; where it is missing or null they
    alternate with the reply level, starting with the user.  Message ids
    are integers that grow with time; a null text is an empty message, which
    nothing can quote; rows with the same id are one message to reply to.
    """
    spark = messages.sparkSession
    path = f"{work_dir}/split"
    role = F.col("role") if "role" in messages.columns else F.lit(None)
    (messages.select("message_id", role.cast("string").alias("role"), split_quotes(F.col("text")).alias("s"))
     .select("message_id", "role", "s.body", "s.levels", "s.passages").write.mode("overwrite").parquet(path))
    split = spark.read.parquet(path)
    link_quotations(split.select("message_id", "levels")).write.mode("overwrite").parquet(f"{work_dir}/whole-quotes")
    whole = spark.read.parquet(f"{work_dir}/whole-quotes")
    link_passages(split.drop("body", "role"), whole).write.mode("overwrite").parquet(f"{work_dir}/part-quotes")
    links = whole.union(spark.read.parquet(f"{work_dir}/part-quotes"))
    placed = links.join(_follow(links, work_dir), "message_id")
    level = F.coalesce("level", F.lit(0).cast("long"))
    return split.join(placed, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), level.alias("reply_level"), "message_id", "parent_id",
        F.coalesce("role", F.when(level % 2 == 0, "user").otherwise("assistant")).alias("role"), F.col("body").alias("text"))
