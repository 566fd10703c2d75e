"""Tree of the openings that conversations share, with what sharing them saves.

A node is a distinct sequence of first turns.  Identical conversations are
collapsed to one weighted sequence first, so a copied conversation costs one
row however often it occurs.  Sequences that are the beginning of another one
are no leaves.  Nodes and their totals then come from aggregating the weighted
prefixes; sums over a whole subtree follow from running sums along the
sequences, so no step walks the tree level by level.

Turns are hashed at once and the texts never move again: a prefix is known by
its length and 128 bits that combine the hashes of its numbered turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.functions.shipping import ship_by_value

ship_by_value(__name__)

STRETCH = 10_000   # turns of one conversation that are ordered together
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]   # what a prefix is known by


def _running(turns: DataFrame, number: str, order: list[Column], totals: dict[str, tuple[Callable, str]]) -> DataFrame:
    """``turns`` with running aggregates along each conversation, its own row included.

    ``totals`` names each new column's aggregate and source column; aggregating
    aggregates has to give the aggregate of all.  A long conversation is split
    into stretches of ``number``, whose totals are carried over, so that it
    spreads over tasks.
    """
    turns = turns.withColumn("_stretch", F.coalesce(F.floor(F.col(number) / STRETCH), F.lit(-2 ** 62)))
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    starts = (turns.groupBy("conv_id", "_stretch").agg(*[f(c).alias(name) for name, (f, c) in totals.items()])
              .select("conv_id", "_stretch", *[f(name).over(earlier).alias(f"_{name}") for name, (f, _) in totals.items()]))
    rows = turns.withColumns({name: f(c).over(within) for name, (f, c) in totals.items()}).join(starts, ["conv_id", "_stretch"])
    both = lambda f, name: F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(
        F.col(name).bitwiseXOR(F.col(f"_{name}")) if f is F.bit_xor else F.col(name) + F.col(f"_{name}"))
    return rows.withColumns({name: both(f, name) for name, (f, _) in totals.items()}).drop(
        "_stretch", *[f"_{name}" for name in totals])


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` with ``nth``: 1 for a conversation's first turn, and so on.

    Order is by ``turn``, null first, then by the columns ``ties``.
    """
    order = [F.col("turn").asc_nulls_first(), *[F.col(t) for t in ties]]
    return _running(turns.withColumn("_one", F.lit(1).cast("long")), "turn", order, {"nth": (F.sum, "_one")}).drop("_one")


def build_prefix_tree(turns: DataFrame, work_dir: str, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn`` (order within the conversation), ``role``
    and ``text``.  ``conversations`` (``conv_id``) adds conversations without turns, which
    end at the root.  Null roles and texts count as empty; turns with the same number stand in an
    order set by their content; rows without a ``conv_id`` belong to no
    conversation and are left out; other columns are ignored.  Without conversations both tables are empty.

    Nodes: ``node`` (its key), ``conv_id`` (smallest conversation that begins
    so), ``depth`` (turns; 0 for the root), ``parent_conv_id`` (the parent's
    ``conv_id``), ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, the node included) and ``saved_tokens``: words
    that need no second reading if every turn in the subtree is read once.
    Ends: ``conv_id``, ``node``.
    """
    spark = turns.sparkSession
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    slim = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("one"), F.xxhash64(F.lit(2), *said).alias("two"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    placed = number_turns(slim, "one", "two").select(
        "conv_id", "nth", "words", F.xxhash64("nth", "one", "two").alias("one"), F.xxhash64("two", "nth", "one").alias("two"))
    _running(placed, "nth", [F.col("nth")], {"a": (F.bit_xor, "one"), "b": (F.bit_xor, "two"), "upto": (F.sum, "words")}
             ).write.parquet(f"{work_dir}/turns")
    read = spark.read.parquet(f"{work_dir}/turns")

    zero = F.lit(0).cast("long")
    wholes = read.select("conv_id", F.lit(1).cast("long").alias("n"), "one", "two", "words")
    if conversations is not None:
        wholes = wholes.union(conversations.where(F.col("conv_id").isNotNull()).select(
            "conv_id", *[zero.alias(c) for c in ("n", "one", "two", "words")]))
    (wholes.groupBy("conv_id").agg(F.sum("n").alias("depth"), F.bit_xor("one").alias("a"), F.bit_xor("two").alias("b"),
                                   F.sum("words").alias("total")).write.parquet(f"{work_dir}/ends"))
    ends = spark.read.parquet(f"{work_dir}/ends")
    ends.groupBy(NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("weight"),
                           F.first("total").alias("total")).write.parquet(f"{work_dir}/sequences")
    sequences = spark.read.parquet(f"{work_dir}/sequences")

    # Prefixes of the distinct sequences: ``before`` counts the words ahead of the last turn.
    root = sequences.select("first", *[zero.alias(c) for c in (*NODE, "before")],
                            *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], (F.col("depth") == 0).alias("whole"))
    lengths = sequences.select("first", F.col("depth").alias("length"))
    deeper = read.withColumnRenamed("conv_id", "first").join(lengths, "first").select(
        "first", F.col("nth").alias("depth"), "a", "b", (F.col("upto") - F.col("words")).alias("before"),
        F.col("a").bitwiseXOR(F.col("one")).alias("up_a"), F.col("b").bitwiseXOR(F.col("two")).alias("up_b"),
        (F.col("nth") == F.col("length")).alias("whole"))
    root.union(deeper).write.parquet(f"{work_dir}/prefixes")
    prefixes = spark.read.parquet(f"{work_dir}/prefixes")

    leaves = sequences.join(prefixes.where(~F.col("whole")).select(NODE).distinct(), NODE, "left_anti").select(
        "first", F.lit(1).cast("long").alias("leaf"))
    # A node belongs to its smallest conversation; from where on a sequence has nodes of its own, in words.
    own = (prefixes.groupBy(NODE).agg(F.min("first").alias("first"), F.min("before").alias("before"))
           .groupBy("first").agg(F.min("before").alias("own_from")))
    known = sequences.drop(*NODE).join(leaves, "first", "left").join(own, "first", "left")
    # Every conversation reads the turns from here on; each of these turns counts once, with the sequence it belongs to.
    reads = F.sum(F.col("weight") * (F.col("total") - F.col("before")))
    once = F.sum(F.col("total") - F.greatest("before", F.coalesce("own_from", "total")))
    (prefixes.join(known, "first").groupBy(NODE)
     .agg(F.min("first").alias("conv_id"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"),
          F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), zero).alias("n_leaves"),
          (reads - once).alias("saved_tokens")).write.parquet(f"{work_dir}/nodes"))
    nodes = spark.read.parquet(f"{work_dir}/nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("depth").alias("p_depth"), F.col("a").alias("p_a"), F.col("b").alias("p_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    above = ((F.col("depth") - 1 == F.col("p_depth")) & (F.col("up_a") == F.col("p_a")) & (F.col("up_b") == F.col("p_b")))
    key = F.concat_ws("-", "depth", F.hex("a"), F.hex("b")).alias("node")
    tree = (nodes.join(children, NODE, "left").join(parents, above, "left")
            .select(key, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    "n_leaves", "saved_tokens"))
    return tree, ends.select("conv_id", key)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows sorted by node and id."""
    node, digest = None, None
    for rows in batches:
        done = []
        for key, conv in zip(rows.column("node").to_pylist(), rows.column("conv_id").to_pylist()):
            if key == node:
                digest.update(b",%d" % conv)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node`` and ``sha256`` of the ascending, comma-joined ids of the conversations that end there.

    A digest has to read its ids in order, so the ids of one node pass through
    one task; it holds none of them.
    """
    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest_runs, "node string, sha256 string"))
