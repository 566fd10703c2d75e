"""Mix sources to target weights by fair scheduling, however many there are and however unequal.

Time is a row of slots, one block of documents each.  A source of weight share
``w`` should have had ``w * t`` blocks by slot ``t``.  Its block ``j`` is therefore
released at slot ``floor(j / w)`` and due by slot ``ceil((j + 1) / w)``, and each
slot goes to the released block that is due first.  Weights are exact whole
numbers throughout, so every source stays less than one block off its share at
any point, and a long tail of small sources takes no more than its weight.

The schedule has a bounded number of blocks: a larger corpus gets larger ones.
Documents are numbered within their source from per-bucket counts: no source,
however large, passes through one task.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_DOCS = 16
MOST_BLOCKS = 2 ** 18   # about, in a whole schedule
TEMPERATURE = 0.7       # default weight of a source: its number of documents to this power
BUCKET_DOCS = 20_000    # documents of one source that are numbered together


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    if any(w < 0 for w in exact):
        raise ValueError("weights must not be negative")
    scale = lcm(*[w.denominator for w in exact])
    return [int(w * scale) for w in exact]


def fair_schedule(weights: list[int], blocks: list[int]) -> list[list[int]]:
    """Slots of every source's blocks, in order; all slots from 0 are filled.

    When sources have run out and no other block is released yet, the next one
    to be released goes ahead, so the rest keep their proportions.  A source of
    weight 0 comes after all others.
    """
    total, slots = sum(weights), [[] for _ in weights]
    waiting = [(0, i) for i, (w, n) in enumerate(zip(weights, blocks)) if w and n]   # release of the next block, source
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []   # when the next block is due, source
    now = taken = 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * total // weights[i]), i))
        _, i = heapq.heappop(ready)
        slots[i].append(taken)
        now, taken = now + 1, taken + 1
        if len(slots[i]) < blocks[i]:
            heapq.heappush(waiting, (len(slots[i]) * total // weights[i], i))
    for i, (w, n) in enumerate(zip(weights, blocks)):
        if not w:
            slots[i] = list(range(taken, taken + n))
            taken += n
    return slots


def _numbered(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with ``_rank``: its 0-based place among its source's documents, in an order set by a hash."""
    docs = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    sizes = docs.groupBy("_mix", "_bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_mix").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_mix", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_mix", "_bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    return (docs.withColumn("_row", F.row_number().over(within)).join(starts, ["_mix", "_bucket"])
            .withColumn("_rank", F.col("_start") + F.col("_row") - 1).drop("_bucket", "_start", "_row"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` (``doc_id``, ``source``) with their place in the mix; every row stays.

    Adds ``slot`` (the block's turn), ``position`` (order of the whole mix;
    sort by it to read the documents mixed) and ``balanced``: true up to the
    slot where the first source lacks a full block.  Up to there every source
    stays less than one block off its weight; later slots hold what is left,
    in the same proportions.  A block has ``block_docs`` documents, and more in
    a corpus that would have over ``MOST_BLOCKS`` blocks.

    ``weights`` maps sources to relative weights; a source without one, or
    every source when ``weights`` is None, weighs its number of documents to
    the power of ``TEMPERATURE``, relative to the rest.  Weight 0 puts a source
    after all others.  A null source counts as the source "".  Names and
    weights of the sources have to fit the driver.
    """
    results = ("slot", "position", "balanced")
    kept = [c for c in docs.columns if c not in results]
    # The caller's columns travel under names that clash with none used here.
    docs = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_mix"),
                       *[F.col(f"`{c}`").alias(f"_row_{i}") for i, c in enumerate(kept)])
    restored = [F.col(f"_row_{i}").alias(c) for i, c in enumerate(kept)]
    sizes = docs.groupBy("_mix").agg(F.count("*").alias("n"))
    weight = F.pow("n", F.lit(TEMPERATURE))
    for name, value in (weights or {}).items():
        weight = F.when(F.col("_mix") == name, F.lit(float(value))).otherwise(weight)
    sources = sizes.select("_mix", "n", weight.alias("w")).orderBy("_mix").collect()
    if not sources:
        return docs.select(*restored, F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("position"),
                           F.lit(False).alias("balanced"))
    block_docs = max(block_docs, -(-sum(r["n"] for r in sources) // MOST_BLOCKS))
    shares = whole_weights([r["w"] for r in sources])
    schedule = docs.sparkSession.createDataFrame(
        list(zip([r["_mix"] for r in sources], fair_schedule(shares, [-(-r["n"] // block_docs) for r in sources]))),
        "_mix string, _slots array<int>")
    # Where a source's first block that is not full would be released.
    short = min((r["n"] // block_docs * sum(shares) // w for r, w in zip(sources, shares) if w), default=0)
    rows = _numbered(docs, -(-max(r["n"] for r in sources) // BUCKET_DOCS))
    # About MOST_BLOCKS slots and the names of the sources: a bounded table.
    return (rows.join(F.broadcast(schedule), "_mix")
            .withColumn("slot", F.element_at("_slots", (F.floor(F.col("_rank") / block_docs) + 1).cast("int")).cast("long"))
            .withColumn("position", F.col("slot") * block_docs + F.col("_rank") % block_docs)
            .withColumn("balanced", F.col("slot") < F.lit(min(short, 2 ** 62)))
            .select(*restored, *results))
