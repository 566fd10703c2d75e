"""Nearest neighbours by inner product: a neighbour graph built by descent, searched greedily.

First lists of neighbours come from comparing vectors that fall on the same
sides of random planes.  They then improve by the rule that neighbours of
neighbours are likely neighbours: every vector's surroundings are joined with
the vectors in them, compared with each other, and what beats a list's last
entry joins that list.  A search starts at the query's own place in the graph
and follows the neighbours of the nearest vectors found until these bring
nothing nearer.

Vectors are dealt to homes of bounded size, mostly near ones together.  A home
fetches each vector that its members need once.  Equal vectors are one node of
the graph, and results name as many of its rows as can matter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.vector_rows import matrix, packed, unpacked, usable

ship_by_value(__name__)

HOME_ROWS = 16_384     # vectors of a home, about
NEIGHBOURS = 32        # entries of a list
TREES = 2              # sets of random planes
PLANES = 40            # of a set; twice as many homes need one plane more
SAMPLE = 2_000         # vectors that place the planes
ROUNDS = 3             # of descent at most
SETTLED = 0.05         # of all entries: fewer new ones end the descent
WIDTH = 48             # nearest vectors that a search keeps
STEP = 16              # of them whose neighbours it fetches at once
LINKS = "a long, b long, score float"


def _best(links: DataFrame, n: int) -> DataFrame:
    """The ``n`` links of highest score of every ``a``, each once."""
    order = Window.partitionBy("a").orderBy(F.col("score").desc(), "b")
    return (links.repartition("a").groupBy("a", "b").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place"))


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` highest scores in every row, in no order."""
    return np.argpartition(-scores, n - 1, axis=1)[:, :n] if n < scores.shape[1] else np.tile(np.arange(scores.shape[1]), (len(scores), 1))


def _links(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64), "score": score.astype(np.float32)})


def _compare_group(rows: pa.Table) -> pa.Table:
    """Links from every vector of a group to its nearest ones there."""
    node = rows["node"].to_numpy()
    vectors = unpacked(rows["short"].combine_chunks(), np.float16).astype(np.float32)
    n, found = min(NEIGHBOURS, len(node) - 1), []
    for at in range(0, len(node) if n else 0, 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        top = _top(scores, n)
        found.append((np.repeat(node[at:at + 1024], n), node[top].ravel(), np.take_along_axis(scores, top, 1).ravel()))
    return _links(*map(np.concatenate, zip(*found))) if found else _links(*np.zeros((3, 0)))


def _compare_surroundings(centres: pa.Table, fetched: pa.Table) -> pa.Table:
    """New links between vectors around the same centre that beat the last entry of their lists."""
    if not len(centres) or not len(fetched):
        return _links(*np.zeros((3, 0)))
    fetched = fetched.sort_by("node")
    node, last = fetched["node"].to_numpy(), fetched["last"].to_numpy()
    vectors = unpacked(fetched["short"].combine_chunks(), np.float16).astype(np.float32)
    known = fetched["known"].combine_chunks()
    owner = np.repeat(np.arange(len(node)), known.value_lengths().to_numpy())
    known = np.unique(owner << 16 | known.flatten().to_numpy().astype(np.int64))
    members = centres["around"].combine_chunks()
    size = members.value_lengths().to_numpy()
    place = np.searchsorted(node, members.flatten().to_numpy())
    inside = np.arange(size.max()) < size[:, None]
    around = np.zeros(inside.shape, np.int64)
    around[inside] = place
    a, b, score = [], [], []
    for at in range(0, len(around), 256):
        own, there = around[at:at + 256], inside[at:at + 256]
        scores = vectors[own] @ vectors[own].transpose(0, 2, 1)
        better = (scores > last[own][:, :, None]) & there[:, :, None] & there[:, None, :] & (own[:, :, None] != own[:, None, :])
        centre, i, j = np.nonzero(better)
        a.append(own[centre, i])
        b.append(own[centre, j])
        score.append(scores[centre, i, j])
    a, b, score = map(np.concatenate, (a, b, score))
    _, once = np.unique(a * len(node) + b, return_index=True)
    once = once[~np.isin(a[once] << 16 | node[b[once]] & 0xFFFF, known)]
    a, b, score = a[once], b[once], score[once]
    order = np.lexsort((-score, a))
    a, b, score = a[order], b[order], score[order]
    kept = np.arange(len(a)) - np.searchsorted(a, a) < NEIGHBOURS   # a list has no room for more
    return _links(node[a[kept]], node[b[kept]], score[kept])


def _fixed(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


STATE = "home long, node long, short binary, near array<long>, score array<float>, followed array<boolean>, follow array<long>"


def _advance(states: pa.Table, fetched: pa.Table) -> pa.Table:
    """Searches of a home, each with the nearest vectors of those it had and those just fetched."""
    column = lambda name: states[name].combine_chunks()
    if not len(states):
        return states
    own = column("node").to_numpy()
    vectors = unpacked(column("short"), np.float16).astype(np.float32)
    near, score, followed = (matrix(column(c), WIDTH).copy() for c in ("near", "score", "followed"))
    if len(fetched):
        node = fetched["node"].to_numpy()
        other = unpacked(fetched["short"].combine_chunks(), np.float16).astype(np.float32)
        for at in range(0, len(node), 16_384):
            ids = node[at:at + 16_384]
            order = np.argsort(ids)
            ids, scores = ids[order], vectors @ other[at:at + 16_384][order].T
            for met in (own[:, None], near):   # neither itself nor what it has
                place = np.minimum(np.searchsorted(ids, met), len(ids) - 1)
                row, col = np.nonzero(ids[place] == met)
                scores[row, place[row, col]] = -np.inf
            scores = np.concatenate([score, scores], axis=1)
            top = _top(scores, WIDTH)
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)
            old, new = top < WIDTH, np.maximum(top - WIDTH, 0)
            near = np.where(old, np.take_along_axis(near, np.minimum(top, WIDTH - 1), 1), ids[new])
            followed = np.where(old, np.take_along_axis(followed, np.minimum(top, WIDTH - 1), 1), False)
            score = np.take_along_axis(scores, top, 1)
            near[np.isneginf(score)], followed[np.isneginf(score)] = -1, True
    next_ = ~followed & (np.cumsum(~followed, axis=1) <= STEP)
    follow = pa.ListArray.from_arrays(np.append(0, np.cumsum(next_.sum(1))).astype(np.int32), pa.array(near[next_]))
    return pa.table({"home": column("home"), "node": column("node"), "short": column("short"), "near": _fixed(near),
                     "score": _fixed(score.astype(np.float32)), "followed": _fixed(followed | next_), "follow": follow})


class NeighbourGraph:
    """Graph over ``vectors`` (``vec_id`` and the column ``vector``), its tables in ``work_dir``.

    Vectors that are null or zero or hold null or non-finite components take no part, nor do
    those of another length than the one of smallest id.  Repeated rows count
    once; of different vectors with one id the smallest counts.  ``copies`` is
    how many rows of equal vectors can appear in a result.
    """

    def __init__(self, vectors: DataFrame, work_dir: str, vector: str = "embedding", copies: int = 21):
        self.spark, self.work_dir = vectors.sparkSession, work_dir
        some = vectors.select("vec_id", F.col(f"`{vector}`").alias("vector")).where(
            usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
        first = some.orderBy("vec_id", "vector").limit(1).collect()
        self.length = len(first[0]["vector"]) if first else 0
        self.rows = self._stored("rows", some.where(F.size("vector") == self.length)
                                 .groupBy("vec_id").agg(F.min("vector").alias("vector")))
        same = Window.partitionBy("vector").orderBy("vec_id")
        self.copies = self._stored("copies", self.rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= copies)
                                   .withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))))
        self.nodes = self._stored("nodes", self._placed(self.copies.where("vec_id = node").select("node", "vector")))
        self.size = self.nodes.count()
        self._build()

    def _stored(self, name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{self.work_dir}/{name}")
        return self.spark.read.parquet(f"{self.work_dir}/{name}")

    def _placed(self, nodes: DataFrame) -> DataFrame:
        """Short form of every vector, and its side of the planes of each tree as bits."""
        sample = [r["vector"] for r in nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).collect()]
        largest = nodes.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 1.0
        planes = np.random.default_rng(0).normal(size=(self.length, TREES * PLANES))
        middle = np.median(np.array(sample, np.float64).reshape(-1, self.length) / largest @ planes, axis=0) if sample else 0
        bits = 1 << np.arange(PLANES, dtype=np.int64)[::-1]

        def place(batches):
            for rows in batches:
                scaled = matrix(rows.column("vector"), len(planes)).astype(np.float64) / largest
                sides = (scaled @ planes > middle).reshape(len(scaled), TREES, PLANES) @ bits
                yield pa.RecordBatch.from_arrays([rows.column("node"), packed(scaled.astype(np.float16)), _fixed(sides)],
                                                 ["node", "short", "sides"])
        return nodes.mapInArrow(place, "node long, short binary, sides array<long>")

    def _build(self) -> None:
        """Lists of neighbours: from groups that share sides of the planes, then by descent."""
        depth = min(PLANES, max(0, math.ceil(math.log2(max(1, self.size) / HOME_ROWS))))
        tree = F.posexplode(F.transform("sides", lambda s: F.shiftright(s, PLANES - depth))).alias("tree", "side")
        grouped = self.nodes.select("node", "short", tree)
        # Sides that too many vectors share are split evenly; home numbers count the parts of all groups.
        parts = grouped.groupBy("tree", "side").agg(F.ceil(F.count("*") / (2 * HOME_ROWS)).alias("parts"))
        grouped = grouped.join(parts, ["tree", "side"]).withColumn(
            "home", F.xxhash64("tree", "side", F.pmod(F.xxhash64("node"), F.col("parts"))))
        self.homes = self._stored("homes", grouped.where("tree = 0").select("node", "home", "short"))
        lists = self._stored("lists-0", _best(grouped.groupBy("home").applyInArrow(_compare_group, LINKS), NEIGHBOURS))
        for i in range(1, ROUNDS + 1):
            new = self._stored(f"new-{i}", self._descend(lists, self._around(lists, i - 1)))
            lists = self._stored(f"lists-{i}", _best(lists.union(new), NEIGHBOURS))
            if new.count() < SETTLED * NEIGHBOURS * self.size:
                break
        self.around = self._around(lists, i)

    def _around(self, lists: DataFrame, i: int) -> DataFrame:
        """``node`` with ``around``: its neighbours and the nearest of those whose neighbour it is."""
        both = lists.union(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"))
        return self._stored(f"around-{i}", _best(both, 2 * NEIGHBOURS).groupBy(F.col("a").alias("node"))
                            .agg(F.collect_list("b").alias("around")))

    def _descend(self, lists: DataFrame, around: DataFrame) -> DataFrame:
        """Links between neighbours of the same vector that improve a list."""
        centres = around.join(self.homes.select("node", "home"), "node")
        known = lists.groupBy(F.col("a").alias("node")).agg(
            F.when(F.count("*") == NEIGHBOURS, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("last"),
            F.collect_list(F.col("b").bitwiseAND(F.lit(0xFFFF)).cast("int")).alias("known"))
        needed = centres.select(F.col("home").alias("to"), F.explode("around").alias("node")).distinct()
        fetched = needed.join(self.nodes.select("node", "short").join(known, "node"), "node")
        return (centres.groupBy("home").cogroup(fetched.groupBy("to"))
                .applyInArrow(_compare_surroundings, LINKS))

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """The ``k`` nearest rows to each of ``queries`` (``vec_id``), the row itself excluded.

        Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
        product of the original vectors in double precision; equally near rows
        come by ``vec_id``.  Queries that are no rows of the graph have no result.
        """
        if k > min(WIDTH, NEIGHBOURS):
            raise ValueError(f"a search finds {min(WIDTH, NEIGHBOURS)} neighbours at most")
        asked = self.rows.join(queries.select("vec_id").distinct(), "vec_id")
        asked = self._stored("asked", asked.join(self.copies.where("vec_id = node").select("node", "vector"), "vector")
                             .select(F.col("vec_id").alias("query_id"), "node", "vector"))
        full = lambda value, type_: F.array_repeat(F.lit(value).cast(type_), WIDTH)
        states = asked.select("node").distinct().join(self.homes, "node").select(
            "home", "node", "short", full(-1, "long").alias("near"), full(float("-inf"), "float").alias("score"),
            full(True, "boolean").alias("followed"), F.array("node").alias("follow"))
        states, hop, done, seen = self._stored("search-0", states), 0, [], []
        while not states.isEmpty():
            hop += 1
            follow = states.select("home", F.explode("follow").alias("node")).distinct()
            needed = follow.join(self.around, "node").select(F.col("home").alias("to"), F.explode("around").alias("node")).distinct()
            if seen:   # a home has compared these with all its searches
                needed = needed.join(self.spark.read.parquet(*seen), ["to", "node"], "left_anti")
            needed = self._stored(f"needed-{hop}", needed)
            seen.append(f"{self.work_dir}/needed-{hop}")
            fetched = needed.join(self.nodes.select("node", "short"), "node")
            states = self._stored(f"search-{hop}", states.groupBy("home").cogroup(fetched.groupBy("to")).applyInArrow(_advance, STATE))
            done.append(f"{self.work_dir}/search-{hop}")
            states = states.where(F.size("follow") > 0)
        ends = self.spark.createDataFrame([], STATE) if not done else self.spark.read.parquet(*done).where(F.size("follow") == 0)
        return self._ranked(asked, ends, k)

    def _ranked(self, asked: DataFrame, ends: DataFrame, k: int) -> DataFrame:
        found = ends.select("node", F.explode(F.concat("near", F.array("node"))).alias("other")).where("other >= 0 or other = node")
        vectors = self.copies.where("vec_id = node").select(F.col("node").alias("other"), F.col("vector").alias("other_vector"))
        product = F.aggregate(F.zip_with("vector", "other_vector", lambda x, y: x.cast("double") * y.cast("double")),
                              F.lit(0.0), lambda total, x: total + x)
        scored = (asked.dropDuplicates(["node"]).select("node", "vector").join(found, "node").join(vectors, "other")
                  .select("node", "other", product.alias("score")))
        rows = (asked.select("query_id", "node").join(scored, "node")
                .join(self.copies.select(F.col("node").alias("other"), "vec_id"), "other").where("vec_id <> query_id"))
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
