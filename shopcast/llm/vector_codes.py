"""Compress vectors to a few bytes: each part of a vector becomes the index of its nearest codebook entry.

Components are whole numbers, so codebooks and codes come out the same on any
cluster.  To learn the codebooks, the parts of all vectors are sorted along a
Hilbert curve and stored in flat blocks with the box around each block and its
sums.  In every round the distances between a block's box and the entries leave
a shortlist of entries that can be nearest to any member.  A shortlist of one
takes the whole block by its sums; otherwise small integer kernels measure the
members against the shortlist alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.vector_rows import matrix, packed, unpacked, usable

ship_by_value(__name__)

SCALE = 1024           # a component x becomes floor(SCALE * x)
LARGEST = 2 ** 27      # of a scaled component, so that squared distances fit 64 bits
BLOCK_ROWS = 64
KEY_BITS = 63


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Scaled components, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"vector components have to lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of points given by whole coordinates of ``bits`` bits, one row each."""
    axes = list(cells.T.astype(np.int64))
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(1, bits):
        turned ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> bit & 1)
    return keys


class Curve:
    """Hilbert order of vector parts, on a grid that follows the spread of some of them.

    The grid shapes blocks only; it never changes a result.
    """

    def __init__(self, sample: np.ndarray):
        self.axes = min(sample.shape[1], KEY_BITS)
        self.bits = max(1, min(4, KEY_BITS // max(1, self.axes)))
        steps = np.arange(1, 1 << self.bits) / (1 << self.bits)
        self.borders = np.quantile(sample[:, :self.axes], steps, axis=0)

    def keys(self, points: np.ndarray) -> np.ndarray:
        cells = np.zeros((len(points), self.axes), np.int64)
        for border in self.borders:
            cells += points[:, :self.axes] > border
        return hilbert_keys(cells, self.bits)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points (rows) to entries (columns)."""
    reach = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    if 4 * reach * reach * points.shape[1] < 2 ** 53:   # floating-point products are exact up to here, and faster
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    squares = (points * points).sum(1)[:, None] + (entries * entries).sum(1)
    return (squares - 2 * (points @ entries.T)).astype(np.int64)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box (rows ``low`` to ``high``), which entries can be nearest to a point inside."""
    below, above = low[:, None, :] - entries, entries - high[:, None, :]
    least = np.maximum(np.maximum(below, above), 0)
    most = np.maximum(np.abs(below), np.abs(above))
    # The corner farthest from an entry bounds how far that entry is from any member.
    return (least * least).sum(2) <= (most * most).sum(2).min(1)[:, None]


def _cut(points: np.ndarray) -> Iterator[slice]:
    for at in range(0, len(points), BLOCK_ROWS):
        yield slice(at, min(at + BLOCK_ROWS, len(points)))


def nearest_entries(points: np.ndarray, entries: np.ndarray, curve: Curve) -> tuple[np.ndarray, np.ndarray]:
    """Index of every point's nearest entry (the first of equally near ones) and the squared distance."""
    order = np.argsort(curve.keys(points), kind="stable")
    ranked = points[order]
    blocks = list(_cut(ranked))
    open_ = shortlists(np.array([ranked[b].min(0) for b in blocks]), np.array([ranked[b].max(0) for b in blocks]), entries)
    index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for block, listed in zip(blocks, open_):
        listed = np.flatnonzero(listed)
        measured = squared_distances(ranked[block], entries[listed])
        best = measured.argmin(1)
        index[order[block]] = listed[best]
        distance[order[block]] = measured[np.arange(len(best)), best]
    return index, distance


def _split_parts(parts: int, width: int, curves: list[Curve]):
    """Function over batches of vectors: one row per part with its place on the curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            numbers = whole_numbers(matrix(rows.column("vector"), parts * width))
            for part, curve in enumerate(curves):
                points = numbers[:, part * width:(part + 1) * width]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(points), part, np.int32)), pa.array(curve.keys(points)), rows.column("vec_id"),
                     packed(points.astype(np.int32))], ["part", "place", "vec_id", "point"])
    return run


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flat blocks of neighbours on the curve, from rows sorted by part and place."""
    for rows in batches:
        part, points = rows.column("part").to_numpy(), unpacked(rows.column("point"), np.int32)
        of, flat, low, high, sums = [], [], [], [], []
        for at in np.unique(part):
            own = points[part == at]
            for block in _cut(own):
                of.append(at)
                flat.append(own[block].tobytes())
                low.append(own[block].min(0))
                high.append(own[block].max(0))
                sums.append(own[block].sum(0, dtype=np.int64))
        if of:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(of, np.int32)), pa.array(flat, pa.binary()), packed(np.array(low)),
                 packed(np.array(high)), packed(np.array(sums))], ["part", "points", "low", "high", "sums"])


def _sum_by_entry(books: np.ndarray):
    """Function over batches of blocks: number and sums of the points nearest to each entry, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for rows in batches:
            part = rows.column("part").to_numpy()
            low, high = unpacked(rows.column("low"), np.int32), unpacked(rows.column("high"), np.int32)
            sums, flat = unpacked(rows.column("sums"), np.int64), rows.column("points")
            for at in np.unique(part):
                for start in range(0, len(part), 256):
                    some = start + np.flatnonzero(part[start:start + 256] == at)
                    if not len(some):
                        continue
                    for i, listed in zip(some, shortlists(low[some].astype(np.int64), high[some].astype(np.int64), books[at])):
                        listed = np.flatnonzero(listed)
                        points = np.frombuffer(flat[int(i)].as_buffer(), np.int32).reshape(-1, width)
                        if len(listed) == 1:
                            count[at, listed[0]] += len(points)
                            total[at, listed[0]] += sums[i]
                            continue
                        best = listed[squared_distances(points.astype(np.int64), books[at][listed]).argmin(1)]
                        count[at] += np.bincount(best, minlength=entries)
                        np.add.at(total[at], best, points)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])
    return run


def fit_codebooks(vectors: DataFrame, work_dir: str, vector: str = "embedding", parts: int = 4, entries: int = 256,
                  rounds: int = 4) -> np.ndarray:
    """Learn the codebooks of all ``vectors`` (``vec_id`` and the column ``vector``): parts x entries x width.

    Each codebook starts as that part of the vectors with the smallest ids.
    A round assigns every part to its nearest entry and moves each entry to the
    mean of its parts, rounded down; entries without parts stay.  Only the
    codebooks and their sums pass through the driver, whatever the number of
    vectors.  Vectors that are null or hold null or non-finite components are
    left out, as are those of another length than the first one.  Without
    vectors the codebooks are empty.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", F.col(f"`{vector}`").alias("vector")).where(usable(F.col("vector")))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    start = whole_numbers(np.array([r["vector"] for r in first if len(r["vector"]) == length]))
    books = np.ascontiguousarray(start.reshape(len(start), parts, width).transpose(1, 0, 2))
    split = _split_parts(parts, width, [Curve(book) for book in books])
    # The id is part of the order, so that many equal vectors still spread over tasks.
    (kept.where(F.size("vector") == length)
     .mapInArrow(split, "part int, place long, vec_id long, point binary")
     .repartitionByRange("part", "place", "vec_id").sortWithinPartitions("part", "place")
     .mapInArrow(_pack_blocks, "part int, points binary, low binary, high binary, sums binary")
     .write.parquet(f"{work_dir}/blocks"))
    blocks = spark.read.parquet(f"{work_dir}/blocks")
    for _ in range(rounds):
        moved = (blocks.mapInArrow(_sum_by_entry(books), "part int, entry int, n long, sums array<long>")
                 .groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
        books = books.copy()
        for r in moved.collect():   # one row per entry
            books[r["part"], r["entry"]] = np.array(r["sums"], np.int64) // r["n"]
    return books


def encode(vector: Column, books: np.ndarray) -> Column:
    """Struct of ``code`` (binary: one index byte per part) and ``error`` (squared distance to the coded vector).

    Null for a vector that the codebooks cannot code: see ``fit_codebooks``.
    """
    parts, entries, width = books.shape
    if not entries:
        return F.lit(None).cast("struct<code:binary,error:long>")
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook can have 256 entries at most")
    curves = [Curve(book) for book in books]

    @F.arrow_udf("struct<code:binary,error:long>")
    def coded(vectors: pa.Array) -> pa.Array:
        there = vectors.is_valid().to_numpy(zero_copy_only=False)
        numbers = whole_numbers(matrix(vectors.drop_null(), parts * width))
        code, error = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
        for part, (book, curve) in enumerate(zip(books, curves)):
            if len(numbers):
                index, distance = nearest_entries(numbers[:, part * width:(part + 1) * width], book, curve)
                code[there, part] = index
                error[there] += distance
        return pa.StructArray.from_arrays([packed(code), pa.array(error)], ["code", "error"], mask=pa.array(~there))

    fits = usable(vector) & (F.size(vector) == parts * width)
    return coded(F.when(fits, vector))
