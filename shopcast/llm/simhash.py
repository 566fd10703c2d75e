"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where more than half of a text's word-shingle
hashes have it.  Two fingerprints link when they differ in at most
``max_bits`` bits.  To find the links, the 64 bits are cut into segments.  If
two fingerprints differ in few bits overall, they differ in very few bits
of at least one segment, so each fingerprint looks up the small Hamming ball
around its value of that segment in a table of all fingerprints, and every
candidate's complete distance is checked.

Equal fingerprints are one entry of the tables, however many documents share
them.  A bucket of the tables never emits all its pairs: it emits a spanning
forest of its links, which is all that grouping needs.  A bucket too large
for one task is dealt out in blocks, each pair of blocks being a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.arrays import utf8_view
from shopcast.llm.components import connected_components
from shopcast.llm.words import SPACED, blocks, split_words

ship_by_value(__name__)

SEED = 42
SEGMENTS = (22, 22, 20)   # bits per segment; fewer, wider segments suit larger corpora
BUCKET_ROWS = 200_000     # rows of one bucket that a task holds at once
LANE_ROWS = 65_535        # hashes that 16-bit counters can sum


def _bit_majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive runs of ``sizes`` hashes, the bits set in over half of each run."""
    pieces = -(-sizes // LANE_ROWS)
    run = np.repeat(np.arange(len(sizes)), pieces)
    first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    nth = np.arange(len(run)) - np.concatenate([[0], np.cumsum(pieces)])[:-1][run]
    cuts = first[run] + nth * LANE_ROWS
    lanes = np.uint64(0x0001000100010001)
    found = np.zeros(len(sizes), np.uint64)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, cuts)
        for lane in range(4):
            part = ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64)
            count = np.bincount(run, part, len(sizes)).astype(np.int64)
            found |= (2 * count > sizes).astype(np.uint64) << np.uint64(16 * lane + shift)
    return found


def _fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    out = np.zeros(len(bounds) - 1, np.uint64)
    for lo, hi in blocks(bounds):
        words = split_words(data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo], SPACED)
        count = np.bincount(words.owner, minlength=hi - lo)
        if not len(words.owner):
            continue
        begin = np.concatenate([[0], np.cumsum(count)])[:-1]
        sizes = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
        text = np.repeat(np.arange(hi - lo), sizes)
        word = begin[text] + np.arange(len(text)) - np.concatenate([[0], np.cumsum(sizes)])[:-1][text]
        last = np.minimum(word + shingle, begin[text] + count[text]) - 1
        joined, digest = words.joined.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                              zip(words.start[word].tolist(), words.end[last].tolist())), np.uint64, len(word))
        filled = np.flatnonzero(sizes)
        out[lo + filled] = _bit_majority(hashes, sizes[filled])
    return out


def simhash(text: Column, shingle: int = 4) -> Column:
    """64-bit fingerprint (as a signed bigint) of the text's ``shingle``-word sequences.

    Words are runs without white space, A-Z lower-cased.  A text of fewer
    words is one sequence; a null text or one without words has fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_fingerprints(*utf8_view(texts), shingle).view(np.int64))
    return fingerprint(text)


def _radii(segments: int, max_bits: int) -> list[int]:
    """Radius per segment such that no pair within ``max_bits`` escapes every segment (-1: not needed)."""
    whole, extra = divmod(max_bits, segments)
    return [whole if i <= extra else whole - 1 for i in range(segments)]


def _bucket_rows(prints: DataFrame, max_bits: int, widths: tuple[int, ...]) -> DataFrame:
    """One row per table entry and per probe: ``key``, ``fp``, ``rep``, ``entry``.

    Of two different segment values only the smaller one probes, which halves
    the probes and still finds every pair.
    """
    parts, shift = [], 0
    for i, (width, radius) in enumerate(zip(widths, _radii(len(widths), max_bits))):
        if radius >= 0:
            value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
            base = i << 48
            parts.append(F.array(F.struct((value + F.lit(base)).alias("key"), F.lit(True).alias("entry"))))
            flips = [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(width), r)]
            if flips:
                probes = F.filter(F.transform(F.array(*[F.lit(f).cast("long") for f in flips]),
                                              lambda f: value.bitwiseXOR(f)), lambda z: z > value)
                parts.append(F.transform(probes, lambda z: F.struct((z + F.lit(base)).alias("key"),
                                                                    F.lit(False).alias("entry"))))
        shift += width
    return (prints.select("fp", "rep", F.explode(F.concat(*parts)).alias("at"))
            .select("at.key", "fp", "rep", "at.entry"))


def _spanning_links(fp: np.ndarray, rep: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that join exactly the fingerprints connected within one bucket."""
    left, links_a, links_b = np.arange(len(fp)), [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            near = np.bitwise_count(fp[left] ^ fp[frontier.pop()]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links_a.append(np.full(len(found), rep[root]))
                links_b.append(rep[found])
                frontier.extend(found.tolist())
    return links_a, links_b


def _link_groups(key, fp, rep, entry, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within complete buckets, given rows sorted by key."""
    fp = fp.view(np.uint64)
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(start, len(key)))
    useful = (size > 1) & (np.add.reduceat(entry.astype(np.int64), start) > 0)
    a, b = [], []
    small = np.repeat(useful & (size <= 32), size)
    k, f, r = key[small], fp[small], rep[small]
    for step in range(1, int(size[useful & (size <= 32)].max(initial=1))):
        hit = np.flatnonzero((k[step:] == k[:-step]) & (np.bitwise_count(f[step:] ^ f[:-step]) <= max_bits))
        a.append(r[hit])
        b.append(r[hit + step])
    for g in np.flatnonzero(useful & (size > 32)):
        rows = slice(start[g], start[g] + size[g])
        more_a, more_b = _spanning_links(fp[rows], rep[rows], max_bits)
        a += more_a
        b += more_b
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


LINKS = "a bigint, b bigint, key bigint"


def _link_buckets(max_bits: int, bucket_rows: int):
    """Function over batches sorted by key: links (``a``, ``b``), or rows of too large buckets with their key."""
    def batch(a, b, key=None):
        key = pa.nulls(len(a), pa.int64()) if key is None else pa.array(key)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), key], ["a", "b", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None
        for rows in batches:
            if not rows.num_rows:
                continue
            now = [rows.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if large is not None:
                same = now[0] == large
                if same.any():
                    yield batch(now[1][same], now[2][same], now[0][same])
                    now = [x[~same] for x in now]
                if not len(now[0]):
                    continue
                large = None
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now)]
            last = int(np.searchsorted(now[0], now[0][-1]))
            done, held = [x[:last] for x in now], [x[last:] for x in now]
            if last:
                yield batch(*_link_groups(*done, max_bits))
            if len(held[0]) > bucket_rows:
                large = held[0][-1]
                yield batch(held[1], held[2], held[0])
                held = None
        if held is not None:
            yield batch(*_link_groups(*held, max_bits))
    return run


def _buckets_in_blocks(rest: DataFrame, bucket_rows: int) -> DataFrame:
    """Rows of large buckets (``key``, ``fp``, ``rep``) dealt to one bucket per pair of blocks."""
    size = rest.groupBy("key").agg(F.ceil(F.count("*") * 4 / bucket_rows).alias("n"))
    own = F.pmod(F.xxhash64("fp"), F.col("n"))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1),
                       lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return (rest.join(size, "key").select("fp", "rep", F.explode(pair).alias("key"))
            .select("key", "fp", "rep", F.lit(True).alias("entry")))


def near_duplicate_groups(prints: DataFrame, work_dir: str, max_bits: int = 4,
                          widths: tuple[int, ...] = SEGMENTS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``prints`` (``doc_id``, ``fp``) with ``component_id``: the smallest ``doc_id`` reachable over links.

    ``widths`` are the bits per segment and must add up to 64.  Intermediate
    tables go to ``work_dir``, a folder all executors share.
    """
    spark = prints.sparkSession
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    distinct.write.mode("overwrite").parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")

    def link(rows: DataFrame, name: str, limit: int) -> DataFrame:
        path = f"{work_dir}/{name}"
        (rows.repartition("key").sortWithinPartitions("key")
         .mapInArrow(_link_buckets(max_bits, limit), LINKS).write.mode("overwrite").parquet(path))
        return spark.read.parquet(path)

    found = link(_bucket_rows(distinct, max_bits, widths), "found", bucket_rows)
    rest = found.where("key is not null").select("key", F.col("a").alias("fp"), F.col("b").alias("rep"))
    links = found.where("key is null").select("a", "b")
    if not rest.isEmpty():
        links = links.union(link(_buckets_in_blocks(rest, bucket_rows), "blocks", 1 << 62).select("a", "b"))
    groups = connected_components(links, f"{work_dir}/components")
    labelled = (distinct.join(groups, distinct.rep == groups.node, "left")
                .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(labelled, "fp")


def group_near_duplicates(docs: DataFrame, work_dir: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` of the document's group, its own
    if no other document is near.  Other columns of ``docs`` are ignored.
    """
    path = f"{work_dir}/prints"
    docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")).write.mode("overwrite").parquet(path)
    return near_duplicate_groups(docs.sparkSession.read.parquet(path), work_dir, max_bits)


def drop_near_duplicates(docs: DataFrame, work_dir: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each near-duplicate group."""
    groups = group_near_duplicates(docs, work_dir, shingle, max_bits)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
