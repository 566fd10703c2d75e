"""Benchmark decontamination: find test passages in training documents.

Every run of ``window`` consecutive words of a benchmark item is hashed into a
set that all tasks get as a broadcast.  The words of each document are scanned
once with a rolling combination of word hashes; a window whose hash is in the
set is compared word by word before it counts.  No document moves.

The broadcast is bounded: a benchmark larger than ``block_chars`` is split into
blocks of items, each scanned with its own broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.arrays import utf8_view
from shopcast.llm.words import ALPHANUMERIC, Words, blocks, split_words

ship_by_value(__name__)

WINDOW = 10
BLOCK_CHARS = 16_000_000   # benchmark text per broadcast

SCAN = "struct<n_words:bigint,hits:array<struct<first:bigint,stop:bigint>>,items:array<bigint>>"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of every word, from its bytes and their places in the word."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    size = int((words.end - words.start).max())
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(size + 1, np.uint64(0x100000001B3)))
        place = np.arange(len(words.joined)) - np.repeat(words.start - 1, words.end - words.start + 1)
        sums = np.add.reduceat(words.joined.astype(np.uint64) * powers[place], words.start - 1)
        sums ^= sums >> np.uint64(29)
        return sums * np.uint64(0xBF58476D1CE4E5B9)


def _window_hashes(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hash of every run of so many words (runs may cross texts)."""
    total = np.zeros(len(hashes), np.uint64)
    with np.errstate(over="ignore"):
        factor = np.uint64(1)
        for n in range(1, max(lengths, default=0) + 1):
            if n > len(hashes):
                return
            total = total[:len(hashes) - n + 1] + hashes[n - 1:] * factor
            factor = factor * _STEP
            if n in lengths:
                yield n, total ^ (total >> np.uint64(31))


def _index(texts: list[str], window: int) -> dict:
    """Searchable windows of benchmark items: hashes in order, and where each window stands."""
    data = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in data])]).astype(np.int64)
    words = split_words(np.frombuffer(b"".join(data), np.uint8), bounds, ALPHANUMERIC)
    count = np.bincount(words.owner, minlength=len(texts))
    wanted = np.minimum(count, window)[words.owner]
    lengths = sorted(set(wanted.tolist()))
    rows = []
    for n, hashes in _window_hashes(_word_hashes(words), lengths):
        at = np.flatnonzero((wanted[:len(hashes)] == n) & (words.owner[:len(hashes)] == words.owner[n - 1:]))
        rows.append((hashes[at], words.start[at], words.end[at + n - 1], words.owner[at], np.full(len(at), n)))
    columns = [np.concatenate(x) for x in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 5
    order = np.argsort(columns[0], kind="stable")
    names = ("hash", "start", "end", "item", "length")
    return {"lengths": lengths, "joined": words.joined.tobytes()} | {k: v[order] for k, v in zip(names, columns)}


def _scan(words: Words, n_texts: int, index: dict, marks: np.ndarray) -> list[set]:
    """Mark the words inside benchmark windows; per text, the places of the items found."""
    found: list[set] = [set() for _ in range(n_texts)]
    if not len(words.start) or not len(index["hash"]):
        return found
    known = index["hash"]
    bits = max(16, int(len(known) * 16).bit_length())
    sieve = np.zeros(1 << bits, bool)
    sieve[(known >> np.uint64(64 - bits)).astype(np.int64)] = True
    joined = None
    for n, hashes in _window_hashes(_word_hashes(words), index["lengths"]):
        maybe = np.flatnonzero(sieve[(hashes >> np.uint64(64 - bits)).astype(np.int64)])
        maybe = maybe[words.owner[maybe] == words.owner[maybe + n - 1]]
        first = np.searchsorted(known, hashes[maybe], side="left")
        last = np.searchsorted(known, hashes[maybe], side="right")
        for at, lo, hi in zip(maybe[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
            joined = words.joined.tobytes() if joined is None else joined
            text = joined[words.start[at]:words.end[at + n - 1]]
            for i in range(lo, hi):
                if index["length"][i] == n and index["joined"][index["start"][i]:index["end"][i]] == text:
                    marks[at:at + n] = True
                    found[words.owner[at]].add(int(index["item"][i]))
    return found


def _runs(marks: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last word of each marked run within one text."""
    same = np.concatenate([[False], owner[1:] == owner[:-1]])
    before = np.concatenate([[False], marks[:-1]]) & same
    after = np.concatenate([marks[1:], [False]]) & np.concatenate([same[1:], [False]])
    return np.flatnonzero(marks & ~before), np.flatnonzero(marks & ~after) + 1


def _scanner(shared, window: int):
    """Arrow function that adds one broadcast block's hits to those of earlier blocks."""
    ready: dict = {}
    span = pa.struct([("first", pa.int64()), ("stop", pa.int64())])

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        if not ready:
            ids, texts = shared.value
            ready["ids"], ready["index"] = ids, _index(texts, window)
        for texts, earlier in batches:
            data, bounds = utf8_view(texts)
            before = earlier.to_pylist() if earlier.null_count < len(earlier) else None
            out = []
            for lo, hi in blocks(bounds):
                words = split_words(data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo], ALPHANUMERIC)
                count = np.bincount(words.owner, minlength=hi - lo)
                begin = np.concatenate([[0], np.cumsum(count)])
                marks = np.zeros(len(words.owner), bool)
                if before:
                    for i in range(hi - lo):
                        for hit in before[lo + i]["hits"]:
                            marks[begin[i] + hit["first"]:begin[i] + hit["stop"]] = True
                found = _scan(words, hi - lo, ready["index"], marks)
                hits: list[list] = [[] for _ in range(hi - lo)]
                if marks.any():
                    for a, b in zip(*_runs(marks, words.owner)):
                        i = words.owner[a]
                        hits[i].append({"first": int(a - begin[i]), "stop": int(b - begin[i])})
                for i in range(hi - lo):
                    items = {ready["ids"][x] for x in found[i]} | set(before[lo + i]["items"] if before else ())
                    out.append({"n_words": int(count[i]), "hits": hits[i], "items": sorted(items)})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)),
                                           ("items", pa.list_(pa.int64()))]))
    return F.arrow_udf(scan, SCAN)


def find_passages(text: Column, benchmark: DataFrame, window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> Column:
    """Struct column: ``n_words``, the word ranges ``hits`` inside benchmark passages, the ``items`` found.

    ``benchmark`` has ``item_id`` and ``text``.  Words are lower-cased runs of
    digits, letters and non-ASCII characters.  An item with fewer words than
    ``window`` is one window; an item without words or without an id is never
    found.  A null text has no words.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-chars // block_chars))
    found = F.lit(None).cast(SCAN)
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i).distinct().collect()
        rows.sort(key=lambda r: (r["item_id"], r["text"]))
        shared = benchmark.sparkSession.sparkContext.broadcast(
            ([r["item_id"] for r in rows], [r["text"] for r in rows]))
        found = _scanner(shared, window)(text, found)
    return found


def count_hit_words(found: Column) -> Column:
    """Number of words inside benchmark passages."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda n, hit: n + hit["stop"] - hit["first"])


@F.arrow_udf(T.StringType())
def cut_passages(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """The texts without their marked word ranges; what stands between words goes with the passage."""
    out = []
    for text, ranges in zip(texts.to_pylist(), hits.to_pylist()):
        if text and ranges:
            data = text.encode()
            words = split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ALPHANUMERIC)
            stop = words.origin + (words.end - words.start)
            kept, at = [], 0
            for hit in ranges:
                kept.append(data[at:words.origin[hit["first"]]])
                at = stop[hit["stop"] - 1]
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove="documents"`` drops every document that holds one, ``"spans"`` cuts
    the passages out of the text and keeps the document.
    """
    found = docs.withColumn("_found", find_passages(F.col("text"), benchmark, window))
    if remove == "documents":
        return found.where(F.size("_found.hits") == 0).drop("_found")
    return found.withColumn("text", cut_passages("text", "_found.hits")).drop("_found")
