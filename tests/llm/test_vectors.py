"""Vector codes against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np

from pyspark.sql import functions as F

from shopcast.llm import neighbour_graph, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by definition, in whole Python numbers."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in kept}
    width = len(kept[0][1]) // parts
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(whole[i], p) for i, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda e: (far(v, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for v in whole.values():
                groups.setdefault(nearest(part(v, p), book), []).append(part(v, p))
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(book)]
    codes = {i: [nearest(part(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    errors = {i: sum(far(part(v, p), books[p][codes[i][p]]) for p in range(parts)) for i, v in whole.items()}
    return codes, errors, books


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = vector_codes.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_codes_equal_plain_python(spark, scratch):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.02) for c in rng.choice(centres)]) for i in range(700)]
    rows += [(700 + i, rows[5][1]) for i in range(200)]                       # copies fill blocks of their own
    rows += [(900, None), (901, [0.1] * 7 + [None]), (902, [math.inf] * 8), (903, [math.nan] * 8), (904, [0.0] * 8), (905, [-9.5] * 8)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA).withColumn("code", F.lit("own"))
    codes, errors, books = plain_codes(rows, 4, 16, 4)
    got = vector_codes.fit_codebooks(table, scratch, entries=16)
    assert got.tolist() == books
    coded = table.select("vec_id", vector_codes.encode(F.col("embedding"), got).alias("c")).collect()
    assert len(coded) == len(rows)
    assert {r.vec_id: list(r.c.code) for r in coded if r.c} == codes
    assert {r.vec_id: r.c.error for r in coded if r.c} == errors


def test_a_box_with_one_near_entry_has_a_shortlist_of_one():
    entries = np.array([[0, 0], [100, 100], [0, 1]])
    low, high = np.array([[95, 95], [0, 0]]), np.array([[99, 99], [0, 0]])
    assert vector_codes.shortlists(low, high, entries).tolist() == [[False, True, False], [True, False, False]]


def test_tables_without_vectors_have_empty_codebooks(spark, scratch):
    table = spark.createDataFrame([(1, None, 1)], SCHEMA)
    books = vector_codes.fit_codebooks(table, scratch)
    assert books.size == 0
    assert table.select(vector_codes.encode(F.col("embedding"), books).alias("c")).collect()[0].c is None


def plain_neighbours(rows: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    score = lambda v: sum(float(x) * float(y) for x, y in zip(np.float32(rows[query]), np.float32(v)))
    return sorted(((i, score(v)) for i, v in rows.items() if i != query), key=lambda r: (-r[1], r[0]))[:k]


def test_searches_in_small_homes_find_nearly_all_neighbours(spark, scratch, monkeypatch):
    """Homes far smaller than the table, so that lists have to improve and searches have to travel."""
    monkeypatch.setattr(neighbour_graph, "HOME_ROWS", 200)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 12)).astype("f4") + 0.5
    rows = dict(enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist()))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows.items()], SCHEMA)
    found = neighbour_graph.NeighbourGraph(table, scratch).search(table.where("vec_id % 50 = 0"), 10).collect()
    queries = [i for i in rows if i % 50 == 0]
    assert len(found) == 10 * len(queries)
    right = {(q, i) for q in queries for i, _ in plain_neighbours(rows, q, 10)}
    assert len(right & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(right)


def test_ties_copies_and_unusable_vectors(spark, scratch):
    """A third of the rows are copies of one vector; some rows occur twice or hold no usable vector."""
    rng = random.Random(6)
    rows = {i: [rng.gauss(0, 1) for _ in range(6)] for i in range(120)}
    rows |= {i: rows[7] for i in range(200, 260)}
    unusable = [(300, None), (301, [0.0] * 6), (302, [math.nan] * 6), (303, [1.0] * 5 + [None]), (304, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, None) for i, v in [*rows.items(), *unusable, (5, rows[5]), (7, rows[7])]], SCHEMA)
    found = {}
    for r in neighbour_graph.NeighbourGraph(table, scratch).search(table).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(rows)
    for query, got in found.items():
        want = plain_neighbours(rows, query, 20)
        assert [(r, i) for r, i, _ in sorted(got)] == [(n + 1, i) for n, (i, _) in enumerate(want)]
        assert np.allclose([s for *_, s in sorted(got)], [s for _, s in want], rtol=1e-12)


def test_searches_in_tables_with_one_vector_or_none(spark, scratch):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, None, 1)], SCHEMA)
    assert neighbour_graph.NeighbourGraph(table, scratch + "/one").search(table).count() == 0
    assert neighbour_graph.NeighbourGraph(table.limit(0), scratch + "/none").search(table).count() == 0
