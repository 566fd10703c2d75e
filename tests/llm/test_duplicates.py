"""Exact duplicates, fingerprints and near-duplicate groups against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopcast.llm import exact, simhash
from shopcast.llm.components import connected_components


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_groups_match_plain_grouping_even_when_chunk_identifiers_clash(make_docs, odd_texts, scratch, bits):
    texts = odd_texts + ["same " * 4000, "same " * 4000, "same " * 3999 + "Same "]
    got = {r.doc_id: r for r in exact.group_exact_duplicates(make_docs(texts, chunk=F.lit(1)), scratch, bits).collect()}
    plain = [re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), same[0] == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_are_cut_by_content_and_rebuild_the_text(make_docs, odd_texts):
    long = odd_texts[9]
    rows = make_docs([long, "inserted words " + long]).select(exact.cut_chunks(F.col("text")).alias("c")).collect()
    assert ["".join(r.c) for r in rows] == [long, "inserted words " + long]
    assert len(set(rows[0].c) & set(rows[1].c)) > 0.9 * len(rows[0].c)


@pytest.mark.parametrize("first, letters", [(0x4E00, 3000), (0x0430, 32), (0x0E01, 46), (0x05D0, 27), (0xAC00, 2000), (0x30, 10),
                                            (0x61, 26), (0x1F600, 60)])
def test_an_inserted_character_leaves_most_chunks_alone_in_every_script(make_docs, first, letters):
    """Made-up texts without spaces or punctuation; emoji lie outside the cut characters and meet the greatest size."""
    rng = random.Random(first)
    text = "".join(chr(first + min(int(rng.expovariate(4 / letters)), letters - 1)) for _ in range(100_000))
    edited = text[:700] + chr(first) + text[700:]
    a, b = [r.c for r in make_docs([text, edited]).select(exact.cut_chunks(F.col("text")).alias("c")).collect()]
    assert ("".join(a), "".join(b)) == (text, edited)
    assert first > 0xFFFF or len(set(a) & set(b)) > 0.9 * len(a)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition(make_docs, odd_texts):
    got = make_docs(odd_texts).select("doc_id", simhash.simhash(F.col("text")).alias("fp")).collect()
    assert {r.doc_id: r.fp % 2 ** 64 for r in got} == {i: plain_fingerprint(t) for i, t in enumerate(odd_texts)}


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    values, group = np.array(prints, np.uint64), list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= max_bits)
            least = min(group[j] for j in near)
            for j in near:
                if group[j] != least:
                    group[j], changed = least, True
    return group


@pytest.mark.parametrize("widths,max_bits,bucket_rows", [((22, 22, 20), 4, 200_000), ((34, 30), 4, 200_000),
                                                         ((16, 16, 16, 16), 3, 200_000), ((22, 22, 20), 4, 40)])
def test_groups_match_brute_force(spark, scratch, widths, max_bits, bucket_rows):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for base in list(prints[:40]):           # neighbours at every distance around the limit, and chains
        for _ in range(3):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, max_bits + 1)))
            prints.append(base)
    dense = rng.getrandbits(64)
    prints += [dense ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(200)]
    table = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)],
                                  "doc_id long, fp long")
    got = simhash.near_duplicate_groups(table, scratch, max_bits, widths, bucket_rows).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(plain_groups(prints, max_bits)))


def test_one_document_of_each_near_group_stays_with_its_columns(make_docs, odd_texts, scratch):
    docs = make_docs(odd_texts, fp=F.lit("own"), component_id=F.lit("own"))
    kept = simhash.drop_near_duplicates(docs, scratch)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not ids & {1, 2, 4, 5, 11, 12} and {7, 8, 9, 10} <= ids
    assert simhash.drop_near_duplicates(docs.limit(0), scratch + "/none").count() == 0


def test_components_of_a_long_chain_and_a_star(spark, scratch):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 50)}}
