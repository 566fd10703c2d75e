"""The tree of shared openings against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shopcast.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Nodes by definition: (conv_id, depth, parent, n_convs, n_children, n_leaves, saved_tokens, ends)."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [other for other in members if other and other[:-1] == node] for node in members}

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    words = lambda node: len(re.findall(prefix_tree.WORD, node[-1][1])) if node else 0
    return {(min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]),
             sum(not children[n] for n in below(node)), sum((len(members[n]) - 1) * words(n) for n in below(node)),
             ",".join(map(str, sorted(c for c in of if len(conversations[c]) == len(node)))))
            for node, of in members.items()}


def built(turns, work_dir, conversations=None) -> set[tuple]:
    tree, ends = prefix_tree.build_prefix_tree(turns, work_dir, conversations)
    listed = {r.node: ",".join(map(str, sorted(r.ids))) for r in ends.groupBy("node").agg(F.collect_list("conv_id").alias("ids")).collect()}
    digests = {r.node: r.sha256 for r in prefix_tree.digest_ends(ends).collect()}
    assert digests == {node: hashlib.sha256(ids.encode()).hexdigest() for node, ids in listed.items()}
    rows = tree.collect()
    assert len({r.node for r in rows}) == len(rows)
    return {(*r[1:], listed.get(r.node, "")) for r in rows}


@pytest.mark.parametrize("stretch", [10_000, 3])
def test_nodes_equal_plain_python(spark, scratch, monkeypatch, stretch):
    """Invented turns from a small stock, so that openings and whole conversations repeat."""
    monkeypatch.setattr(prefix_tree, "STRETCH", stretch)
    rng = random.Random(4)
    stock = [("user", "a b"), ("user", ""), ("", "a  b\tc"), ("assistant", "a b"), ("user", "  ß")]
    conversations = {i * 3 % 401: [rng.choice(stock[:2 if d < 2 else 5]) for d in range(rng.randint(1, 6))] for i in range(300)}
    conversations |= {1000 + i: [stock[0]] * 40 for i in range(5)} | {2000: [stock[0]] * 39 + [stock[1]], 3000: []}
    rows = [(c, d * 2 if d else None, role or None, text or None) for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], SCHEMA).withColumn("depth", F.lit("own"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert built(turns, scratch, ids) == plain_tree(conversations)


def test_repeated_turns_and_tables_without_turns(spark, scratch):
    """Made-up turns, some of them twice."""
    turns = spark.createDataFrame([(1, 1, "user", "x"), (1, 1, "user", "x"), (2, 1, "user", "x")], SCHEMA)
    assert built(turns, scratch + "/twice") == plain_tree({1: [("user", "x")] * 2, 2: [("user", "x")]})
    assert built(turns.limit(0), scratch + "/none") == set()
