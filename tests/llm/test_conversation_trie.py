"""The prefix tree of conversations against a plain dictionary of prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from equiframe.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, silent=()):
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()} | {c: [] for c in silent}
    members = defaultdict(list)
    for conv, rows in convs.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children[node]]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), sha256(ends.encode()).hexdigest())
    return set(out.values())


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: shared openings, one long chain with branches, ties, repeats and nulls."""
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice("abé") * 3) for c in range(120) for t in range(rng.randint(1, 6))]
    rows += [(500, t, "user", f"line {t}") for t in range(90)] + [(501, t, "user", f"line {t}") for t in range(70)] + [(502, t, "user", f"line {t}") for t in range(30)]
    rows += [(503, 0, "user", None), (503, None, None, "x"), (504, 1, "b", "y"), (504, 1, "a", "z"), (504, 1, "a", "z"), (None, 1, "a", "b")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("nodes_per_task", [15, 20_000])
def test_nodes_and_subtree_sums(spark, turns, nodes_per_task):
    silent = [700, 701, 3]
    table = spark.createDataFrame(turns, SCHEMA)
    found = build_trie(table, spark.createDataFrame([(c,) for c in silent], "conv_id long"), nodes_per_task)
    assert {tuple(r) for r in found.collect()} == plain_trie(turns, [700, 701])
    assert found.count() == len(plain_trie(turns))


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(none).count() == 0
    only = build_trie(none, spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 2, 0, 1, 0, sha256(b"4,5").hexdigest())]
