"""Similar documents by signature trees, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiframe.llm import jaccard_join


def plain_components(docs, length, percent):
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(length, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: families around the threshold, chains, a passage that all share, tiny and empty texts."""
    rng = random.Random(11)
    words = [f"w{n}" for n in range(3000)]
    line = rng.choices(words, k=12)
    texts = []
    for size in (8, 30, 64, 200):
        base = rng.choices(words, k=size)
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 20))):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    chain = rng.choices(words, k=100)
    for n in range(25):
        chain[n * 4] = f"new{n}"
        texts.append(" ".join(chain))
    texts += [" ".join(line + rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    texts += [None, "", " \n", "a", "A", "a b", "b a", "a b a b a b a b", "é è ê", "É è ê", " ".join(rng.choices(words, k=30_000))]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("length", "percent", "sets_per_tree"), [(3, 90, 4096), (3, 90, 16), (2, 75, 4096)])
def test_components_equal_a_comparison_of_all_pairs(spark, docs, monkeypatch, length, percent, sets_per_tree):
    monkeypatch.setattr(jaccard_join, "SETS_PER_TREE", sets_per_tree)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "node", "root", "key_a", "rows")})
    found = jaccard_join.find_similar_sets(table, length=length, percent=percent)
    assert {tuple(r) for r in found.collect()} == plain_components(docs, length, percent)


def test_trees_lose_no_pair():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, 60)).astype(np.uint64) for _ in range(150)]
    sets += [np.unique(np.concatenate([s[2:], rng.integers(0, 400, 2).astype(np.uint64)])) for s in sets]
    bits = jaccard_join.bitmap_rows([jaccard_join.bitmap(s, 90, 8) for s in sets], jaccard_join.bitmap_bytes(6, 8))
    sizes = np.array([len(s) for s in sets])
    tree = np.arange(len(sets)) // 100
    found = {(a, b) for x, y in jaccard_join.SignatureForest(tree, sizes, bits, 90).pairs() for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    both = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a in range(len(sets)) for b in range(a + 1, len(sets)) if tree[a] == tree[b]}
    assert {p for p, n in both.items() if 190 * n >= 90 * (sizes[p[0]] + sizes[p[1]])} <= found
    assert len(found) < len(both) / 5


def test_repeats_and_empty_tables(spark):
    table = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, jaccard_join.find_similar_sets(table).collect())) == sorted(map(str, [
        *spark.createDataFrame([(7, 2, 7), (7, 2, 7), (None, 2, 7), (None, 0, None)], "doc_id long, n_runs long, component_id long").collect()]))
    assert jaccard_join.find_similar_sets(table.limit(0)).count() == 0


def test_unrelated_sets_that_share_runs_by_chance_meet_in_no_tree(spark, monkeypatch):
    """Made-up texts of few words: nearly every run is in several texts, but no two texts are alike."""
    rng = random.Random(3)
    table = spark.createDataFrame([(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300))) for i in range(400)], "doc_id long, text string")
    search, searched = jaccard_join.search_trees, []

    def counted(rows, *args, **kwargs):
        searched.append(rows.count())
        return search(rows, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "search_trees", counted)
    assert jaccard_join.find_similar_sets(table).where("doc_id = component_id").count() == 400
    assert sum(searched) < 40


@pytest.mark.parametrize("percent", [50, 75, 90, 99])
def test_similar_sets_agree_in_a_part(percent):
    rng = np.random.default_rng(percent)
    starts = jaccard_join.size_ranges(2000, percent)
    for _ in range(300):
        union = np.unique(rng.integers(0, 2**64, rng.integers(2, 1000), dtype=np.uint64))
        # As many runs are missing from either set as the threshold allows.
        lacking = rng.permutation(len(union))[:len(union) * (100 - percent) // 100]
        cut = rng.integers(0, len(lacking) + 1)
        small, large = sorted((np.delete(union, lacking[:cut]), np.delete(union, lacking[cut:])), key=len)
        below, above = (int(np.searchsorted(starts, len(runs), side="right")) - 1 for runs in (small, large))
        assert above - below in (0, 1)
        hashes = [jaccard_join.part_hashes(runs, below, starts[below + 1] - 1, percent) for runs in (small, large)]
        assert len(np.intersect1d(*hashes)) or np.array_equal(small, large)
