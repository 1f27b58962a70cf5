"""Draws by likeness to a target, against a plain calculation over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from equiframe.llm import target_sampling
from equiframe.llm.ordering import in_order, rank_in_order


def plain_ranks(docs, target, longest, least_words, percent, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    seen, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(seen.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for i, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((seen[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(able[:len(able) * percent // 100])}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{n}" for n in range(60)] + ["Été", "ß", "NAÏVE", "x-y", "10"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(400)]
    return docs + [(400, None), (401, ""), (402, "\t,;"), (403, "w1 " * 50_000)], ["w1 w2, w3", None, "W1 été"]


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 35), (1, 100), (1, 0)])
def test_ranks_equal_a_plain_calculation(spark, texts, longest, percent):
    docs, target = texts
    found = target_sampling.rank_for_target(
        spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("id", "key", "score", "rank", "document")}),
        spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, percent=percent)
    assert {tuple(r) for r in found.collect()} == plain_ranks(docs, target, longest, 20, percent)


def test_repeated_rows_and_missing_ids_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(7, "a " * 30, "x")] * 50 + [(None, "b " * 30, "y")] * 50, "doc_id long, text string, rank string")
    target = spark.createDataFrame([("a",)], "text string")
    ranked = target_sampling.rank_for_target(docs, target, percent=30).where("rank is not null")
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 31))
    drawn = target_sampling.draw_for_target(docs, target, percent=30)
    assert drawn.columns == docs.columns and drawn.count() == 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert target_sampling.rank_for_target(docs.limit(0), docs).count() == 0
    assert target_sampling.rank_for_target(docs, docs.limit(0), least_words=1, percent=100).first()["rank"] == 1


def test_ranks_go_on_across_slices(spark):
    rows = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("n"))
    ranked = rank_in_order(in_order(rows, F.col("n").desc()))
    assert {(r.n, r["rank"]) for r in ranked.collect()} == {(n, 1000 - n) for n in range(1000)}
