"""Percentile ranks: exact ones against a brute-force count and SQL's own rank, the
approximate pooled rank against its stated error."""

from __future__ import annotations

import random

import pytest

from equiframe.operators.ranking import percentile_rank, pooled_rank_approx


def _brute_ranks(rows):
    """(rank - 1) / (n - 1) per group, NULL lowest, ties sharing the lowest rank."""
    by_group = {}
    for g, k, v in rows:
        by_group.setdefault(g, []).append(v)
    out = {}
    for g, k, v in rows:
        vals = by_group[g]
        n = len(vals)
        if n <= 1:
            out[k] = 0.0
            continue
        if v is None:
            below = 0
        else:
            below = sum(1 for x in vals if x is None or x < v)
        out[k] = below / (n - 1)
    return out


def test_known_answer_nulls_lowest_ties_shared(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, None, 1.0, 1.0, 2.0])],
                               "g int, k int, v double")
    got = percentile_rank(df, {"pr": "v"}, ["g"], ["k"]).orderBy("k").collect()
    assert [r.pr for r in got] == [0.0, 0.0, 0.5, 0.5, 1.0]


def test_matches_brute_force_with_hot_group_and_ties(spark):
    random.seed(11)
    rows = []
    k = 0
    # Group 0 is hot (most rows, a value held by a third of them); group 3 has one row.
    for g, size in ((0, 900), (1, 120), (2, 40), (3, 1)):
        for _ in range(size):
            r = random.random()
            v = None if r < 0.05 else (7.0 if r < 0.38 else float(random.randint(0, 300)))
            rows.append((g, k, v))
            k += 1
    df = spark.createDataFrame(rows, "g int, k int, v double")
    got = percentile_rank(df, {"pr": "v", "pr_neg": "-v"}, ["g"], ["k"])
    want = _brute_ranks(rows)
    want_neg = _brute_ranks([(g, k, None if v is None else -v) for g, k, v in rows])
    for r in got.collect():
        assert r.pr == pytest.approx(want[r.k], abs=1e-12)
        assert r.pr_neg == pytest.approx(want_neg[r.k], abs=1e-12)


def test_ranks_over_all_rows_when_unscoped(spark):
    rows = [(i % 3, i, float(i % 17)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, k int, v double")
    got = {r.k: r.pr for r in percentile_rank(df, {"pr": "v"}, [], ["k"]).collect()}
    assert got == pytest.approx(_brute_ranks([(0, k, v) for _, k, v in rows]))


def test_null_scope_is_a_group_and_repeated_rows_stay(spark):
    rows = [(None, 1, 5.0), (None, 1, 5.0), (None, 2, float("nan")), (1, 3, None), (1, 3, None)]
    df = spark.createDataFrame(rows, "g int, k int, v double")
    got = sorted(tuple(r) for r in percentile_rank(df, {"pr": "v"}, ["g"], ["k"]).collect())
    assert got == [(1, 0.0), (1, 0.0), (2, 1.0), (3, 0.0), (3, 0.0)]
    assert percentile_rank(df.limit(0), {"pr": "v"}, ["g"], ["k"]).collect() == []


def test_no_table_with_a_row_per_metric_is_broadcast(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 as g", "id % 7 as v", "id % 11 as w")
    ranked = percentile_rank(rows, {"rank_v": "v", "rank_w": "w"}, ["g"], ["id"])
    assert "Broadcast" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_a_missing_value_of_one_metric_leaves_the_other_ranks(spark):
    rows = [(1, None, 5.0), (2, 3.0, None), (3, 3.0, 1.0), (4, None, None)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    got = sorted(tuple(r) for r in percentile_rank(df, {"rank_a": "a", "rank_b": "b"}, [], ["k"]).collect())
    assert got == [(1, 0.0, 1.0), (2, 2 / 3, 0.0), (3, 2 / 3, 2 / 3), (4, 0.0, 0.0)]


def test_ranks_are_put_together_only_after_their_shuffle(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as v", "id % 11 as w")
    ranked = percentile_rank(rows, {"rank_v": "v", "rank_w": "w"}, [], ["id"])
    plan = ranked._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(_row" in line]
    assert shuffled and not any("Aggregate" in line for line in shuffled)


def test_approximate_pooled_rank_within_error(spark):
    random.seed(5)
    rows = [(i, None if i % 50 == 0 else float(random.randint(0, 5000))) for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, v double")
    exact = _brute_ranks([(0, k, v) for k, v in rows])
    got = pooled_rank_approx(df, "v", "pr", max_error=0.01).collect()
    worst = max(abs(r.pr - exact[r.k]) for r in got)
    assert worst <= 0.01 + 1e-9
    assert all(0.0 <= r.pr <= 1.0 for r in got)
    assert all(r.pr == 0.0 for r in got if r.v is None)


def test_factor_ranks_of_real_rows_equal_the_sql_rank(spark, sf_small):
    from equiframe.operators import factors
    from equiframe.plans.screener import panel

    p = panel(spark, sf_small)
    ranks = [f"percent_rank() over (partition by audit_loaded_at order by {value} nulls first) as {name}"
             for name, value in factors.OWNERSHIP_METRICS.items()]
    want = sorted(tuple(r) for r in p.selectExpr(*factors.KEY, *ranks).collect())
    got = sorted(tuple(r) for r in factors.ownership_factors(p).collect())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a[:2] == b[:2]
        assert a[2:] == pytest.approx(b[2:], abs=1e-12)


def test_all_factor_ranks_share_one_copy_of_their_inputs(spark, sf_small):
    from equiframe.operators.indicators import technical_indicators
    from equiframe.plans.screener import factor_panel, panel

    ranked = factor_panel(technical_indicators(panel(spark, sf_small)))
    assert len([c for c in ranked.columns if c.startswith("pr_")]) == 35
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    # The rows, their values to look up, and the counted values with their totals.
    assert plan.count("Relation [") <= 4
