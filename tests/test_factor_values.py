"""Factors, scores and signals by hand, on small made-up panels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equiframe.operators import facts, factors

DAY = 20230102


def panel(spark, rows: list[dict], *columns: str):
    """Rows with the given values; the other ``columns`` are null."""
    names = list(dict.fromkeys([*columns, *(c for r in rows for c in r)]))
    schema = ", ".join(f"{c} {'string' if c.startswith('desc_') else 'boolean' if c.startswith('flag_') else 'double'}" for c in names)
    made = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)
    return made.withColumns({"audit_loaded_at": F.lit(DAY), **({} if "desc_ticker" in names else {"desc_ticker": F.lit("T")})})


def by_ticker(df):
    return {r.desc_ticker: r for r in df.collect()}


def test_valuation_is_scaled_against_peers(spark):
    rows = [{"desc_ticker": t, "desc_industry": i, "rt_price_earnings_ratio": pe, "mnt_market_capitalization": cap}
            for t, i, pe, cap in (("A", "x", None, 100.0), ("B", "x", 10.0, 200.0), ("C", "x", 20.0, 500.0), ("D", "y", 5.0, 9.0), ("E", None, 1.0, 1.0))]
    got = by_ticker(factors.valuation_factors(panel(spark, rows, *factors.VALUATION_INPUTS)))
    assert {t: r.norm_rt_price_earnings_ratio for t, r in got.items()} == {"A": 1.0, "B": 0.5, "C": 0.0, "D": 0.0}
    assert {t: r.norm_market_capitalization for t, r in got.items()} == {"A": 0.0, "B": 0.25, "C": 1.0, "D": 0.0}


def test_ratios_are_shaped_by_ramps(spark):
    rows = [{"rt_current_ratio": a, "rt_quick_ratio": b, "rt_total_debt_equity_ratio": c}
            for a, b, c in ((1.0, 0.8, -1.0), (1.5, 1.1, 0.5), (3.5, 2.0, 2.0), (None, None, None))]
    got = factors.liquidity_leverage_shapes(panel(spark, rows)).select(
        "shaped_current_ratio", "shaped_quick_ratio", "shaped_total_debt_equity_ratio").collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0, 1.0), (0.25, pytest.approx(0.25), 0.75), (1.0, 1.0, 0.0), (None, None, None)]


def test_squeeze_gates_step_at_their_limits(spark):
    rows = [{"pct_short_interest_rate": a, "rt_relative_volume_ratio": b} for a, b in ((0.09, 0.9), (0.10, 1.0), (0.20, 1.5), (None, None))]
    got = factors.squeeze_gates(panel(spark, rows)).select("rt_short_interest_gate", "rt_volume_gate").collect()
    assert [tuple(r) for r in got] == [(0.4, 0.7), (0.7, 0.9), (1.0, 1.0), (1.0, 1.0)]


def test_momentum_by_hand(spark):
    returns = {"pct_performance_month": 0.1, "pct_performance_half_year": 0.2, "pct_performance_year": 0.3}
    rows = [{"desc_ticker": "A", **returns, "pct_52_week_high_distance": -0.2}, {"desc_ticker": "B", **returns},
            {"desc_ticker": "C", **returns, "pct_performance_month": None}, {"desc_ticker": "D", **returns, "pct_performance_month": -0.1, "pct_52_week_high_distance": -0.2}]
    got = by_ticker(factors.momentum_factors(panel(spark, rows, "pct_52_week_high_distance")))
    raw = {t: r.rt_momentum_raw for t, r in got.items()}
    assert raw == {"A": pytest.approx(0.152), "B": pytest.approx(0.095), "C": None, "D": pytest.approx(0.11 * 2 / 3 * 0.8)}
    assert {t: r.rt_momentum_score for t, r in got.items()} == {"A": 1.0, "B": 0.6667, "C": 0.0, "D": 0.3333}


def test_growth_blend_weighs_each_rate(spark):
    weights = (0.12, 0.12, 0.08, 0.08, 0.14, 0.14, 0.07, 0.075, 0.05, 0.0625, 0.0625)
    rows = [{"desc_ticker": str(i), **{f"pr_{m}": float(i == j) for j, m in enumerate(factors.GROWTH_INPUTS)}} for i in range(len(weights))]
    got = by_ticker(factors.growth_factor(panel(spark, rows)))
    assert [got[str(i)].rt_growth_factor for i in range(len(weights))] == pytest.approx(weights)


def test_technical_inputs_by_hand(spark):
    row = {"sma_20": 3.0, "sma_50": 2.0, "sma_200": 2.0, "pct_20_day_simple_moving_average_distance": 0.5, "pct_50_day_simple_moving_average_distance": -0.1,
           "pct_volatility_week": 0.01, "pct_volatility_month": 0.3, "rt_relative_strength_index_14": 50.0, "bb_z": 2.0}
    got = factors.technical_inputs(panel(spark, [row])).first()
    assert (got.flag_sma20_above_sma50, got.flag_sma50_above_sma200, got.rt_trend_regime) == (True, False, 0.5)
    assert [got.rt_trend_20, got.rt_trend_50, got.rt_volatility_week_clamped, got.rt_volatility_month_clamped, got.rt_rsi_shaped,
            got.rt_bollinger_z_shaped] == pytest.approx([0.332, 0.3, 0.02, 0.2, 0.5, 0.5])


def test_performance_signals_by_hand(spark):
    up = {"pct_price_change": 0.01, "pct_performance_week": 0.04, "pct_performance_month": 0.2, "pct_performance_year": 0.19,
          "pct_52_week_high_distance": -0.2, "pct_52_week_low_distance": 0.4, "pct_all_time_high_distance": -0.04,
          "pct_performance_1_hour": -0.01, "pct_performance_2_hours": 0.02, "pct_performance_4_hours": 0.03}
    down = {"pct_price_change": -0.01, "pct_performance_week": -0.01, "pct_performance_month": -0.01, "pct_performance_year": -0.5, "pct_52_week_high_distance": -0.3}
    rows = [{"desc_ticker": "up", **up}, {"desc_ticker": "down", **down}, {"desc_ticker": "none"}]
    columns = [c for c in facts.PERFORMANCE_COLUMNS if c != "pct_performance_day"]
    got = {t: tuple(r[c] for c in facts.PERFORMANCE_SIGNALS) for t, r in by_ticker(facts.performance(panel(spark, rows, *columns))).items()}
    fast, slow, stable = (f"{x} trend" for x in ("Accelerating", "Decelerating", "Stable"))
    assert got["up"] == (True, False, True, True, -0.03, slow, -0.16, slow, 0.01, stable, 0.2, "Moderate drawdown from 52 week high", 0.5, 1.0, 0.02, 0.0834)
    assert got["down"] == (False, True, False, False, 0.0, stable, 0.0, stable, 0.49, fast, 0.3, "Deep drawdown from 52 week high", None, -0.0333, 0.0, 0.0)
    assert got["none"] == (False, False, False, False, 0.0, stable, 0.0, stable, 0.0, stable, 0.0, "Near 52 week high", None, None, 0.0, 0.0)
