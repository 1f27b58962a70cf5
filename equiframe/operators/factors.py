"""Normalized factor families over the staged panel.

Ranks use ``percentile_rank`` with a ranking scope: ``scope="date"`` ranks
the rows of each load date against each other (the default, so a daily run and
a full build agree); ``scope="pooled"`` ranks all stored dates together.
Valuation is scaled against industry peers of the same load date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.functions import columns as C
from equiframe.operators.ranking import percentile_rank

TICKER = "desc_ticker"
LOAD = "audit_loaded_at"
KEY = [TICKER, LOAD]

# The ten valuation metrics where lower is better; NULL is filled with 0 first,
# so a missing metric scores best among positive peers.
LOWER_IS_BETTER = (
    "rt_price_earnings_ratio", "rt_forward_price_earnings_ratio",
    "rt_price_earnings_growth_ratio", "rt_price_sales_ratio", "rt_price_book_ratio",
    "rt_price_cash_ratio", "rt_price_free_cash_flow_ratio",
    "rt_enterprise_value_ebitda_ratio", "rt_enterprise_value_sales_ratio",
    "cod_analyst_recommendation",
)
MARKET_CAP = "mnt_market_capitalization"
VALUATION_INPUTS = (MARKET_CAP,) + LOWER_IS_BETTER


def scope_columns(scope: str) -> list[str]:
    if scope == "date":
        return [LOAD]
    if scope == "pooled":
        return []
    raise ValueError(f"scope must be 'date' or 'pooled', not {scope!r}")


# --- valuation -------------------------------------------------------------------

def valuation_inputs(panel: DataFrame) -> DataFrame:
    """Valuation columns with NULL industry rows dropped and the ten metrics zero-filled."""
    return C.fill_defaults(
        panel.filter(F.col("desc_industry").isNotNull()),
        {m: 0.0 for m in LOWER_IS_BETTER})


def peer_bounds(inputs: DataFrame, group=("desc_industry", LOAD)) -> DataFrame:
    """Minimum and maximum of the eleven valuation inputs per peer group.

    A plain grouped aggregation: partial aggregates are combined map-side, so
    a dominant industry costs no more than any other.
    """
    aggs = [F.count(F.lit(1)).alias("qty_tickers")]
    for m in VALUATION_INPUTS:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return inputs.groupBy(*group).agg(*aggs)


def peer_minmax_col(x: str, lower_is_better: bool):
    lo, hi = F.col(f"min_{x}"), F.col(f"max_{x}")
    rng = hi - lo
    num = (hi - F.col(x)) if lower_is_better else (F.col(x) - lo)
    scaled = F.when(rng == 0, F.lit(0.0)).otherwise(num.cast("double") / rng.cast("double"))
    return F.coalesce(C.r4(scaled), F.lit(0.0))


def valuation_factors(panel: DataFrame, group=("desc_industry", LOAD)) -> DataFrame:
    """Industry-relative valuation scores in [0, 1], 4 places.

    The peer bounds are joined back on (industry, load date); the bounds table
    has one row per group, so adaptive execution broadcasts it while it is
    small and otherwise shuffles it with skew splitting.
    """
    inputs = valuation_inputs(panel)
    bounds = peer_bounds(inputs, group)
    joined = inputs.join(bounds, list(group), "inner")
    scored = {"norm_market_capitalization": peer_minmax_col(MARKET_CAP, False)}
    scored.update({f"norm_{m}": peer_minmax_col(m, True) for m in LOWER_IS_BETTER})
    return joined.withColumns(scored).drop(*[c for c in bounds.columns if c not in group])


VALUATION_FACTOR_COLUMNS = ("norm_market_capitalization",) + tuple(f"norm_{m}" for m in LOWER_IS_BETTER)


# --- fundamentals ------------------------------------------------------------------

def liquidity_leverage_shapes(panel: DataFrame) -> DataFrame:
    """Current ratio, quick ratio and total debt/equity shaped onto [0, 1]."""
    return panel.withColumns({
        "shaped_current_ratio": C.ramp_col("rt_current_ratio", 1.0, 3.0),
        "shaped_quick_ratio": C.ramp_col("rt_quick_ratio", 0.8, 2.0),
        "shaped_total_debt_equity_ratio": C.ramp_col("rt_total_debt_equity_ratio", 0.0, 2.0, falling=True),
    })


QUALITY_INPUTS = (
    "pct_gross_margin", "pct_operating_margin", "pct_profit_margin", "pct_return_on_assets",
    "pct_return_on_equity", "pct_return_on_invested_capital", "shaped_current_ratio",
    "shaped_quick_ratio", "shaped_total_debt_equity_ratio", "pct_earnings_per_share_surprise",
    "pct_revenue_surprise",
)
GROWTH_INPUTS = (
    "pct_earnings_per_share_growth_quarter_over_quarter",
    "pct_earnings_per_share_year_over_year_trail_twelve_months",
    "pct_sales_growth_quarter_over_quarter",
    "pct_sales_year_over_year_trail_twelve_months",
    "pct_earnings_per_share_growth_this_year",
    "pct_earnings_per_share_growth_next_year",
    "pct_earnings_per_share_growth_next_5_years",
    "pct_earnings_per_share_growth_past_3_years",
    "pct_earnings_per_share_growth_past_5_years",
    "pct_sales_growth_past_3_years",
    "pct_sales_growth_past_5_years",
)


FUNDAMENTAL_METRICS = {f"pr_{m}": m for m in QUALITY_INPUTS + GROWTH_INPUTS}


def fundamental_factors(panel: DataFrame, scope: str = "date", keep: Sequence[str] = ()) -> DataFrame:
    """22 percentile ranks: margins, returns, shaped ratios, surprises and growth rates."""
    return percentile_rank(liquidity_leverage_shapes(panel), FUNDAMENTAL_METRICS, scope_columns(scope), [*KEY, *keep])


def growth_factor(factors: DataFrame) -> DataFrame:
    """Near-term, forward and structural growth and their blend, unrounded."""
    def p(metric: str):
        return F.col(f"pr_{metric}")

    near = C.weighted_sum_col([
        (0.30, p("pct_earnings_per_share_growth_quarter_over_quarter")),
        (0.30, p("pct_earnings_per_share_year_over_year_trail_twelve_months")),
        (0.20, p("pct_sales_growth_quarter_over_quarter")),
        (0.20, p("pct_sales_year_over_year_trail_twelve_months"))])
    forward = C.weighted_sum_col([
        (0.40, p("pct_earnings_per_share_growth_this_year")),
        (0.40, p("pct_earnings_per_share_growth_next_year")),
        (0.20, p("pct_earnings_per_share_growth_next_5_years"))])
    structural = C.weighted_sum_col([
        (0.30, p("pct_earnings_per_share_growth_past_3_years")),
        (0.20, p("pct_earnings_per_share_growth_past_5_years")),
        (0.25, p("pct_sales_growth_past_3_years")),
        (0.25, p("pct_sales_growth_past_5_years"))])
    with_parts = factors.withColumns({
        "rt_near_term_growth": near, "rt_forward_growth": forward, "rt_structural_growth": structural})
    return with_parts.withColumn("rt_growth_factor", C.weighted_sum_col([
        (0.40, "rt_near_term_growth"), (0.35, "rt_forward_growth"), (0.25, "rt_structural_growth")]))


# --- ownership and squeeze ------------------------------------------------------------

# The float is negated so that a smaller one ranks higher while NULL still ranks lowest.
OWNERSHIP_METRICS = {
    "pr_short_interest": "pct_short_interest_rate",
    "pr_short_ratio": "rt_short_ratio",
    "pr_float": "-qty_float_shares",
    "pr_relative_volume": "rt_relative_volume_ratio",
}


def ownership_factors(panel: DataFrame, scope: str = "date", keep: Sequence[str] = ()) -> DataFrame:
    """Ranks of short interest, days to cover, negated float and relative volume.

    Every ticker of the scope counts, shortable or not.
    """
    return percentile_rank(panel, OWNERSHIP_METRICS, scope_columns(scope), [*KEY, *keep])


def squeeze_gates(panel: DataFrame) -> DataFrame:
    """Step multipliers from short interest and relative volume (no score uses them)."""
    si, rv = F.col("pct_short_interest_rate"), F.col("rt_relative_volume_ratio")
    return panel.withColumns({
        "rt_short_interest_gate": F.when(si < 0.10, 0.4).when(si < 0.20, 0.7).otherwise(1.0),
        "rt_volume_gate": F.when(rv < 1.0, 0.7).when(rv < 1.5, 0.9).otherwise(1.0),
    })


# --- momentum ------------------------------------------------------------------------

def momentum_inputs(panel: DataFrame) -> DataFrame:
    """Blended return × consistency × drawdown penalty, before ranking."""
    month, half, year = (F.col("pct_performance_month"), F.col("pct_performance_half_year"),
                         F.col("pct_performance_year"))
    positives = sum((F.coalesce(r > 0, F.lit(False))).cast("int") for r in (month, half, year))
    return panel.withColumns({
        "rt_blended_return": F.lit(0.4) * month + F.lit(0.3) * half + F.lit(0.3) * year,
        "rt_consistency": positives.cast("double") / F.lit(3.0),
        "rt_drawdown": F.greatest(F.col("pct_52_week_high_distance"), F.lit(-0.5)),
    }).withColumn(
        "rt_momentum_raw",
        F.col("rt_blended_return") * F.col("rt_consistency") * (F.lit(1.0) + F.col("rt_drawdown")))


MOMENTUM_METRICS = {"pr_momentum": "rt_momentum_raw"}


def momentum_factors(panel: DataFrame, scope: str = "date", keep: Sequence[str] = ()) -> DataFrame:
    """Blended return, consistency, drawdown and their product with its rounded rank."""
    parts = ["rt_blended_return", "rt_consistency", "rt_drawdown", "rt_momentum_raw"]
    ranked = percentile_rank(momentum_inputs(panel), MOMENTUM_METRICS, scope_columns(scope), [*KEY, *parts, *keep])
    return ranked.withColumn("rt_momentum_score", C.r4("pr_momentum"))


# --- technicals --------------------------------------------------------------------

def trend_regime(indicators: DataFrame) -> DataFrame:
    """Moving-average order flags on the rounded SMAs; NULL compares as false."""
    f1 = F.coalesce(F.col("sma_20") > F.col("sma_50"), F.lit(False))
    f2 = F.coalesce(F.col("sma_50") > F.col("sma_200"), F.lit(False))
    return indicators.withColumns({
        "flag_sma20_above_sma50": f1,
        "flag_sma50_above_sma200": f2,
    }).withColumn("rt_trend_regime",
                  F.col("flag_sma20_above_sma50").cast("double") * 0.5
                  + F.col("flag_sma50_above_sma200").cast("double") * 0.5)


def technical_inputs(indicators: DataFrame) -> DataFrame:
    """Trend regime and the clamped, tent-shaped and trend values, before ranking."""
    return trend_regime(indicators).withColumns({
        "rt_trend_20": F.lit(0.6) * F.col("rt_trend_regime")
        + F.lit(0.4) * C.clamp_col("pct_20_day_simple_moving_average_distance", 0.0, 0.08),
        "rt_trend_50": F.lit(0.6) * F.col("rt_trend_regime")
        + F.lit(0.4) * C.clamp_col("pct_50_day_simple_moving_average_distance", 0.0, 0.12),
        "rt_volatility_week_clamped": C.clamp_col("pct_volatility_week", 0.02, 0.08),
        "rt_volatility_month_clamped": C.clamp_col("pct_volatility_month", 0.05, 0.20),
        "rt_rsi_shaped": C.tent_col("rt_relative_strength_index_14", 60.0, 20.0),
        "rt_bollinger_z_shaped": C.tent_col("bb_z", 1.5, 1.0),
    })


# Higher average true range and volatility rank higher.
TECHNICAL_METRICS = {
    "pr_trend_20": "rt_trend_20",
    "pr_trend_50": "rt_trend_50",
    "pr_rsi": "rt_rsi_shaped",
    "pr_macd_histogram": "macd_histogram",
    "pr_average_true_range": "rt_average_true_range",
    "pr_volatility_week": "rt_volatility_week_clamped",
    "pr_volatility_month": "rt_volatility_month_clamped",
    "pr_bollinger_z": "rt_bollinger_z_shaped",
}


def technical_factors(indicators: DataFrame, scope: str = "date", keep: Sequence[str] = ()) -> DataFrame:
    """The trend regime and eight technical ranks."""
    return percentile_rank(technical_inputs(indicators), TECHNICAL_METRICS, scope_columns(scope),
                           [*KEY, "rt_trend_regime", *keep])


# --- all families --------------------------------------------------------------------

def rank_all_factors(indicators: DataFrame, scope: str = "date", keep: Sequence[str] = ()) -> DataFrame:
    """The ranks of all families in one pass, with the growth factor and the momentum score.

    ``indicators`` is the panel with its technical indicators. No rank depends
    on another one, so all 35 metrics share one written copy of their inputs.
    """
    inputs = momentum_inputs(technical_inputs(liquidity_leverage_shapes(indicators)))
    metrics = TECHNICAL_METRICS | FUNDAMENTAL_METRICS | OWNERSHIP_METRICS | MOMENTUM_METRICS
    ranked = percentile_rank(inputs, metrics, scope_columns(scope), [*KEY, "rt_trend_regime", *keep])
    return growth_factor(ranked).withColumn("rt_momentum_score", C.r4("pr_momentum"))
