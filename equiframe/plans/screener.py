"""Screener jobs: each reads a data folder and returns one result DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds the raw Parquet
tables. All of them start from the deduplicated, typed panel (one row per
ticker and load date) unless they check the raw rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.functions import columns as C
from equiframe.operators import facts, factors, indicators, scores
from equiframe.operators.ranking import percentile_rank, pooled_rank_approx
from equiframe.operators.staging import asset_panel, price_sessions, stage_assets
from equiframe.sources.tables import SCREENER, read_table

KEY = ["desc_ticker", "audit_loaded_at"]


def raw_screener(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCREENER)


def panel(spark: SparkSession, root: str) -> DataFrame:
    """Typed panel: identical rows once, most trades then largest volume per ticker and date."""
    return asset_panel(raw_screener(spark, root))


def newest_load_key(spark: SparkSession, root: str) -> int | None:
    """The greatest load key of the raw screener: a one-column scan and one aggregate."""
    return raw_screener(spark, root).agg(F.max(C.load_key_col("load_date"))).first()[0]


def newest_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel of the newest load date only.

    The date is found first and compared as text, as the export holds it. So
    the comparison reaches the scan, which can skip other dates, and only that
    date is deduplicated and staged.
    """
    key, raw = newest_load_key(spark, root), raw_screener(spark, root)
    return asset_panel(raw.filter(F.col("load_date") == F.lit(str(key))))


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows, one per raw row (repeats kept)."""
    return stage_assets(raw_screener(spark, root))


# --- valuation --------------------------------------------------------------------

def valuation_factors(spark: SparkSession, root: str) -> DataFrame:
    """Market cap and ten lower-is-better metrics scaled within industry and load date."""
    return factors.valuation_factors(panel(spark, root)).select(
        *KEY, "desc_industry", *factors.VALUATION_FACTOR_COLUMNS)


def industry_peer_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of the eleven valuation inputs per industry and load date."""
    return factors.peer_bounds(factors.valuation_inputs(panel(spark, root)))


def value_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted value score of the industry-scaled valuation factors."""
    return factors.valuation_factors(panel(spark, root)).select(
        *KEY, scores.value_score_col().alias("rt_value_score"))


def industry_value_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-value tickers against their industry on the newest load date."""
    rows = factors.valuation_factors(newest_panel(spark, root)).select(
        "desc_ticker", "desc_industry", "audit_loaded_at",
        scores.value_score_col().alias("rt_value_score"))
    top = rows.orderBy(F.col("rt_value_score").desc_nulls_last(), F.col("desc_ticker").asc()).limit(k)
    order = Window.orderBy(F.col("rt_value_score").desc_nulls_last(), F.col("desc_ticker").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank_no"),
                      "desc_ticker", "desc_industry", "audit_loaded_at", "rt_value_score")


def valuation_facts(spark: SparkSession, root: str) -> DataFrame:
    """Valuation fact: market cap, zero-filled ratios, analyst label, target and upside flag."""
    return facts.valuation(panel(spark, root))


# --- fundamentals ---------------------------------------------------------------------

def liquidity_leverage_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Current ratio, quick ratio and total debt/equity shaped onto [0, 1]."""
    return factors.liquidity_leverage_shapes(panel(spark, root)).select(
        *KEY, "shaped_current_ratio", "shaped_quick_ratio", "shaped_total_debt_equity_ratio")


def _fundamental_ranks(spark: SparkSession, root: str, scope: str = "date") -> DataFrame:
    return factors.growth_factor(factors.fundamental_factors(panel(spark, root), scope))


def growth_factor(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of eleven growth rates and the near-term, forward, structural and blended factors."""
    return _fundamental_ranks(spark, root).select(
        *KEY, *[f"pr_{m}" for m in factors.GROWTH_INPUTS],
        "rt_near_term_growth", "rt_forward_growth", "rt_structural_growth", "rt_growth_factor")


def quality_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of margins, returns on capital, shaped liquidity and leverage, and surprises."""
    return _fundamental_ranks(spark, root).select(*KEY, *[f"pr_{m}" for m in factors.QUALITY_INPUTS])


def fundamental_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted fundamental score from profitability, liquidity, leverage, growth and surprises."""
    return _fundamental_ranks(spark, root).select(
        *KEY, scores.fundamental_score_col().alias("rt_fundamental_score"))


def company_maturity(spark: SparkSession, root: str) -> DataFrame:
    """Completed years since IPO at each load date and a maturity label."""
    return facts.company_maturity(panel(spark, root)).select(
        *KEY, "qty_years_since_ipo", "desc_company_maturity")


def dividend_facts(spark: SparkSession, root: str) -> DataFrame:
    """Dividend fact for the newest load date of the whole table."""
    return facts.dividends(newest_panel(spark, root))


def fundamental_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals fact per ticker and load date: 31 measures and 12 labels."""
    return facts.fundamentals(panel(spark, root))


def return_labels(spark: SparkSession, root: str) -> DataFrame:
    """Band labels for return on assets, equity and invested capital."""
    return facts.label_bands(panel(spark, root), facts.RETURN_BANDS).select(
        *KEY, *[b[1] for b in facts.RETURN_BANDS])


def liquidity_leverage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Band labels for current ratio, quick ratio and total debt to equity."""
    return facts.label_bands(panel(spark, root), facts.LIQUIDITY_BANDS).select(
        *KEY, *[b[1] for b in facts.LIQUIDITY_BANDS])


def margin_surprise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Band labels for three margins and the EPS and revenue surprises."""
    return facts.label_bands(panel(spark, root), facts.MARGIN_SURPRISE_BANDS).select(
        *KEY, *[b[1] for b in facts.MARGIN_SURPRISE_BANDS])


# --- ownership ---------------------------------------------------------------------

def ownership_factors(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of short interest, days to cover, negated float and relative volume."""
    return factors.ownership_factors(panel(spark, root)).select(
        *KEY, "pr_short_interest", "pr_short_ratio", "pr_float", "pr_relative_volume")


def squeeze_gates(spark: SparkSession, root: str) -> DataFrame:
    """Step multipliers from short interest and relative volume."""
    return factors.squeeze_gates(panel(spark, root)).select(*KEY, "rt_short_interest_gate", "rt_volume_gate")


def short_squeeze_score(spark: SparkSession, root: str) -> DataFrame:
    """Short-squeeze score from four ownership ranks; 0 unless shortable."""
    return factors.ownership_factors(panel(spark, root), keep=["flag_shortable_asset"]).select(
        *KEY, scores.short_squeeze_score_col().alias("rt_short_squeeze_score"))


def ownership_facts(spark: SparkSession, root: str) -> DataFrame:
    """Ownership fact per ticker and load date: 12 measures and 9 labels."""
    return facts.ownership(panel(spark, root))


def float_ownership_labels(spark: SparkSession, root: str) -> DataFrame:
    """Band labels for float size and fraction and insider and institutional holdings."""
    labelled = facts.transaction_labels(facts.label_bands(panel(spark, root), facts.FLOAT_OWNERSHIP_BANDS))
    return labelled.select(*KEY, "desc_float_shares", "desc_float_fraction", "desc_insider_ownership",
                           "desc_insider_transactions", "desc_institutional_ownership",
                           "desc_institutional_transactions")


def short_interest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Band labels for short interest rate, short float and days to cover."""
    return facts.label_bands(panel(spark, root), facts.SHORT_BANDS).select(
        *KEY, *[b[1] for b in facts.SHORT_BANDS])


# --- momentum and performance ---------------------------------------------------------

def momentum_factors(spark: SparkSession, root: str) -> DataFrame:
    """Blended return, consistency, drawdown penalty and the per-date momentum rank."""
    return factors.momentum_factors(panel(spark, root)).select(
        *KEY, "rt_blended_return", "rt_consistency", "rt_drawdown", "rt_momentum_raw", "rt_momentum_score")


def pooled_momentum_rank(spark: SparkSession, root: str) -> DataFrame:
    """Momentum percentile rank pooled over every load date (exact)."""
    inputs = factors.momentum_inputs(panel(spark, root))
    return percentile_rank(inputs, {"rt_momentum_pooled_rank": "rt_momentum_raw"}, [], KEY)


def pooled_momentum_rank_approx(spark: SparkSession, root: str, max_error: float = 0.001) -> DataFrame:
    """Pooled momentum percentile rank within ``max_error`` of the exact value."""
    inputs = factors.momentum_inputs(panel(spark, root))
    return pooled_rank_approx(inputs, "rt_momentum_raw", "rt_momentum_pooled_rank", max_error).select(
        *KEY, "rt_momentum_pooled_rank")


def _performance(spark: SparkSession, root: str) -> DataFrame:
    return facts.performance(newest_panel(spark, root))


def performance_facts(spark: SparkSession, root: str) -> DataFrame:
    """Performance fact for the newest load date: zero-filled returns plus signals."""
    return _performance(spark, root)


def trend_signals(spark: SparkSession, root: str) -> DataFrame:
    """Uptrend, downtrend, recovery and overextension flags for the newest load date."""
    return facts.trend_signals(facts.performance_inputs(newest_panel(spark, root))).select(
        *KEY, "flag_strong_uptrend", "flag_strong_downtrend", "flag_recovery", "flag_overextended")


def momentum_acceleration(spark: SparkSession, root: str) -> DataFrame:
    """Differences between return horizons with acceleration labels, newest load date."""
    return facts.momentum_acceleration(facts.performance_inputs(newest_panel(spark, root))).select(
        *KEY, "rt_day_week", "desc_day_week", "rt_week_month", "desc_week_month",
        "rt_month_year", "desc_month_year")


def drawdown_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown from the 52-week high, its label and two ratios, newest load date."""
    return facts.drawdown_metrics(facts.performance_inputs(newest_panel(spark, root))).select(
        *KEY, "rt_drawdown", "desc_drawdown", "rt_upside_downside", "rt_momentum_drawdown")


def return_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute intraday move and the spread of day, week and month, newest load date."""
    return facts.return_dispersion(facts.performance_inputs(newest_panel(spark, root))).select(
        *KEY, "rt_intraday_move", "rt_return_dispersion")


# --- prices and technicals -------------------------------------------------------------

def daily_price_facts(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact per ticker and session."""
    return facts.daily_prices(panel(spark, root))


def _indicators(spark: SparkSession, root: str) -> DataFrame:
    return indicators.technical_indicators(price_sessions(panel(spark, root)))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-, 50- and 200-row moving averages of the close."""
    return indicators.moving_averages(price_sessions(panel(spark, root))).select(
        *KEY, "sma_20", "sma_50", "sma_200")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row Bollinger bands and the position within them."""
    return indicators.bollinger_bands(price_sessions(panel(spark, root))).select(
        *KEY, "bb_middle", "bb_upper", "bb_lower", "bb_z")


def macd_indicators(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram from simple 12-, 26- and 9-row averages."""
    return indicators.macd(price_sessions(panel(spark, root))).select(
        *KEY, "macd_line", "macd_signal", "macd_histogram")


def trend_regime(spark: SparkSession, root: str) -> DataFrame:
    """Moving-average order flags and the 0 / 0.5 / 1 trend regime."""
    sma = indicators.moving_averages(price_sessions(panel(spark, root)))
    return factors.trend_regime(sma).select(
        *KEY, "flag_sma20_above_sma50", "flag_sma50_above_sma200", "rt_trend_regime")


def technical_facts(spark: SparkSession, root: str) -> DataFrame:
    """Technicals fact: vendor indicators beside derived SMA, Bollinger and MACD values."""
    return facts.technicals(panel(spark, root))


def technical_factors(spark: SparkSession, root: str) -> DataFrame:
    """Clamped, tent-shaped and trend inputs and their eight per-date ranks."""
    return factors.technical_factors(_indicators(spark, root)).select(
        *KEY, "rt_trend_regime", *factors.TECHNICAL_METRICS)


def technical_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted technical score from regime and seven technical ranks."""
    return factors.technical_factors(_indicators(spark, root)).select(
        *KEY, scores.technical_score_col().alias("rt_technical_score"))


def squeeze_momentum_score(spark: SparkSession, root: str) -> DataFrame:
    """0.7 squeeze + 0.3 technical for shortable tickers, else 0."""
    inputs = factors.technical_inputs(indicators.technical_indicators(panel(spark, root)))
    ranked = percentile_rank(inputs, factors.TECHNICAL_METRICS | factors.OWNERSHIP_METRICS, factors.scope_columns("date"),
                             [*KEY, "rt_trend_regime", "flag_shortable_asset"])
    return ranked.withColumn("rt_technical_score", scores.technical_score_col()).select(
        *KEY, scores.squeeze_momentum_score_col().alias("rt_squeeze_momentum_score"))


# --- panel of all factors ---------------------------------------------------------

def factor_panel(with_indicators: DataFrame, scope: str = "date") -> DataFrame:
    """The ranks of every factor family and the valuation inputs of each panel row.

    Indicators need each ticker's history, so they are computed before ranking.
    """
    return factors.rank_all_factors(with_indicators, scope,
                                    ["desc_industry", "flag_shortable_asset", *factors.VALUATION_INPUTS])


def latest_factor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Value, technical, fundamental, momentum and squeeze scores on the newest load date.

    Indicator windows read each ticker's history; ranks and peer bounds only
    need the newest date, so the date filter is applied before ranking.
    """
    key = newest_load_key(spark, root)
    p = panel(spark, root)
    with_ind = indicators.technical_indicators(p)
    newest = with_ind.filter(F.col("audit_loaded_at") == F.lit(key))
    ranked = factors.rank_all_factors(newest, keep=["desc_sector", "desc_industry", "flag_shortable_asset"])
    scored = ranked.withColumns({
        "rt_technical_score": scores.technical_score_col(),
        "rt_fundamental_score": scores.fundamental_score_col(),
        "rt_short_squeeze_score": scores.short_squeeze_score_col(),
    })
    value = factors.valuation_factors(newest_panel(spark, root)).select(
        *KEY, scores.value_score_col().alias("rt_value_score"))
    return scored.join(value, KEY, "left").select(
        *KEY, "desc_sector", "desc_industry", "rt_value_score", "rt_technical_score",
        "rt_fundamental_score", "rt_momentum_score", "rt_short_squeeze_score")


def min_row_check(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """One row when the raw screener holds fewer than ``n`` rows, else nothing."""
    from equiframe.operators.quality import check_min_rows
    return check_min_rows(raw_screener(spark, root), SCREENER, n)


def session_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for every day from the first to the last load date (both included).

    The bounds come from one aggregation over the raw load dates; the days
    between them are generated from those two values.
    """
    bounds = raw_screener(spark, root).agg(
        F.min(C.load_key_col("load_date")).alias("lo"), F.max(C.load_key_col("load_date")).alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        F.to_date(F.col("lo").cast("string"), "yyyyMMdd"),
        F.to_date(F.col("hi").cast("string"), "yyyyMMdd"))).alias("d"))
    return facts.calendar_rows(days)


def stage_asset_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Typed screener rows, one per raw row with repeats kept, before the panel rule."""
    return staged_rows(spark, root)
