"""Published fact tables and their band labels.

Asset facts carry the hashed ticker (``sk_asset_ticker``) beside the ticker and
the load key. Label bands are data: a value takes the label of the first cut it
is strictly below, and the last label takes everything else, NULL included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.functions import columns as C
from equiframe.operators.factors import LOWER_IS_BETTER, MARKET_CAP
from equiframe.operators.indicators import INDICATOR_COLUMNS, technical_indicators
from equiframe.operators.staging import price_sessions

TICKER = "desc_ticker"
LOAD = "audit_loaded_at"

# (source column, output label column, cuts, labels) for every banded metric.
RETURN_BANDS = (
    ("pct_return_on_assets", "desc_return_on_assets", (0.0, 0.05, 0.10, 0.20),
     ("Unprofitable", "Low Return on Assets", "Healthy Return on Assets",
      "Strong Return on Assets", "Exceptional Return on Assets")),
    ("pct_return_on_equity", "desc_return_on_equity", (0.0, 0.10, 0.20, 0.35),
     ("Negative Return on Equity", "Low Return on Equity", "Healthy Return on Equity",
      "Strong Return on Equity", "Very High Return on Equity")),
    ("pct_return_on_invested_capital", "desc_return_on_invested_capital", (0.05, 0.10, 0.20),
     ("Weak Return on Invested Capital", "Adequate Return on Invested Capital",
      "Strong Return on Invested Capital", "Excellent Return on Invested Capital")),
)
LIQUIDITY_BANDS = (
    ("rt_current_ratio", "desc_current_ratio", (1.0, 1.5, 3.0),
     ("Liquidity risk", "Thin liquidity", "Healthy liquidity", "Excess liquidity")),
    ("rt_quick_ratio", "desc_quick_ratio", (0.8, 1.2, 2.0),
     ("Liquidity stress", "Adequate liquidity", "Strong liquidity", "Very strong liquidity")),
    ("rt_total_debt_equity_ratio", "desc_total_debt_equity_ratio", (0.3, 1.0, 2.0),
     ("Low leverage", "Moderate leverage", "High leverage", "Very high Leverage")),
)
MARGIN_SURPRISE_BANDS = (
    ("pct_gross_margin", "desc_gross_margin", (0.20, 0.40, 0.60),
     ("Low margin", "Average margin", "High margin", "Exceptional margin")),
    ("pct_operating_margin", "desc_operating_margin", (0.0, 0.10, 0.25),
     ("Operating loss", "Thin margin", "Healthy margin", "Strong margin")),
    ("pct_profit_margin", "desc_profit_margin", (0.0, 0.10, 0.25),
     ("Unprofitable", "Low profitability", "Strong profitability", "Very profitable")),
    ("pct_earnings_per_share_surprise", "desc_earnings_per_share_surprise", (-0.10, 0.0, 0.10),
     ("Large miss", "Miss", "Inline", "Beat")),
    ("pct_revenue_surprise", "desc_revenue_surprise", (-0.05, 0.0, 0.05),
     ("Revenue miss", "Slight miss", "Inline", "Revenue beat")),
)
MATURITY_BANDS = ("qty_years_since_ipo", "desc_company_maturity", (3, 10),
                  ("Recent IPO", "Mid-Life Company", "Mature Company"))
FLOAT_OWNERSHIP_BANDS = (
    ("qty_float_shares", "desc_float_shares", (10_000_000, 50_000_000, 200_000_000),
     ("Micro float", "Small float", "Medium float", "Large float")),
    ("pct_float_shares", "desc_float_fraction", (0.25, 0.50, 0.75),
     ("Very tight float", "Tight float", "Normal float", "Wide float")),
    ("pct_insider_ownership", "desc_insider_ownership", (0.01, 0.05, 0.10),
     ("Minimal insider ownership", "Low insider ownership", "Moderate insider ownership",
      "High insider ownership")),
    ("pct_institutional_ownership", "desc_institutional_ownership", (0.25, 0.50, 0.75),
     ("Low institutional presence", "Moderate institutional presence",
      "High institutional presence", "Very high institutional presence")),
)
TRANSACTION_LABELS = (
    ("pct_insider_transactions", "desc_insider_transactions"),
    ("pct_institutional_transactions", "desc_institutional_transactions"),
)
SHORT_BANDS = (
    ("pct_short_interest_rate", "desc_short_interest", (0.05, 0.10, 0.20),
     ("Low short interest", "Moderate short interest", "High short interest",
      "Extreme short interest")),
    ("pct_short_float_shares", "desc_short_float", (0.05, 0.10, 0.20),
     ("Low short float", "Moderate short float", "High short float", "Crowded short")),
    ("rt_short_ratio", "desc_short_ratio", (1.0, 3.0, 7.0),
     ("Very easy to cover", "Easy to cover", "Hard to cover", "Very hard to cover")),
)
# Analyst recommendation code (rounded to a whole number) → label.
ANALYST_LABELS = {1: "Strong Buy", 2: "Buy", 3: "Hold", 4: "Sell", 5: "Strong Sell"}
ANALYST_NOT_COVERED = "Not Covered"


def label_bands(df: DataFrame, bands) -> DataFrame:
    """Add one label column per (source, output, cuts, labels) band spec."""
    return df.withColumns({out: C.band_label_col(src, cuts, labels) for src, out, cuts, labels in bands})


def transaction_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({out: C.sign_label_col(src, "Net selling", "Neutral", "Net buying")
                           for src, out in TRANSACTION_LABELS})


def with_ticker_key(df: DataFrame) -> DataFrame:
    return df.withColumn("sk_asset_ticker", C.surrogate_key_col(TICKER))


# --- maturity ------------------------------------------------------------------

def company_maturity(panel: DataFrame) -> DataFrame:
    """Completed years from IPO to the load date's midnight, and a maturity label."""
    years = F.expr("timestampdiff(YEAR, dt_initial_public_offer_date, "
                   "to_timestamp(cast(audit_loaded_at as string), 'yyyyMMdd'))").cast("int")
    src, out, cuts, labels = MATURITY_BANDS
    return panel.withColumn(src, years).withColumn(out, C.band_label_col(src, cuts, labels))


# --- fundamentals -------------------------------------------------------------------

FUNDAMENTAL_MEASURES = (
    "pct_return_on_assets", "pct_return_on_equity", "pct_return_on_invested_capital",
    "rt_current_ratio", "rt_quick_ratio", "rt_long_term_debt_equity_ratio",
    "rt_total_debt_equity_ratio", "pct_gross_margin", "pct_operating_margin",
    "pct_profit_margin", "mnt_cash_per_share", "qty_employees", "mnt_company_income",
    "mnt_company_sales", "rt_earnings_per_share_trail_twelve_months",
    "rt_earnings_per_share_next_quarter", "dt_earnings_release_date",
    "pct_earnings_per_share_surprise", "pct_revenue_surprise", "dt_initial_public_offer_date",
    "pct_earnings_per_share_growth_past_5_years", "pct_earnings_per_share_growth_past_3_years",
    "pct_earnings_per_share_growth_quarter_over_quarter",
    "pct_earnings_per_share_year_over_year_trail_twelve_months",
    "pct_earnings_per_share_growth_this_year", "pct_earnings_per_share_growth_next_year",
    "pct_earnings_per_share_growth_next_5_years", "pct_sales_growth_past_5_years",
    "pct_sales_growth_past_3_years", "pct_sales_growth_quarter_over_quarter",
    "pct_sales_year_over_year_trail_twelve_months",
)
FUNDAMENTAL_LABELS = tuple(b[1] for b in RETURN_BANDS + LIQUIDITY_BANDS + MARGIN_SURPRISE_BANDS) \
    + ("desc_company_maturity",)


def fundamentals(panel: DataFrame) -> DataFrame:
    """Fundamentals fact per ticker and load date: 31 measures and 12 labels."""
    labelled = label_bands(company_maturity(panel), RETURN_BANDS + LIQUIDITY_BANDS + MARGIN_SURPRISE_BANDS)
    return with_ticker_key(labelled).select(
        "sk_asset_ticker", TICKER, *FUNDAMENTAL_MEASURES, "qty_years_since_ipo",
        *FUNDAMENTAL_LABELS, LOAD)


# --- ownership -----------------------------------------------------------------------

OWNERSHIP_MEASURES = (
    "qty_outstanding_shares", "qty_float_shares", "pct_float_shares", "pct_insider_ownership",
    "pct_insider_transactions", "pct_institutional_ownership", "pct_institutional_transactions",
    "flag_shortable_asset", "pct_short_interest_rate", "pct_short_float_shares",
    "rt_short_ratio", "flag_optionable_asset",
)
OWNERSHIP_LABELS = ("desc_float_shares", "desc_float_fraction", "desc_insider_ownership",
                    "desc_insider_transactions", "desc_institutional_ownership",
                    "desc_institutional_transactions", "desc_short_interest",
                    "desc_short_float", "desc_short_ratio")


def ownership_labels(panel: DataFrame) -> DataFrame:
    return label_bands(transaction_labels(label_bands(panel, FLOAT_OWNERSHIP_BANDS)), SHORT_BANDS)


def ownership(panel: DataFrame) -> DataFrame:
    """Ownership fact per ticker and load date: 12 measures and 9 labels."""
    return with_ticker_key(ownership_labels(panel)).select(
        "sk_asset_ticker", TICKER, *OWNERSHIP_MEASURES, *OWNERSHIP_LABELS, LOAD)


# --- valuation ------------------------------------------------------------------------

def analyst_label_col(code: str = "cod_analyst_recommendation"):
    rounded = F.round(F.col(code).try_cast("decimal(38,12)"), 0)
    expr = None
    for value, label in ANALYST_LABELS.items():
        cond = rounded == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ANALYST_NOT_COVERED))


def valuation(panel: DataFrame) -> DataFrame:
    """Valuation fact: market cap, zero-filled ratios, analyst label, target and upside flag."""
    rows = C.fill_defaults(panel.filter(F.col("desc_industry").isNotNull()),
                           {m: 0.0 for m in LOWER_IS_BETTER})
    target, close = F.col("mnt_target_price"), F.col("mnt_close_price")
    flag = F.when(target.isNull() | close.isNull(), F.lit(None).cast("int")) \
        .when(target > close, F.lit(1)).otherwise(F.lit(0))
    return with_ticker_key(rows).select(
        "sk_asset_ticker", TICKER, LOAD, MARKET_CAP, *LOWER_IS_BETTER,
        analyst_label_col().alias("desc_analyst_recommendation"),
        "mnt_target_price", flag.alias("flag_price_below_target"))


# --- dividends ----------------------------------------------------------------------

DIVIDEND_FILLED = ("mnt_annual_dividend_per_share", "mnt_dividend_per_share_trail_twelve_months",
                   "pct_dividend_yield", "pct_payout_ratio", "pct_dividend_growth_1_year",
                   "pct_dividend_growth_3_years", "pct_dividend_growth_5_years")


def dividends(panel: DataFrame) -> DataFrame:
    """Dividend fact for the panel rows of one load date."""
    total = C.r2(F.col("mnt_annual_dividend_per_share").try_cast("decimal(38,12)")
                 + F.col("mnt_close_price"))
    filled = panel.withColumns({
        "mnt_total_return_per_share": F.coalesce(total, F.lit(0.0)),
        "dt_dividend_excluding_date": F.coalesce(
            "dt_dividend_excluding_date", F.lit("1900-01-01 00:00:00").cast("timestamp")),
    }).withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in DIVIDEND_FILLED})
    return with_ticker_key(filled).select(
        "sk_asset_ticker", TICKER, LOAD, "mnt_annual_dividend_per_share",
        "mnt_total_return_per_share", "mnt_dividend_per_share_trail_twelve_months",
        "dt_dividend_excluding_date", "pct_dividend_yield", "pct_payout_ratio",
        "pct_dividend_growth_1_year", "pct_dividend_growth_3_years", "pct_dividend_growth_5_years")


# --- performance -----------------------------------------------------------------------

PERFORMANCE_COLUMNS = (
    "pct_performance_1_hour", "pct_performance_2_hours", "pct_performance_4_hours",
    "pct_performance_day", "pct_performance_week", "pct_performance_month",
    "pct_performance_quarter", "pct_50_day_high_distance", "pct_50_day_low_distance",
    "pct_performance_half_year", "pct_performance_year_to_date", "pct_52_week_high_distance",
    "pct_52_week_low_distance", "pct_performance_year", "pct_performance_3_years",
    "pct_performance_5_years", "pct_performance_10_years", "pct_all_time_high_distance",
    "pct_all_time_low_distance",
)


def performance_inputs(panel: DataFrame) -> DataFrame:
    """Panel rows of one load date with the 19 returns and distances zero-filled.

    The day return is the change from the previous close.
    """
    return panel.withColumn("pct_performance_day", F.col("pct_price_change")).withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in PERFORMANCE_COLUMNS})


def trend_signals(returns: DataFrame) -> DataFrame:
    day, week, month, year = (F.col(c) for c in ("pct_performance_day", "pct_performance_week",
                                                 "pct_performance_month", "pct_performance_year"))
    low = F.col("pct_52_week_low_distance")
    return returns.withColumns({
        "flag_strong_uptrend": (day > 0) & (week > 0) & (month > 0) & (year > 0),
        "flag_strong_downtrend": (day < 0) & (week < 0) & (month < 0) & (year < 0),
        "flag_recovery": low.between(0.1, 0.4) & (week > 0) & (month > 0),
        "flag_overextended": (F.col("pct_all_time_high_distance") > -0.05) & (month > 0.15),
    })


def _acceleration_label(diff):
    return F.when(diff > 0.02, F.lit("Accelerating trend")) \
        .when(diff < -0.02, F.lit("Decelerating trend")).otherwise(F.lit("Stable trend"))


def momentum_acceleration(returns: DataFrame) -> DataFrame:
    pairs = (("rt_day_week", "desc_day_week", "pct_performance_day", "pct_performance_week"),
             ("rt_week_month", "desc_week_month", "pct_performance_week", "pct_performance_month"),
             ("rt_month_year", "desc_month_year", "pct_performance_month", "pct_performance_year"))
    exprs = {}
    for value, label, a, b in pairs:
        diff = F.col(a) - F.col(b)
        exprs[value] = C.r4(diff)
        exprs[label] = _acceleration_label(diff)
    return returns.withColumns(exprs)


def drawdown_metrics(returns: DataFrame) -> DataFrame:
    high = F.abs(F.col("pct_52_week_high_distance"))
    low = F.abs(F.col("pct_52_week_low_distance"))
    h = F.col("pct_52_week_high_distance")
    return returns.withColumns({
        "rt_drawdown": C.r4(high),
        "desc_drawdown": F.when(h > -0.1, F.lit("Near 52 week high"))
        .when(h > -0.3, F.lit("Moderate drawdown from 52 week high"))
        .otherwise(F.lit("Deep drawdown from 52 week high")),
        "rt_upside_downside": C.r4(C.safe_ratio_col(high, low)),
        "rt_momentum_drawdown": C.r4(C.safe_ratio_col(F.col("pct_performance_month"), high)),
    })


def return_dispersion(returns: DataFrame) -> DataFrame:
    hours = [F.abs(F.col(c)) for c in ("pct_performance_1_hour", "pct_performance_2_hours",
                                       "pct_performance_4_hours")]
    d, w, m = (F.col(c) for c in ("pct_performance_day", "pct_performance_week", "pct_performance_month"))
    mean = (d + w + m) / F.lit(3.0)
    var = (F.pow(d - mean, 2) + F.pow(w - mean, 2) + F.pow(m - mean, 2)) / F.lit(3.0)
    return returns.withColumns({
        "rt_intraday_move": C.r4((hours[0] + hours[1] + hours[2]) / F.lit(3.0)),
        "rt_return_dispersion": C.r4(F.sqrt(var)),
    })


PERFORMANCE_SIGNALS = ("flag_strong_uptrend", "flag_strong_downtrend", "flag_recovery",
                       "flag_overextended", "rt_day_week", "desc_day_week", "rt_week_month",
                       "desc_week_month", "rt_month_year", "desc_month_year", "rt_drawdown",
                       "desc_drawdown", "rt_upside_downside", "rt_momentum_drawdown",
                       "rt_intraday_move", "rt_return_dispersion")


def performance(panel: DataFrame) -> DataFrame:
    """Performance fact for the newest load date: returns plus every signal."""
    signals = return_dispersion(drawdown_metrics(momentum_acceleration(trend_signals(
        performance_inputs(panel)))))
    return with_ticker_key(signals).select(
        "sk_asset_ticker", TICKER, LOAD, *PERFORMANCE_COLUMNS, *PERFORMANCE_SIGNALS)


# --- prices and technicals ---------------------------------------------------------------

DAILY_PRICE_COLUMNS = (
    "sk_asset_ticker", TICKER, "dt_session_date", "mnt_previous_close_price", "pct_price_gap",
    "mnt_open_price", "mnt_high_price", "mnt_low_price", "mnt_close_price",
    "mnt_after_hours_close_price", "qty_trades", "qty_volume", "qty_average_volume",
    "rt_relative_volume_ratio", "qty_after_hours_volume", "pct_price_change",
    "pct_price_change_from_open", "pct_after_hours_price_change", "mnt_52_week_low_price",
    "mnt_52_week_high_price", LOAD,
)


def daily_prices(panel: DataFrame) -> DataFrame:
    """Daily price fact per ticker and session."""
    return with_ticker_key(price_sessions(panel)).select(*DAILY_PRICE_COLUMNS)


TECHNICAL_VENDOR_COLUMNS = (
    "rt_average_true_range", "pct_volatility_week", "pct_volatility_month",
    "pct_20_day_simple_moving_average_distance", "pct_50_day_simple_moving_average_distance",
    "pct_200_day_simple_moving_average_distance", "rt_relative_strength_index_14",
)


def technicals(panel: DataFrame) -> DataFrame:
    """Technicals fact: vendor indicators beside derived SMA, Bollinger and MACD values."""
    rows = with_ticker_key(technical_indicators(price_sessions(panel)))
    return rows.select("sk_asset_ticker", TICKER, LOAD, "dt_session_date",
                       *TECHNICAL_VENDOR_COLUMNS, *INDICATOR_COLUMNS)


def calendar_rows(days: DataFrame, day: str = "d") -> DataFrame:
    """Calendar attributes of each date in column ``day``.

    Weekday numbers run Sunday 0 to Saturday 6, so weekends are 0 and 6.
    """
    d = F.col(day)
    weekday = F.dayofweek(d) - 1
    return days.select(
        C.surrogate_key_col(F.date_format(d, "yyyy-MM-dd")).alias("sk_date"),
        d.cast("timestamp").alias("dt_date"),
        F.year(d).alias("qty_year"), F.quarter(d).alias("qty_quarter"),
        F.month(d).alias("qty_month"), F.dayofmonth(d).alias("qty_day"),
        F.date_format(d, "yyyy-MM-dd").alias("desc_iso_date"),
        weekday.alias("qty_weekday"), F.dayofyear(d).alias("qty_day_of_year"),
        weekday.isin(0, 6).alias("flag_weekend"))


def date_dimension(spark, start: str = "2000-01-01", end: str = "2030-12-31") -> DataFrame:
    """One calendar row per day from ``start`` up to but excluding ``end``."""
    days = spark.sql(
        f"select explode(sequence(date'{start}', date_sub(date'{end}', 1), interval 1 day)) as d")
    return calendar_rows(days)
