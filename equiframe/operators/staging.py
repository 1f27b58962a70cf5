"""Typed staging of the raw screener and news exports.

``stage_assets`` turns the 151 landed screener columns into the typed panel
(prefixes tell the role: ``desc_`` text, ``mnt_`` money, ``qty_`` count,
``rt_`` ratio, ``pct_`` fraction, ``cod_`` code, ``flag_``, ``dt_``,
``audit_``). ``asset_panel`` is the same after deduplication to one row per
ticker and load date, which every per-ticker job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiframe.functions import columns as C

# Raw column → staged column, grouped by treatment.
TEXT_COLUMNS = {
    "ticker": "desc_ticker", "company": "desc_company", "sector": "desc_sector",
    "industry": "desc_industry", "country": "desc_country", "index": "desc_index",
    "exchange": "desc_exchange", "news_url": "desc_news_url", "news_title": "desc_news_title",
}
DOUBLE_COLUMNS = {
    "p_e": "rt_price_earnings_ratio",
    "forward_p_e": "rt_forward_price_earnings_ratio",
    "peg": "rt_price_earnings_growth_ratio",
    "p_s": "rt_price_sales_ratio",
    "p_b": "rt_price_book_ratio",
    "p_cash": "rt_price_cash_ratio",
    "p_free_cash_flow": "rt_price_free_cash_flow_ratio",
    "eps_ttm": "rt_earnings_per_share_trail_twelve_months",
    "short_ratio": "rt_short_ratio",
    "current_ratio": "rt_current_ratio",
    "quick_ratio": "rt_quick_ratio",
    "lt_debt_equity": "rt_long_term_debt_equity_ratio",
    "total_debt_equity": "rt_total_debt_equity_ratio",
    "beta": "rt_beta_coefficient",
    "average_true_range": "rt_average_true_range",
    "relative_strength_index_14": "rt_relative_strength_index_14",
    "analyst_recom": "cod_analyst_recommendation",
    "relative_volume": "rt_relative_volume_ratio",
    "book_sh": "rt_book_shares",
    "cash_sh": "mnt_cash_per_share",
    "dividend": "mnt_annual_dividend_per_share",
    "employees": "qty_employees",
    "eps_next_q": "rt_earnings_per_share_next_quarter",
    "dividend_ttm": "mnt_dividend_per_share_trail_twelve_months",
    "ev_ebitda": "rt_enterprise_value_ebitda_ratio",
    "ev_sales": "rt_enterprise_value_sales_ratio",
}
MILLIONS_COLUMNS = {
    "market_cap": "mnt_market_capitalization",
    "shares_outstanding": "qty_outstanding_shares",
    "shares_float": "qty_float_shares",
    "income": "mnt_company_income",
    "sales": "mnt_company_sales",
    "enterprise_value": "mnt_enterprise_value",
}
PERCENT_COLUMNS = {
    "dividend_yield": "pct_dividend_yield",
    "payout_ratio": "pct_payout_ratio",
    "eps_growth_this_year": "pct_earnings_per_share_growth_this_year",
    "eps_growth_next_year": "pct_earnings_per_share_growth_next_year",
    "eps_growth_past_5_years": "pct_earnings_per_share_growth_past_5_years",
    "eps_growth_next_5_years": "pct_earnings_per_share_growth_next_5_years",
    "sales_growth_past_5_years": "pct_sales_growth_past_5_years",
    "eps_growth_quarter_over_quarter": "pct_earnings_per_share_growth_quarter_over_quarter",
    "sales_growth_quarter_over_quarter": "pct_sales_growth_quarter_over_quarter",
    "insider_ownership": "pct_insider_ownership",
    "insider_transactions": "pct_insider_transactions",
    "institutional_ownership": "pct_institutional_ownership",
    "institutional_transactions": "pct_institutional_transactions",
    "short_float": "pct_short_float_shares",
    "return_on_assets": "pct_return_on_assets",
    "return_on_equity": "pct_return_on_equity",
    "return_on_invested_capital": "pct_return_on_invested_capital",
    "gross_margin": "pct_gross_margin",
    "operating_margin": "pct_operating_margin",
    "profit_margin": "pct_profit_margin",
    "performance_week": "pct_performance_week",
    "performance_month": "pct_performance_month",
    "performance_quarter": "pct_performance_quarter",
    "performance_half_year": "pct_performance_half_year",
    "performance_year": "pct_performance_year",
    "performance_ytd": "pct_performance_year_to_date",
    "volatility_week": "pct_volatility_week",
    "volatility_month": "pct_volatility_month",
    "simple_moving_average_20_day": "pct_20_day_simple_moving_average_distance",
    "simple_moving_average_50_day": "pct_50_day_simple_moving_average_distance",
    "simple_moving_average_200_day": "pct_200_day_simple_moving_average_distance",
    "high_50_day": "pct_50_day_high_distance",
    "low_50_day": "pct_50_day_low_distance",
    "high_52_week": "pct_52_week_high_distance",
    "low_52_week": "pct_52_week_low_distance",
    "change_from_open": "pct_price_change_from_open",
    "gap": "pct_price_gap",
    "change": "pct_price_change",
    "after_hours_change": "pct_after_hours_price_change",
    "float_pct": "pct_float_shares",
    "performance_1_hour": "pct_performance_1_hour",
    "performance_2_hours": "pct_performance_2_hours",
    "performance_4_hours": "pct_performance_4_hours",
    "all_time_high": "pct_all_time_high_distance",
    "all_time_low": "pct_all_time_low_distance",
    "eps_surprise": "pct_earnings_per_share_surprise",
    "revenue_surprise": "pct_revenue_surprise",
    "eps_year_over_year_ttm": "pct_earnings_per_share_year_over_year_trail_twelve_months",
    "sales_year_over_year_ttm": "pct_sales_year_over_year_trail_twelve_months",
    "performance_3_years": "pct_performance_3_years",
    "performance_5_years": "pct_performance_5_years",
    "performance_10_years": "pct_performance_10_years",
    "eps_growth_past_3_years": "pct_earnings_per_share_growth_past_3_years",
    "sales_growth_past_3_years": "pct_sales_growth_past_3_years",
    "dividend_growth_1_year": "pct_dividend_growth_1_year",
    "dividend_growth_3_years": "pct_dividend_growth_3_years",
    "dividend_growth_5_years": "pct_dividend_growth_5_years",
}
COUNT_COLUMNS = {
    "average_volume": "qty_average_volume",
    "after_hours_volume": "qty_after_hours_volume",
    "volume": "qty_volume",
    "trades": "qty_trades",
}
PRICE_COLUMNS = {
    "price": "mnt_close_price",
    "target_price": "mnt_target_price",
    "after_hours_close": "mnt_after_hours_close_price",
    "prev_close": "mnt_previous_close_price",
    "open": "mnt_open_price",
    "high": "mnt_high_price",
    "low": "mnt_low_price",
}
TIMESTAMP_COLUMNS = {
    "earnings_date": "dt_earnings_release_date",
    "ipo_date": "dt_initial_public_offer_date",
    "dividend_ex_date": "dt_dividend_excluding_date",
    "news_time": "dt_news_posting",
}
BOOLEAN_COLUMNS = {
    "optionable": "flag_optionable_asset",
    "shortable": "flag_shortable_asset",
}
RANGE_COLUMN = ("range_52_week", "mnt_52_week_low_price", "mnt_52_week_high_price")

# Raw columns that staging drops: the export row number, sub-hour returns and
# the fund-only fields, which are always NULL for stocks.
DROPPED_COLUMNS = (
    "no", "performance_1_minute", "performance_2_minutes", "performance_3_minutes",
    "performance_5_minutes", "performance_10_minutes", "performance_15_minutes",
    "performance_30_minutes",
    "asset_type", "etf_type", "region", "single_category", "sector_theme", "tags",
    "active_passive", "net_expense_ratio", "total_holdings", "assets_under_management",
    "net_asset_value", "net_asset_value_pct", "net_flows_1_month", "net_flows_pct_1_month",
    "net_flows_3_month", "net_flows_pct_3_month", "net_flows_ytd", "net_flows_pct_ytd",
    "net_flows_1_year", "net_flows_pct_1_year", "return_1_year", "return_3_year",
    "return_5_year", "return_10_year", "return_since_inception",
)


def screener_schema() -> T.StructType:
    """The raw export's columns with their landed types: text wherever staging has to parse it."""
    text = {*TEXT_COLUMNS, *PERCENT_COLUMNS, *TIMESTAMP_COLUMNS, *BOOLEAN_COLUMNS, RANGE_COLUMN[0], "load_date"}
    text |= {c for c in DROPPED_COLUMNS if c.startswith("performance_")}
    whole = {"no", "trades"}
    numbers = [*DOUBLE_COLUMNS, *MILLIONS_COLUMNS, *PRICE_COLUMNS, *COUNT_COLUMNS, "short_interest"]
    names = dict.fromkeys([*TEXT_COLUMNS, *numbers, *PERCENT_COLUMNS, *TIMESTAMP_COLUMNS, *BOOLEAN_COLUMNS, RANGE_COLUMN[0],
                           *DROPPED_COLUMNS, "load_date"])
    return T.StructType([T.StructField(c, T.StringType() if c in text else T.LongType() if c in whole else T.DoubleType())
                         for c in names])


IDENTITY_COLUMNS = ("desc_company", "desc_sector", "desc_industry", "desc_country",
                    "desc_exchange", "desc_index")


def staged_expressions(run_ts: Column | None = None) -> list[Column]:
    """The select list that turns a raw screener row into a staged one."""
    exprs: list[Column] = []
    exprs += [F.col(f"`{raw}`").cast("string").alias(out) for raw, out in TEXT_COLUMNS.items()]
    exprs += [C.price_col(raw).alias(out) for raw, out in PRICE_COLUMNS.items()]
    exprs += [C.count_col(raw).alias(out) for raw, out in COUNT_COLUMNS.items()]
    exprs += [F.col(raw).try_cast("double").alias(out) for raw, out in DOUBLE_COLUMNS.items()]
    exprs += [C.scale_millions_col(raw).alias(out) for raw, out in MILLIONS_COLUMNS.items()]
    exprs += [C.parse_percent_col(raw).alias(out) for raw, out in PERCENT_COLUMNS.items()]
    exprs.append(C.scaled_fraction_col("short_interest").alias("pct_short_interest_rate"))
    exprs += [C.yes_no_col(raw).alias(out) for raw, out in BOOLEAN_COLUMNS.items()]
    exprs += [C.parse_timestamp_col(raw).alias(out) for raw, out in TIMESTAMP_COLUMNS.items()]
    low, high = C.parse_range_cols(RANGE_COLUMN[0])
    exprs += [low.alias(RANGE_COLUMN[1]), high.alias(RANGE_COLUMN[2])]
    exprs.append(C.load_key_col("load_date").alias("audit_loaded_at"))
    created = run_ts if run_ts is not None else F.current_timestamp()
    exprs.append(created.cast("timestamp").alias("audit_created_at"))
    return exprs


def stage_assets(raw: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Typed screener rows, one per raw row (repeats kept)."""
    return raw.select(*staged_expressions(run_ts))


# What decides between rows of one ticker and date, greatest first. Exports number
# their rows (`no`); the prices come last, for rows that share even that number.
SNAPSHOT_ORDER = ("trades", "volume", "no", "price", "prev_close", "change")


def dedupe_snapshots(raw: DataFrame) -> DataFrame:
    """One raw row per ticker and load date.

    Identical rows collapse; among differing rows for one ticker and date the
    one with most trades, then largest volume, wins. The first row of an order
    is asked for, not a whole-row aggregate, so the scan reads only the columns
    that a job uses, and each task drops its own repeats before the shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in SNAPSHOT_ORDER]
    place = F.row_number().over(Window.partitionBy("ticker", "load_date").orderBy(*order))
    return raw.withColumn("_place", place).where("_place = 1").drop("_place")


def asset_panel(raw: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Staged panel: one typed row per ticker and load date."""
    return stage_assets(dedupe_snapshots(raw), run_ts)


def stage_market_news(raw: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Typed market-news rows: names, parsed posting time and load key."""
    created = run_ts if run_ts is not None else F.current_timestamp()
    return raw.select(
        F.col("title").alias("desc_news_title"),
        F.col("source").alias("desc_news_source"),
        C.parse_timestamp_col("date").alias("dt_news_posting"),
        F.col("url").alias("desc_news_url"),
        F.col("category").alias("desc_news_category"),
        C.load_key_col("load_date").alias("audit_loaded_at"),
        created.cast("timestamp").alias("audit_created_at"),
    )


def latest_load(df: DataFrame, col: str = "audit_loaded_at") -> DataFrame:
    """Rows of the newest load date of the whole table (not per ticker)."""
    newest = df.agg(F.max(col).alias("_newest"))
    return df.join(newest, F.col(col) == F.col("_newest"), "left_semi")


def load_range(df: DataFrame, start: int, end: int, col: str = "audit_loaded_at") -> DataFrame:
    """Rows whose load key lies in an inclusive range."""
    return df.filter(F.col(col).between(start, end))


def after_high_water_mark(src: DataFrame, target: DataFrame | None,
                          col: str = "audit_loaded_at", empty: int = 19700101) -> DataFrame:
    """Rows strictly newer than the target's greatest load key."""
    if target is None:
        return src.filter(F.col(col) > empty)
    mark = target.agg(F.coalesce(F.max(col), F.lit(empty))).first()[0]
    return src.filter(F.col(col) > mark)


def price_sessions(panel: DataFrame) -> DataFrame:
    """Price and vendor-indicator rows with after-hours gaps filled from the session."""
    return panel.select(
        "desc_ticker", "audit_loaded_at",
        C.session_ts_col("audit_loaded_at").alias("dt_session_date"),
        "mnt_previous_close_price", "pct_price_gap", "mnt_open_price", "mnt_high_price",
        "mnt_low_price", "mnt_close_price",
        F.coalesce("mnt_after_hours_close_price", "mnt_close_price").alias("mnt_after_hours_close_price"),
        "qty_trades", "qty_volume", "qty_average_volume", "rt_relative_volume_ratio",
        F.coalesce("qty_after_hours_volume", "qty_volume").alias("qty_after_hours_volume"),
        "pct_price_change", "pct_price_change_from_open",
        F.coalesce("pct_after_hours_price_change", F.lit(0.0)).alias("pct_after_hours_price_change"),
        "mnt_52_week_low_price", "mnt_52_week_high_price",
        "rt_average_true_range", "pct_volatility_week", "pct_volatility_month",
        "pct_20_day_simple_moving_average_distance", "pct_50_day_simple_moving_average_distance",
        "pct_200_day_simple_moving_average_distance", "rt_relative_strength_index_14",
    )
