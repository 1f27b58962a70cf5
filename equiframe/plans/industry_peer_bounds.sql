-- Per industry and load date: panel row count and the minimum and maximum of
-- market cap (NULLs skipped) and of ten valuation metrics (NULL read as 0).
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), inputs AS (
    SELECT industry AS desc_industry,
           TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           TRY_CAST(ROUND(TRY_CAST(market_cap AS DOUBLE) * 1000000.0) AS BIGINT) AS mcap,
           COALESCE(p_e, 0) AS pe, COALESCE(forward_p_e, 0) AS fpe, COALESCE(peg, 0) AS peg,
           COALESCE(p_s, 0) AS ps, COALESCE(p_b, 0) AS pb, COALESCE(p_cash, 0) AS pc,
           COALESCE(p_free_cash_flow, 0) AS pfcf, COALESCE(ev_ebitda, 0) AS eve,
           COALESCE(ev_sales, 0) AS evs, COALESCE(analyst_recom, 0) AS rec
    FROM panel
    WHERE industry IS NOT NULL
)
SELECT desc_industry, audit_loaded_at, COUNT(*) AS qty_tickers,
       MIN(mcap) AS min_mnt_market_capitalization, MAX(mcap) AS max_mnt_market_capitalization,
       MIN(pe) AS min_rt_price_earnings_ratio, MAX(pe) AS max_rt_price_earnings_ratio,
       MIN(fpe) AS min_rt_forward_price_earnings_ratio, MAX(fpe) AS max_rt_forward_price_earnings_ratio,
       MIN(peg) AS min_rt_price_earnings_growth_ratio, MAX(peg) AS max_rt_price_earnings_growth_ratio,
       MIN(ps) AS min_rt_price_sales_ratio, MAX(ps) AS max_rt_price_sales_ratio,
       MIN(pb) AS min_rt_price_book_ratio, MAX(pb) AS max_rt_price_book_ratio,
       MIN(pc) AS min_rt_price_cash_ratio, MAX(pc) AS max_rt_price_cash_ratio,
       MIN(pfcf) AS min_rt_price_free_cash_flow_ratio, MAX(pfcf) AS max_rt_price_free_cash_flow_ratio,
       MIN(eve) AS min_rt_enterprise_value_ebitda_ratio, MAX(eve) AS max_rt_enterprise_value_ebitda_ratio,
       MIN(evs) AS min_rt_enterprise_value_sales_ratio, MAX(evs) AS max_rt_enterprise_value_sales_ratio,
       MIN(rec) AS min_cod_analyst_recommendation, MAX(rec) AS max_cod_analyst_recommendation
FROM inputs
GROUP BY desc_industry, audit_loaded_at
