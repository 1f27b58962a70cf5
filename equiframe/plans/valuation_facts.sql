-- Valuation fact per panel row with an industry: market cap, ten NULL-to-0
-- metrics, analyst label, target price and the below-target flag.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           TRY_CAST(ROUND(TRY_CAST(market_cap AS DOUBLE) * 1000000.0) AS BIGINT) AS mcap,
           p_e, forward_p_e, peg, p_s, p_b, p_cash, p_free_cash_flow, ev_ebitda, ev_sales, analyst_recom,
           TRY_CAST(ROUND(TRY_CAST(target_price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS target,
           TRY_CAST(ROUND(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS close
    FROM panel
    WHERE industry IS NOT NULL
)
SELECT md5(ticker) AS sk_asset_ticker, ticker AS desc_ticker, audit_loaded_at,
       mcap AS mnt_market_capitalization,
       COALESCE(p_e, 0) AS rt_price_earnings_ratio,
       COALESCE(forward_p_e, 0) AS rt_forward_price_earnings_ratio,
       COALESCE(peg, 0) AS rt_price_earnings_growth_ratio,
       COALESCE(p_s, 0) AS rt_price_sales_ratio,
       COALESCE(p_b, 0) AS rt_price_book_ratio,
       COALESCE(p_cash, 0) AS rt_price_cash_ratio,
       COALESCE(p_free_cash_flow, 0) AS rt_price_free_cash_flow_ratio,
       COALESCE(ev_ebitda, 0) AS rt_enterprise_value_ebitda_ratio,
       COALESCE(ev_sales, 0) AS rt_enterprise_value_sales_ratio,
       COALESCE(analyst_recom, 0) AS cod_analyst_recommendation,
       CASE ROUND(analyst_recom)
           WHEN 1 THEN 'Strong Buy' WHEN 2 THEN 'Buy' WHEN 3 THEN 'Hold'
           WHEN 4 THEN 'Sell' WHEN 5 THEN 'Strong Sell' ELSE 'Not Covered'
       END AS desc_analyst_recommendation,
       target AS mnt_target_price,
       CASE WHEN target IS NULL OR close IS NULL THEN NULL WHEN target > close THEN 1 ELSE 0 END
           AS flag_price_below_target
FROM staged
