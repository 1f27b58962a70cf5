-- Band labels of current ratio, quick ratio and total debt to equity per panel row.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
)
SELECT ticker AS desc_ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
       CASE WHEN current_ratio < 1 THEN 'Liquidity risk' WHEN current_ratio < 1.5 THEN 'Thin liquidity'
            WHEN current_ratio < 3 THEN 'Healthy liquidity' ELSE 'Excess liquidity' END AS desc_current_ratio,
       CASE WHEN quick_ratio < 0.8 THEN 'Liquidity stress' WHEN quick_ratio < 1.2 THEN 'Adequate liquidity'
            WHEN quick_ratio < 2 THEN 'Strong liquidity' ELSE 'Very strong liquidity' END AS desc_quick_ratio,
       CASE WHEN total_debt_equity < 0.3 THEN 'Low leverage' WHEN total_debt_equity < 1 THEN 'Moderate leverage'
            WHEN total_debt_equity < 2 THEN 'High leverage' ELSE 'Very high Leverage' END
           AS desc_total_debt_equity_ratio
FROM panel
