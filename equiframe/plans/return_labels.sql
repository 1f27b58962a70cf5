-- Band labels of return on assets, equity and invested capital per panel row.
-- Percent text becomes a fraction rounded half up to 4 places.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(return_on_assets AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS roa,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(return_on_equity AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS roe,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(return_on_invested_capital AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS roic
    FROM panel
)
SELECT ticker AS desc_ticker, audit_loaded_at,
       CASE WHEN roa < 0 THEN 'Unprofitable' WHEN roa < 0.05 THEN 'Low Return on Assets'
            WHEN roa < 0.10 THEN 'Healthy Return on Assets' WHEN roa < 0.20 THEN 'Strong Return on Assets'
            ELSE 'Exceptional Return on Assets' END AS desc_return_on_assets,
       CASE WHEN roe < 0 THEN 'Negative Return on Equity' WHEN roe < 0.10 THEN 'Low Return on Equity'
            WHEN roe < 0.20 THEN 'Healthy Return on Equity' WHEN roe < 0.35 THEN 'Strong Return on Equity'
            ELSE 'Very High Return on Equity' END AS desc_return_on_equity,
       CASE WHEN roic < 0.05 THEN 'Weak Return on Invested Capital'
            WHEN roic < 0.10 THEN 'Adequate Return on Invested Capital'
            WHEN roic < 0.20 THEN 'Strong Return on Invested Capital'
            ELSE 'Excellent Return on Invested Capital' END AS desc_return_on_invested_capital
FROM staged
