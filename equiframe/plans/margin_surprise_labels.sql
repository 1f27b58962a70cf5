-- Band labels of margins and of EPS and revenue surprises per panel row. Percent
-- text becomes a fraction rounded half up to 4 places.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(gross_margin AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS gross,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(operating_margin AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS operating,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(profit_margin AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS profit,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(eps_surprise AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS eps,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(revenue_surprise AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS revenue
    FROM panel
)
SELECT ticker AS desc_ticker, audit_loaded_at,
       CASE WHEN gross < 0.20 THEN 'Low margin' WHEN gross < 0.40 THEN 'Average margin'
            WHEN gross < 0.60 THEN 'High margin' ELSE 'Exceptional margin' END AS desc_gross_margin,
       CASE WHEN operating < 0 THEN 'Operating loss' WHEN operating < 0.10 THEN 'Thin margin'
            WHEN operating < 0.25 THEN 'Healthy margin' ELSE 'Strong margin' END AS desc_operating_margin,
       CASE WHEN profit < 0 THEN 'Unprofitable' WHEN profit < 0.10 THEN 'Low profitability'
            WHEN profit < 0.25 THEN 'Strong profitability' ELSE 'Very profitable' END AS desc_profit_margin,
       CASE WHEN eps < -0.10 THEN 'Large miss' WHEN eps < 0 THEN 'Miss'
            WHEN eps < 0.10 THEN 'Inline' ELSE 'Beat' END AS desc_earnings_per_share_surprise,
       CASE WHEN revenue < -0.05 THEN 'Revenue miss' WHEN revenue < 0 THEN 'Slight miss'
            WHEN revenue < 0.05 THEN 'Inline' ELSE 'Revenue beat' END AS desc_revenue_surprise
FROM staged
